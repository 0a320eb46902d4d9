"""Silver table definitions: both stores in a common model, with invalid rows flagged, not dropped."""

from dataclasses import replace

from tillhouse.functions.dates import parse_date
from tillhouse.functions.text import parse_int
from tillhouse.operators.rules import required_rules
from tillhouse.plans.entity import (
    HistoryEntity,
    InsertOnlyEntity,
    SnapshotEntity,
    UpsertEntity,
)
from tillhouse.sources import schemas

_METADATA_COLUMNS = {
    "datasource": "string",
    "is_quarantined": "boolean",
    "inserted_date": "timestamp",
    "modified_date": "timestamp",
    "is_current": "boolean",
}

_CUSTOMER_ATTRIBUTES = {
    "first_name": "string",
    "last_name": "string",
    "email": "string",
    "phone": "string",
    "address": "string",
    "city": "string",
    "state_code": "string",
    "zip_code": "string",
}
CUSTOMERS = HistoryEntity(
    name="customers",
    sources=(schemas.A_CUSTOMERS, schemas.B_CUSTOMERS),
    schema={
        "customer_key": "string",
        "customer_id": "string",
        **_CUSTOMER_ATTRIBUTES,
        "src_created_date": "date",
        "src_modified_date": "date",
        **_METADATA_COLUMNS,
    },
    composed_keys={"customer_key": ["customer_id"]},
    tidied=("first_name", "last_name", "city"),
    rules=required_rules("customer_id", "email", "first_name"),
    tracked=tuple(_CUSTOMER_ATTRIBUTES),
)

_PRODUCT_ATTRIBUTES = {
    "product_name": "string",
    "category": "string",
    "sub_category": "string",
    "price": "decimal(10,2)",
    "stock_qty": "int",
    "supplier_name": "string",
}
PRODUCTS = HistoryEntity(
    name="products",
    sources=(schemas.A_PRODUCTS, schemas.B_PRODUCTS),
    schema={
        "product_key": "string",
        "product_id": "string",
        **_PRODUCT_ATTRIBUTES,
        "src_created_date": "date",
        "src_modified_date": "date",
        **_METADATA_COLUMNS,
    },
    composed_keys={"product_key": ["product_id"]},
    tidied=("product_name", "category", "sub_category"),
    rules={**required_rules("product_id", "product_name"), "price": "price > 0"},
    tracked=tuple(_PRODUCT_ATTRIBUTES),
)

ORDERS = InsertOnlyEntity(
    name="orders",
    sources=(schemas.A_ORDERS, schemas.B_ORDERS),
    schema={
        "order_key": "string",
        "order_id": "string",
        "customer_id": "string",
        "fk_customer_key": "string",
        "order_date": "date",
        "ship_date": "date",
        "order_status": "string",
        "total_amount": "decimal(12,2)",
        "payment_method": "string",
        "shipping_address": "string",
        "src_insert_date": "date",
        "src_modified_date": "date",
        **_METADATA_COLUMNS,
    },
    composed_keys={"order_key": ["order_id"], "fk_customer_key": ["customer_id"]},
    rules={
        **required_rules("order_id", "customer_id"),
        "order_date": "order_date IS NOT NULL",
    },
)

ORDER_ITEMS = InsertOnlyEntity(
    name="order_items",
    sources=(schemas.A_ORDER_ITEMS, schemas.B_ORDER_ITEMS),
    schema={
        "order_item_key": "string",
        "order_item_id": "string",
        "order_id": "string",
        "product_id": "string",
        "fk_order_key": "string",
        "fk_product_key": "string",
        "quantity": "int",
        "unit_price": "decimal(10,2)",
        "discount": "decimal(10,6)",
        "line_total": "decimal(12,2)",
        "src_insert_date": "date",
        **_METADATA_COLUMNS,
    },
    composed_keys={
        "order_item_key": ["order_item_id"],
        "fk_order_key": ["order_id"],
        "fk_product_key": ["product_id"],
    },
    rules={
        **required_rules("order_item_id", "order_id", "product_id"),
        "quantity": "quantity > 0",
    },
    recency=None,
    uneven_key="fk_order_key",
)

CATEGORIES = SnapshotEntity(
    name="product_categories",
    sources=(schemas.A_CATEGORIES, schemas.B_CATEGORIES),
    schema={
        "category_key": "string",
        "category_id": "string",
        "category_name": "string",
        "parent_category": "string",
        "datasource": "string",
        "is_quarantined": "boolean",
    },
    composed_keys={"category_key": ["category_id"]},
    rules=required_rules("category_id", "category_name"),
)

REVIEWS = InsertOnlyEntity(
    name="product_reviews",
    sources=(schemas.REVIEW_FILE,),
    schema={
        "review_id": "string",
        "product_id": "string",
        "customer_id": "string",
        "rating": "int",
        "review_text": "string",
        "review_date": "date",
        **_METADATA_COLUMNS,
    },
    parsed={"rating": parse_int("rating"), "review_date": parse_date("review_date")},
    rules={
        **required_rules("review_id", "product_id", "customer_id"),
        "rating": "rating IN (1,2,3,4,5)",
    },
    recency="review_date",
)

SILVER_TABLES = (CUSTOMERS, PRODUCTS, CATEGORIES, ORDERS, REVIEWS, ORDER_ITEMS)
"""The standard tables, which every scheduled run maintains."""

# Optional tables for teams that need the changes the standard merges ignore.
NULL_SAFE_CUSTOMERS = replace(CUSTOMERS, name="customers_null_safe", null_safe=True)
LATEST_ORDERS = UpsertEntity(
    name="orders_latest",
    sources=ORDERS.sources,
    schema=ORDERS.schema,
    composed_keys=ORDERS.composed_keys,
    rules=ORDERS.rules,
)
OPTIONAL_TABLES = (NULL_SAFE_CUSTOMERS, LATEST_ORDERS)
