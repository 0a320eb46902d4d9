"""The source tables, and how their columns map to the common model.

Store A's column names are the common ones. `batch_date` is the day of the scheduled run by which a
row had arrived.
"""

from dataclasses import dataclass

from tillhouse.storage.frames import Schema

STORE_A, STORE_B = "store-a", "store-b"


@dataclass(frozen=True, eq=False)
class SourceTable:
    """A table definition using the source column names. The first column is the record ID."""

    name: str
    schema: Schema
    common_names: tuple[str, ...]
    datasource: str | None = None
    """The store identifier, or None if the table has its own `datasource` column."""
    percent_columns: tuple[str, ...] = ()
    """Common-model columns that hold fractions but are percentages in this source."""

    @property
    def id_column(self) -> str:
        return next(iter(self.schema))

    @property
    def renames(self) -> dict[str, str]:
        return dict(zip(self.schema, self.common_names, strict=True))

    @property
    def has_batches(self) -> bool:
        return "batch_date" in self.schema


def declare_table(name: str, schema: Schema) -> SourceTable:
    """Declare an additional source table, ingested into bronze with its source column names."""
    return SourceTable(name, dict(schema), tuple(schema))


def _declare_store_a_table(name: str, **schema: str) -> SourceTable:
    return SourceTable(name, schema, tuple(schema), STORE_A)


def _declare_store_b_table(
    name: str,
    store_a_table: SourceTable,
    percent_columns: tuple[str, ...] = (),
    **schema: str
) -> SourceTable:
    """Declare a store B table whose columns map by position to those of `store_a_table`."""
    return SourceTable(
        name, schema, store_a_table.common_names, STORE_B, percent_columns
    )


A_CUSTOMERS = _declare_store_a_table(
    "a_customers",
    customer_id="string",
    first_name="string",
    last_name="string",
    email="string",
    phone="string",
    address="string",
    city="string",
    state_code="string",
    zip_code="string",
    created_date="date",
    modified_date="date",
    batch_date="date",
)
B_CUSTOMERS = _declare_store_b_table(
    "b_customer_info",
    A_CUSTOMERS,
    cust_id="string",
    fname="string",
    lname="string",
    email_addr="string",
    phone_num="string",
    street="string",
    town="string",
    region_code="string",
    postal_code="string",
    create_dt="date",
    update_dt="date",
    batch_date="date",
)
A_PRODUCTS = _declare_store_a_table(
    "a_products",
    product_id="string",
    product_name="string",
    category="string",
    sub_category="string",
    price="decimal(10,2)",
    stock_qty="int",
    supplier_name="string",
    created_date="date",
    modified_date="date",
    batch_date="date",
)
B_PRODUCTS = _declare_store_b_table(
    "b_product_catalog",
    A_PRODUCTS,
    prod_id="string",
    prod_name="string",
    cat="string",
    sub_cat="string",
    list_price="decimal(10,2)",
    available_qty="int",
    vendor_name="string",
    create_dt="date",
    update_dt="date",
    batch_date="date",
)
A_ORDERS = _declare_store_a_table(
    "a_orders",
    order_id="string",
    customer_id="string",
    order_date="date",
    ship_date="date",
    order_status="string",
    total_amount="decimal(12,2)",
    payment_method="string",
    shipping_address="string",
    insert_date="date",
    modified_date="date",
    batch_date="date",
)
B_ORDERS = _declare_store_b_table(
    "b_order_log",
    A_ORDERS,
    ord_id="string",
    cust_id="string",
    ord_date="date",
    ship_dt="date",
    ord_status="string",
    grand_total="decimal(12,2)",
    pay_mode="string",
    ship_addr="string",
    create_dt="date",
    update_dt="date",
    batch_date="date",
)
A_ORDER_ITEMS = _declare_store_a_table(
    "a_order_items",
    order_item_id="string",
    order_id="string",
    product_id="string",
    quantity="int",
    unit_price="decimal(10,2)",
    discount="decimal(5,2)",
    line_total="decimal(12,2)",
    insert_date="date",
    batch_date="date",
)
B_ORDER_ITEMS = _declare_store_b_table(
    "b_order_details",
    A_ORDER_ITEMS,
    percent_columns=("discount",),
    detail_id="string",
    ord_id="string",
    prod_id="string",
    qty="int",
    price="decimal(10,2)",
    discount_pct="decimal(5,1)",
    amount="decimal(12,2)",
    create_dt="date",
    batch_date="date",
)
A_CATEGORIES = _declare_store_a_table(
    "a_product_categories",
    category_id="string",
    category_name="string",
    parent_category="string",
)
B_CATEGORIES = _declare_store_b_table(
    "b_product_categories",
    A_CATEGORIES,
    cat_id="string",
    cat_name="string",
    parent_cat="string",
)

_REVIEW_SCHEMA = {
    "review_id": "string",
    "product_id": "string",
    "customer_id": "string",
    "rating": "string",
    "review_text": "string",
    "review_date": "string",
    "datasource": "string",
    "batch_date": "date",
}
REVIEW_FILE = SourceTable("product_reviews", _REVIEW_SCHEMA, tuple(_REVIEW_SCHEMA))

BATCHED_STORE_TABLES = (
    A_CUSTOMERS,
    B_CUSTOMERS,
    A_PRODUCTS,
    B_PRODUCTS,
    A_ORDERS,
    B_ORDERS,
    A_ORDER_ITEMS,
    B_ORDER_ITEMS,
)
STORE_TABLES = {
    table.name: table for table in (*BATCHED_STORE_TABLES, A_CATEGORIES, B_CATEGORIES)
}
