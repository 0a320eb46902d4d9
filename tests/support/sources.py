"""Source tables for tests. All names, addresses and texts are synthetic.

Rows are dictionaries keyed by common-model column names. A row's dates default to its batch date.
"""

import random
import uuid
from datetime import UTC, date, datetime, time
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.sources.schemas import REVIEW_FILE, STORE_TABLES

DAY_1 = date(2025, 3, 31)
DAY_2 = date(2025, 6, 30)
DAY_3 = date(2025, 9, 30)
TABLES = {**STORE_TABLES, REVIEW_FILE.name: REVIEW_FILE}
CONFIG_HEADER = (
    "table_name,source_db,datasource,load_type,watermark_column,is_active,target_path"
)
REVIEW_FILE_HEADER = (
    "ReviewID ProductID CustomerID Rating ReviewText ReviewDate datasource".split()
)

_NULLABLE_COLUMNS = (
    "customer_id first_name email phone product_id product_name price order_id order_date ship_date"
    " shipping_address order_item_id quantity discount review_id rating review_text review_date"
    " datasource"
).split()


def midnight(day):
    return datetime.combine(day, time(), UTC)


def make_customer(customer_id, batch_date=DAY_1, **overrides):
    return {
        "customer_id": customer_id,
        "first_name": "Ada",
        "last_name": "Vell",
        "email": f"{customer_id}@shop.example",
        "phone": None,
        "address": "1 Mill Lane",
        "city": "Oldtown",
        "state_code": "NO1",
        "zip_code": "01000",
        "created_date": date(2023, 1, 1),
        "modified_date": batch_date,
        "batch_date": batch_date,
    } | overrides


def make_product(product_id, batch_date=DAY_1, **overrides):
    return {
        "product_id": product_id,
        "product_name": f"Item {product_id}",
        "category": "Home",
        "sub_category": "Lamps",
        "price": 10,
        "stock_qty": 5,
        "supplier_name": "Brell Works",
        "created_date": date(2023, 1, 1),
        "modified_date": batch_date,
        "batch_date": batch_date,
    } | overrides


def make_order(order_id, batch_date=DAY_1, **overrides):
    return {
        "order_id": order_id,
        "customer_id": "C1",
        "order_date": batch_date,
        "ship_date": None,
        "order_status": "Placed",
        "total_amount": 10,
        "payment_method": "Card",
        "shipping_address": None,
        "insert_date": batch_date,
        "modified_date": batch_date,
        "batch_date": batch_date,
    } | overrides


def make_order_item(order_item_id, order_id, batch_date=DAY_1, **overrides):
    return {
        "order_item_id": order_item_id,
        "order_id": order_id,
        "product_id": "P1",
        "quantity": 1,
        "unit_price": 10,
        "discount": 0,
        "line_total": 10,
        "insert_date": batch_date,
        "batch_date": batch_date,
    } | overrides


def make_review(review_id, batch_date=DAY_1, **overrides):
    return {
        "review_id": review_id,
        "product_id": "P1",
        "customer_id": "C1",
        "rating": "4",
        "review_text": "Works well.",
        "review_date": str(batch_date),
        "datasource": "store-a",
        "batch_date": batch_date,
    } | overrides


def make_category(category_id, name, parent=None):
    return {
        "category_id": category_id,
        "category_name": name,
        "parent_category": parent,
    }


def write_sources(folder, **rows):
    """Write all source tables and a load config. Tables not named in `rows` are written empty."""
    append_sources(folder, **{name: rows.get(name, []) for name in TABLES})
    config_lines = [CONFIG_HEADER, *map(_config_line, STORE_TABLES.values())]
    Path(folder, "load_config.csv").write_text("\n".join(config_lines))
    return str(folder)


def append_sources(folder, **rows):
    """Append one Parquet file to each named table."""
    for name, records in rows.items():
        table, table_dir = TABLES[name], Path(folder, f"{name}.parquet")
        columns = {
            source_col: _to_arrow_array(
                [record[common_col] for record in records], table.schema[source_col]
            )
            for source_col, common_col in table.renames.items()
        }
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write, then rename, so a running stream never sees a partial file.
        pq.write_table(pa.table(columns), table_dir / "_arriving")
        (table_dir / "_arriving").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_review_file(
    folder, reviews, line_terminator="\n", header=tuple(REVIEW_FILE.schema)
):
    """Write reviews as CSV with minimal quoting, truncating each row to the header's length."""

    def format_field(value):
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"' if set(text) & set('",\r\n') else text
        )

    records = [header, *(list(row.values())[: len(header)] for row in reviews)]
    content = "".join(
        ",".join(map(format_field, record)) + line_terminator for record in records
    )
    Path(folder).mkdir(parents=True, exist_ok=True)
    Path(folder, f"{uuid.uuid4().hex}.csv").write_bytes(content.encode())


def write_dirty_copy(source_dir, target_dir):
    """Copy source tables with half as many rows again: repeated, incomplete, or on one hot key."""
    rng, tables = random.Random(1), {}
    for name, table in TABLES.items():
        arrow_table = pq.read_table(Path(source_dir, f"{name}.parquet"))
        rows = arrow_table.rename_columns(table.common_names).to_pylist()
        if table.has_batches:
            rows += [
                _make_dirty_row(row, rows, rng)
                for row in rng.sample(rows, len(rows) // 2)
            ]
        tables[name] = rows
    return write_sources(target_dir, **tables)


def _make_dirty_row(row, rows, rng):
    primary_key = next(iter(row))
    other_row = rng.choice(rows)
    skew_col = rng.choice([name for name in row if name.endswith("_id")])
    nullable_col = rng.choice([name for name in row if name in _NULLABLE_COLUMNS])
    blank = rng.choice(["", "  "]) if isinstance(row[nullable_col], str) else None
    return row | rng.choice(
        [
            {},
            {"batch_date": other_row["batch_date"]},
            {primary_key: other_row[primary_key]},
            {nullable_col: None},
            {nullable_col: None, "batch_date": other_row["batch_date"]},
            {nullable_col: blank},
            *[{skew_col: rows[0][skew_col]}] * 4,
        ]
    )


def _to_arrow_array(values, dtype):
    if dtype.startswith("decimal"):
        precision, scale = map(
            int, dtype.removeprefix("decimal(").removesuffix(")").split(",")
        )
        decimals = [None if value is None else Decimal(str(value)) for value in values]
        return pa.array(decimals, pa.decimal128(precision, scale))
    return pa.array(
        values, {"string": pa.string(), "int": pa.int32(), "date": pa.date32()}[dtype]
    )


def _config_line(table):
    source_names = {
        common_col: source_col for source_col, common_col in table.renames.items()
    }
    watermark = source_names.get("modified_date") or source_names.get("insert_date")
    load_fields = f"Incremental,{watermark}" if watermark else "Full,"
    store = table.datasource
    return f"retail.{table.name},{store}-db,{store},{load_fields},1,{store}"
