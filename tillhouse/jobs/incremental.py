"""Incremental updates of the fact table and monthly revenue, avoiding full rebuilds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.functions import exprs
from tillhouse.functions.dates import date_literal, from_date_key, midnight_utc
from tillhouse.functions.money import TOTAL_TYPE, total
from tillhouse.jobs.silver import merge_batches
from tillhouse.operators.joins import skew_join, sparse_join
from tillhouse.parallel import parallel_map, run_parallel
from tillhouse.plans import star
from tillhouse.plans.calendar import in_calendar
from tillhouse.plans.silver import ORDER_ITEMS, ORDERS
from tillhouse.plans.warehouse import Lake
from tillhouse.sources.folder import SourceFolder, get_batch_dates
from tillhouse.storage.layouts import MonthlyTable
from tillhouse.storage.scratch import materialize, working_copies
from tillhouse.storage.table import Table

_MONTHLY_SCHEMA = {
    "as_of_date": "date",
    "year": "int",
    "month_number": "int",
    "total_orders": "bigint",
    "total_revenue": TOTAL_TYPE,
}


class IncrementalFactTable:
    """An append-only fact table built from orders and lines that may arrive in different loads.

    Clean lines with no matching order are buffered in a separate table, so a late-arriving order
    never triggers a full scan of the lines. Once the order arrives, its lines leave the buffer
    permanently: they become facts if the order is clean and are dropped if it is quarantined.

    Each job keeps both tables under its own `name` and detects new rows from silver itself, so it
    does not matter which job wrote silver. A `layout` partitioned by month adds a shuffle of all
    fact rows, which is only worthwhile for jobs that read individual months.
    """

    def __init__(
        self, lake: Lake, name: str, layout: type[Table] = MonthlyTable
    ) -> None:
        self.spark = lake.spark
        self.orders = lake.silver_table(ORDERS)
        self.lines = lake.silver_table(ORDER_ITEMS)
        line_schema = {name: ORDER_ITEMS.schema[name] for name in star.LINE_COLUMNS}
        self.waiting = lake.table(f"gold/{name}_waiting_lines", line_schema)
        fact_schema = {**star.FACT_SCHEMA, "came_after_order": "boolean"}
        self.facts = layout(lake.spark, f"{lake.root}/gold/{name}_facts", fact_schema)

    def add_day(self, day: date) -> None:
        """Process silver rows inserted after the last processed date, up to and including `day`."""
        label, is_processed = str(day), "false"
        if prior_loads := self.waiting.loads(before=label):
            is_processed = _inserted_on_or_before(
                date.fromisoformat(prior_loads[-1].label)
            )
        is_new = f"{_inserted_on_or_before(day)} AND NOT {is_processed}"
        lines = self.lines.read()
        orders = self.orders.read()
        self._extend(
            label,
            lines.filter(is_new),
            orders.filter(is_new),
            orders.filter(is_processed),
        )

    def catch_up(self) -> None:
        """Process all new silver rows, or run a full refresh if silver was rebuilt or corrected.

        Each load is labeled with the versions of the two silver tables it processed. An
        interrupted load is completed first.
        """
        last_labels = [
            load.label
            for table in (self.facts, self.waiting)
            for load in table.loads()[-1:]
        ]
        current_label = f"{self.orders.version():09d}-{self.lines.version():09d}"
        for label in sorted({*last_labels, current_label} - {f"{0:09d}-{0:09d}"}):
            if self.facts.holds(label) and self.waiting.holds(label):
                continue
            prior_loads = self.waiting.loads(before=label)
            orders_from, lines_from = (
                map(int, prior_loads[-1].label.split("-")) if prior_loads else (0, 0)
            )
            checkpoints = ((self.orders, orders_from), (self.lines, lines_from))
            if any(table.was_replaced_after(version) for table, version in checkpoints):
                self._extend(
                    current_label,
                    self.lines.read(),
                    self.orders.read(),
                    old_orders=None,
                )
                return
            orders_to, lines_to = map(int, label.split("-"))
            self._extend(
                label,
                self.lines.read_between(lines_from, lines_to),
                self.orders.read_between(orders_from, orders_to),
                self.orders.read_between(0, orders_from),
            )

    def _extend(
        self,
        label: str,
        lines: DataFrame,
        new_orders: DataFrame,
        old_orders: DataFrame | None,
    ) -> None:
        """Append facts for newly matched lines and orders, or overwrite if `old_orders` is None.

        Most lines arrive with their order. Only unmatched lines are looked up in `old_orders`, in
        a single scan that shuffles only the orders they reference.
        """
        lines = lines.filter("NOT is_quarantined").select(*star.LINE_COLUMNS)
        hot_keys, write_facts = self.lines.hot_keys(), self.facts.replace
        if old_orders is not None:
            lines, write_facts = (
                lines.union(self.waiting.read(before=label)),
                self.facts.append,
            )
        facts, orphan_lines = _facts(
            lines, new_orders, hot_keys, late=False
        ), _find_orphan_lines(lines, new_orders)
        if old_orders is not None:
            orphan_lines = materialize(orphan_lines)
            lookup_keys = orphan_lines.selectExpr(
                "fk_order_key AS order_key"
            ).distinct()
            matched_orders = materialize(
                sparse_join(old_orders, lookup_keys, ["order_key"], "left_semi")
            )
            facts = facts.union(
                _facts(orphan_lines, matched_orders, hot_keys, late=True)
            )
            orphan_lines = _anti_join_orders(orphan_lines, matched_orders)
        run_parallel(
            self.spark,
            lambda: write_facts(self.facts.arranged(facts), label),
            lambda: self.waiting.replace(orphan_lines, label),
        )


def _inserted_on_or_before(day: date) -> str:
    return f"(inserted_date <= {midnight_utc(date_literal(day))})"


def _find_orphan_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return lines with no matching order.

    Like `_anti_join_orders`, but optimized for when most lines match: only the keys of the
    matching lines are shuffled.
    """
    order_keys = orders.selectExpr("order_key AS fk_order_key").hint("merge")
    orphan_keys = (
        lines.select("fk_order_key")
        .distinct()
        .join(order_keys, "fk_order_key", "left_anti")
    )
    return sparse_join(lines, materialize(orphan_keys), ["fk_order_key"], "left_semi")


def _anti_join_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    order_keys = orders.selectExpr("order_key AS fk_order_key")
    return skew_join(lines, order_keys, ["fk_order_key"], "left_anti")


def _facts(
    lines: DataFrame, orders: DataFrame, hot_keys: list[str], *, late: bool
) -> DataFrame:
    clean_orders = orders.filter("NOT is_quarantined").select(*star.ORDER_COLUMNS)
    facts = star.to_fact_rows(star.join_lines_to_orders(lines, clean_orders, hot_keys))
    return facts.withColumn("came_after_order", lit(late))


def find_previously_loaded_orders(facts: MonthlyTable, label: str) -> DataFrame:
    """Return the order keys in a load that already have fact rows in earlier loads.

    This only happens with late-arriving lines, so only their orders' month partitions are read.
    """
    late_facts = facts.read_load(label).filter("came_after_order")
    months = {
        month
        for (month,) in late_facts.selectExpr("fk_date_key DIV 100")
        .distinct()
        .collect()
    }
    prior_facts = facts.read_months(months, before=label)
    late_keys = late_facts.select("order_key").distinct()
    return (
        skew_join(prior_facts, late_keys, ["order_key"], "left_semi")
        .select("order_key")
        .distinct()
    )


def update_monthly_totals(totals: Table, facts: MonthlyTable, day: date) -> None:
    """Add one daily load's facts to the previous totals and append a snapshot as of `day`."""
    label = str(day)
    order_date = from_date_key("fk_date_key")
    counted_orders = find_previously_loaded_orders(facts, label).selectExpr(
        "*", "true AS is_counted"
    )
    metrics = (
        facts.read_load(label)
        .filter(in_calendar(order_date))
        .groupBy("order_key")
        .agg(*exprs(fk_date_key="max(fk_date_key)", total_revenue="sum(line_total)"))
        .join(counted_orders, "order_key", "left")
        .selectExpr(
            f"year({order_date}) AS year",
            f"month({order_date}) AS month_number",
            "if(is_counted, 0L, 1L) AS total_orders",
            "total_revenue",
        )
    )
    if prior_loads := totals.loads():
        previous_totals = totals.read().filter(
            f"as_of_date = '{prior_loads[-1].label}'"
        )
        metrics = metrics.union(previous_totals.drop("as_of_date"))
    updated_totals = metrics.groupBy("year", "month_number").agg(
        *exprs(
            as_of_date=date_literal(day),
            total_orders="sum(total_orders)",
            total_revenue=total("total_revenue"),
        )
    )
    totals.append(updated_totals, label)


def monthly_revenue_incremental(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Process each batch of orders and lines and return a snapshot of monthly totals per batch.

    Existing snapshots are not recomputed, even if silver is corrected later.
    """
    lake = Lake(spark, lake_root)
    folder = SourceFolder(spark, source_dir)
    fact_table = IncrementalFactTable(lake, "monthly")
    totals = lake.table("gold/monthly_revenue", _MONTHLY_SCHEMA)
    sources = {
        entity: folder.read_common(entity.sources) for entity in (ORDERS, ORDER_ITEMS)
    }
    parallel_map(
        spark, lambda entity: merge_batches(lake, entity, sources[entity]), sources
    )
    for batch_date in get_batch_dates(*sources.values()):
        if not totals.holds(str(batch_date)):
            with working_copies(spark):
                fact_table.add_day(batch_date)
            update_monthly_totals(totals, fact_table.facts, batch_date)
    return totals.read()
