"""Release orders and order items from quarantine after the source store corrects them."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import exprs
from tillhouse.functions.dates import to_utc_date
from tillhouse.jobs import gold, silver
from tillhouse.operators.columns import add_composite_keys
from tillhouse.operators.joins import skew_join
from tillhouse.operators.merges import get_new_rows
from tillhouse.operators.rules import meets_all
from tillhouse.parallel import parallel_map
from tillhouse.plans.entity import Entity
from tillhouse.plans.silver import ORDER_ITEMS, ORDERS
from tillhouse.plans.star import FACT_ORDERS, FACT_SCHEMA
from tillhouse.plans.warehouse import Lake
from tillhouse.sources.folder import SourceFolder
from tillhouse.storage.scratch import materialize, working_copies
from tillhouse.storage.table import Table


def get_replaced_rows_table(lake: Lake, entity: Entity) -> Table:
    """The quarantined rows that corrections have taken the place of, for the stewards to review."""
    return lake.table(f"audit/released_{entity.name}", entity.schema)


def release_quarantined_rows(lake: Lake, entity: Entity, source_df: DataFrame) -> None:
    """Replace the rows of each fully quarantined key with the valid rows of its next valid batch.

    The replaced rows are audited first and the table is then updated atomically, so an
    interrupted release can be completed by rerunning it.
    """
    table = lake.silver_table(entity)
    key_cols = [entity.key]
    stored_df = table.read()
    quarantined_df = materialize(stored_df.filter("is_quarantined"))
    quarantined_keys_df = (
        get_new_rows(stored_df.filter("NOT is_quarantined"), quarantined_df, entity.key)
        .groupBy(key_cols)
        .agg(*exprs(stored_batch=f"min({to_utc_date('inserted_date')})"))
    )
    valid_df = add_composite_keys(source_df, entity.composed_keys).filter(
        meets_all(entity.rules.values())
    )
    newer_df = skew_join(
        valid_df,
        materialize(quarantined_keys_df),
        key_cols,
        "left_semi",
        "batch_date > stored_batch",
    )
    corrections_df = materialize(entity.replay(materialize(newer_df)))
    if corrections_df.isEmpty():
        return
    released_keys_df = corrections_df.select(key_cols)
    audit_table = get_replaced_rows_table(lake, entity)
    audit_table.append(
        get_new_rows(
            audit_table.read(),
            skew_join(quarantined_df, released_keys_df, key_cols, "left_semi"),
            entity.key,
        )
    )
    table.correct(
        skew_join(stored_df, released_keys_df, key_cols, "left_anti").unionByName(
            corrections_df
        )
    )


def quarantine_release(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Release corrected orders and order items, and return all fact rows recovered so far.

    The `released` column shows whether a fact's 'line', 'order' or 'both' left quarantine. Missing
    silver tables are bootstrapped from the source folder first.
    """
    lake = Lake(spark, lake_root)
    folder = SourceFolder(spark, source_dir)
    entities = (ORDERS, ORDER_ITEMS)
    with working_copies(spark):
        silver.bootstrap_missing_tables(lake, source_dir, entities)
        parallel_map(
            spark,
            lambda e: release_quarantined_rows(lake, e, folder.read_common(e.sources)),
            entities,
        )
    for entity in entities:
        silver.register_entity(lake, entity)
    label = "release." + "-".join(
        f"{lake.silver_table(e).version():09d}" for e in entities
    )
    if not gold.expectation_log(lake).holds(label):
        gold.refresh(lake, lake, (FACT_ORDERS,), label)

    facts_df = lake.gold(FACT_ORDERS)
    for entity, flag_col in zip(entities, ("by_order", "by_line"), strict=True):
        keys_df = (
            get_replaced_rows_table(lake, entity)
            .read()
            .selectExpr(entity.key, f"true AS {flag_col}")
        )
        facts_df = skew_join(facts_df, keys_df.distinct(), [entity.key], "left")
    released_expr = "if(by_line AND by_order, 'both', if(by_line, 'line', 'order'))"
    return facts_df.filter("by_line OR by_order").selectExpr(
        *FACT_SCHEMA, f"{released_expr} AS released"
    )
