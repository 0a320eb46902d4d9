"""Three merge strategies: insert-only, upsert and slowly changing dimension (SCD) Type 2.

Each has two forms that produce the same table. The incremental form takes the target rows and one
load, and returns the rows to write. The replay form rebuilds the table from any number of loads in
a fixed number of passes. Rows carry the columns from `add_audit_columns`, and `inserted_date`
identifies the load.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from tillhouse.functions import exprs
from tillhouse.functions.text import format_column_list, quote_name
from tillhouse.operators.joins import HotKeyObserver, split_by_bloom_filter, sparse_join
from tillhouse.storage.scratch import materialize


def get_new_rows(target_df: DataFrame, load_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of a load whose key is not in the target. Null keys never match.

    A plain anti-join would shuffle every target key, however small the load. Instead, a Bloom
    filter first prunes the target keys to those in the load, without shuffling the rest. That
    leaves the few keys that already exist, and only their rows in the load need a shuffle.
    """
    incoming_keys = load_df.select(quote_name(key)).distinct()
    candidate_keys, _ = split_by_bloom_filter(
        target_df.select(quote_name(key)), load_df, [key], load_df.count()
    )
    existing_keys = candidate_keys.distinct().join(incoming_keys, key, "left_semi")
    return sparse_join(load_df, existing_keys, [key], "left_anti")


def replay_inserts(
    loads_df: DataFrame, key: str, observer: HotKeyObserver | None = None
) -> DataFrame:
    """Return every row from each key's first load, including duplicates within that load.

    A window would send all rows of a key to one task. This aggregates the keys instead, and joins
    back only those that appear in more than one load. Rows with other keys are not shuffled. An
    `observer` collects its metrics during the same scan of the keys.
    """
    keys_df = (
        observer.over(loads_df.select(key, "inserted_date", observer.key))
        if observer
        else loads_df
    )
    multi_load_keys = materialize(
        keys_df.groupBy(key)
        .agg(*exprs(_first_load="min(inserted_date)", _last_load="max(inserted_date)"))
        .filter("_first_load < _last_load")
    )
    is_later_load = "inserted_date > _first_load"
    return sparse_join(
        loads_df,
        multi_load_keys,
        [key],
        "left_anti",
        is_later_load,
        multi_load_keys.count(),
    )


def get_upsert_rows(
    target_df: DataFrame, load_df: DataFrame, key: str, version_column: str
) -> DataFrame:
    """Return the rows of a load that are new, or no older than the target row by `version_column`.

    Keys must be unique on both sides. An updated row keeps its original `inserted_date`.
    """
    existing_df = target_df.selectExpr(
        quote_name(key),
        f"{quote_name(version_column)} AS _version",
        "inserted_date AS _inserted",
    )
    return (
        load_df.join(existing_df, key, "left")
        .filter(f"_version IS NULL OR {quote_name(version_column)} >= _version")
        .selectExpr(
            *_select_exprs(
                load_df.columns, inserted_date="coalesce(_inserted, inserted_date)"
            )
        )
    )


def replay_upserts(
    loads_df: DataFrame, key: str, version_column: str, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row per key, by `version_column`, then load time, then `tie_breakers`."""
    sort_columns = dict.fromkeys(
        [version_column, "inserted_date", *tie_breakers, *loads_df.columns]
    )
    return (
        loads_df.groupBy(key)
        .agg(
            *exprs(
                _last=f"max(struct({format_column_list(sort_columns)}))",
                _first="min(inserted_date)",
            )
        )
        .selectExpr(*_select_exprs(loads_df.columns, "_last", inserted_date="_first"))
    )


def next_versions(
    current_df: DataFrame,
    load_df: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    null_safe: bool = False,
) -> DataFrame:
    """Return the current SCD Type 2 versions after a load, plus the versions that it expires.

    Keys must be unique on both sides. A row creates a version if its key has no current one, or if
    a tracked column changed. A change to or from null counts only with `null_safe`.
    """
    row_struct = f"struct({format_column_list(load_df.columns)})"
    expired_fields = _select_exprs(
        load_df.columns, "old", modified_date="new.inserted_date", is_current="false"
    )
    is_new_version = f"new IS NOT NULL AND (old IS NULL OR {_change_condition('old', 'new', tracked_columns, null_safe)})"
    expired_and_new = f"array(struct({', '.join(expired_fields)}), new)"
    changed_versions = (
        f"if(old.inserted_date <> new.inserted_date, {expired_and_new}, array(new))"
    )
    return (
        load_df.selectExpr(quote_name(key), f"{row_struct} AS new")
        .join(
            current_df.selectExpr(quote_name(key), f"{row_struct} AS old"), key, "full"
        )
        .selectExpr(f"inline(if({is_new_version}, {changed_versions}, array(old)))")
    )


def replay_history(
    loads_df: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    null_safe: bool = False,
) -> DataFrame:
    """Rebuild the full history that applying `next_versions` to each load would produce.

    Each row is compared with the last retained version, which is not always the previous row, so
    this is a fold over each key's rows. Keys must be unique within a load.
    """
    has_changed = _change_condition(
        "element_at(kept, -1)", "next", tracked_columns, null_safe
    )
    versions = (
        "aggregate(_rows, slice(_rows, 1, 1),"
        f" (kept, next) -> if({has_changed}, concat(kept, array(next)), kept))"
    )
    intervals = "transform(_kept, (v, i) -> struct(v AS _row, get(_kept, i + 1).inserted_date AS _end))"
    audit_exprs = {
        "modified_date": "coalesce(_end, _row.modified_date)",
        "is_current": "_end IS NULL",
    }
    return (
        _collect_rows_in_load_order(loads_df, key)
        .selectExpr(quote_name(key), f"{versions} AS _kept")
        .selectExpr(quote_name(key), f"inline({intervals})")
        .selectExpr(
            *_select_exprs(
                loads_df.columns, "_row", **audit_exprs, **{key: quote_name(key)}
            )
        )
    )


def replay_current(
    loads_df: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    null_safe: bool = False,
) -> DataFrame:
    """Return the current rows of `replay_history`, without building the expired ones."""
    has_changed = _change_condition("kept", "next", tracked_columns, null_safe)
    current_version = (
        f"aggregate(_rows, _rows[0], (kept, next) -> if({has_changed}, next, kept))"
    )
    return _collect_rows_in_load_order(loads_df, key).selectExpr(
        quote_name(key), f"inline(array({current_version}))"
    )


def _collect_rows_in_load_order(loads_df: DataFrame, key: str) -> DataFrame:
    value_columns = dict.fromkeys(
        name for name in ("inserted_date", *loads_df.columns) if name != key
    )
    sorted_rows = f"sort_array(collect_list(struct({format_column_list(value_columns)}))) AS _rows"
    return loads_df.groupBy(key).agg(*exprs(sorted_rows))


def _change_condition(
    old: str, new: str, tracked_columns: Iterable[str], null_safe: bool
) -> str:
    operator = "IS DISTINCT FROM" if null_safe else "<>"
    comparisons = [
        f"({old}.{name} {operator} {new}.{name})"
        for name in map(quote_name, tracked_columns)
    ]
    return f"({' OR '.join(comparisons) or 'false'})"


def _select_exprs(
    columns: Iterable[str], struct_name: str = "", /, **overrides: str
) -> list[str]:
    """Build select expressions for `columns`, from `struct_name` if given, applying `overrides`."""
    prefix = f"{struct_name}." if struct_name else ""
    return [
        f"{overrides.get(c, prefix + quote_name(c))} AS {quote_name(c)}"
        for c in columns
    ]
