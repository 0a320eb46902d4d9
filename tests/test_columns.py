from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from tests.support.results import collect_sorted_rows
from tillhouse.operators import columns
from tillhouse.operators.dedup import keep_earliest, keep_latest
from tillhouse.storage.frames import create_small_df


def make_string_df(spark, names, *rows):
    return create_small_df(spark, dict.fromkeys(names.split(), "string"), rows)


def test_rename_columns_ignores_missing_and_keeps_unmapped_columns(spark):
    df = make_string_df(spark, "cust_id fname", ("C1", "Ada"))
    renames = {"cust_id": "customer_id", "FNAME": "first_name", "absent": "anything"}
    assert columns.rename_columns(df, renames).columns == ["customer_id", "fname"]


def test_rename_columns_can_swap_names(spark):
    swapped_df = columns.rename_columns(
        make_string_df(spark, "a b", ("1", "2")), {"a": "b", "b": "a"}
    )
    assert collect_sorted_rows(swapped_df, "a", "b") == [("2", "1")]


def test_drop_columns_is_case_sensitive_and_ignores_missing_columns(spark):
    df = make_string_df(spark, "id city phone.home", ("1", "x", "y"))
    assert columns.drop_columns(df, ["id", "CITY", "absent"]).columns == [
        "city",
        "phone.home",
    ]


def test_normalize_text_changes_only_listed_columns(spark):
    df = make_string_df(spark, "name email", ("  ada VELL ", " A@b "))
    assert collect_sorted_rows(columns.normalize_text(df, ["name", "absent"])) == [
        ("Ada Vell", " A@b ")
    ]


def test_composite_keys_concatenate_ids_with_datasource_and_skip_nulls(spark):
    df = make_string_df(
        spark, "id part datasource", ("C1", "2", "store-a"), (None, None, "store-b")
    )
    keyed_df = columns.add_composite_keys(
        df, {"key": ["id"], "long_key": ["id", "part"]}
    )
    assert collect_sorted_rows(keyed_df, "key", "long_key") == [
        ("C1-store-a", "C1-2-store-a"),
        ("store-b", "store-b"),
    ]


def test_audit_columns_mark_rows_as_current_and_unmodified(spark):
    audited_df = columns.add_audit_columns(make_string_df(spark, "id", ("1",)))
    assert collect_sorted_rows(
        audited_df, "inserted_date = modified_date", "is_current"
    ) == [(True, True)]


def test_to_common_model_converts_percentages_to_exact_fractions(spark):
    df = create_small_df(spark, {"pct": "decimal(5,1)"}, [(Decimal("12.5"),), (None,)])
    common_df = columns.to_common_model(
        df, {"pct": "discount"}, "store-b", ["discount"]
    )
    assert collect_sorted_rows(common_df) == [
        (None, "store-b"),
        (Decimal("0.125"), "store-b"),
    ]


def test_union_all_matches_columns_by_name_and_keeps_duplicates(spark):
    left_df = make_string_df(spark, "a b", ("1", "2"))
    right_df = make_string_df(spark, "b a", ("2", "1"))
    assert collect_sorted_rows(columns.union_all([left_df, right_df])) == [
        ("1", "2"),
        ("1", "2"),
    ]
    with pytest.raises(AnalysisException):
        columns.union_all([left_df, right_df.drop("a")])


def test_deduplication_breaks_ties_and_ranks_nulls_lowest(spark):
    df = make_string_df(
        spark,
        "key day value",
        ("k", None, "z"),
        ("k", "2", "a"),
        ("k", "2", "b"),
        (None, "1", "c"),
        (None, "3", "d"),
    )
    order_by = ["day", "value"]
    assert collect_sorted_rows(keep_latest(df, ["key"], order_by)) == [
        (None, "3", "d"),
        ("k", "2", "b"),
    ]
    assert collect_sorted_rows(keep_earliest(df, ["key"], order_by)) == [
        (None, "1", "c"),
        ("k", None, "z"),
    ]
