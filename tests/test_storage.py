from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from tests.support.results import collect_sorted_rows
from tests.support.sources import DAY_1, DAY_2, DAY_3
from tillhouse.parallel import run_parallel
from tillhouse.storage.extract import Extract
from tillhouse.storage.files import HadoopFileSystem
from tillhouse.storage.frames import create_small_df
from tillhouse.storage.scratch import materialize, get_shared_folder, working_copies
from tillhouse.storage.table import Table

SCHEMA = {"key": "string", "value": "int"}


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "odd [name] {1}"), SCHEMA)


@pytest.fixture
def keyed(spark, tmp_path):
    return Table(spark, str(tmp_path), SCHEMA, ["key"])


def test_table_is_empty_before_first_load(table):
    assert table.read().dtypes == list(SCHEMA.items())
    assert collect_sorted_rows(table.read()) == []


def test_retried_load_is_idempotent(table):
    table.append_rows([("a", 1)], "2025-01-01")
    table.append_rows([("a", 1)], "2025-01-01")
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_load_labels_must_increase_within_series(table):
    table.append_rows([("a", 1)], "stream.1")
    table.append_rows([("b", 2)], "2025-02-01")
    with pytest.raises(ValueError, match="comes after 2025-01-01"):
        table.append_rows([("c", 3)], "2025-01-01")


def test_failed_write_is_not_committed_and_can_be_retried(spark, table):
    failing_df = spark.range(0, 8, numPartitions=8).selectExpr(
        "string(id) AS key", "if(id = 7, raise_error('disk full'), 1) AS value"
    )
    with pytest.raises(PySparkException):
        table.append(failing_df, "1")
    assert not table.holds("1")
    table.append_rows([("a", 1)], "1")
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_keyed_table_upserts_rows(spark, keyed):
    keyed.append_rows([("a", 1), ("b", 1)], "1")
    keyed.append_rows([("b", 2), ("c", 2)], "2")
    assert collect_sorted_rows(keyed.read()) == [("a", 1), ("b", 2), ("c", 2)]
    assert collect_sorted_rows(
        keyed.read_matching(create_small_df(spark, {"key": "string"}, ["b"]))
    ) == [("b", 2)]
    assert collect_sorted_rows(keyed.read_load("2")) == [("b", 2), ("c", 2)]
    assert collect_sorted_rows(keyed.read(before="2")) == [("a", 1), ("b", 1)]


def test_replace_accepts_rows_derived_from_same_table(table):
    table.append_rows([("a", 1)])
    table.replace(table.read().selectExpr("key", "value + 1 AS value"))
    assert collect_sorted_rows(table.read()) == [("a", 2)]


def test_compaction_preserves_rows_labels_and_old_folders(keyed):
    keyed.compact_after = 2
    for number in (1, 2, 3):
        keyed.append_rows([("a", number)], str(number))
    assert len(keyed.loads()) == 1
    assert collect_sorted_rows(keyed.read()) == [("a", 3)]
    assert [keyed.holds(label) for label in "1234"] == [True, True, True, False]
    assert [Path(folder).is_dir() for folder in keyed.unused_folders()] == [True] * 3


def test_compaction_merges_small_loads_without_rewriting_large_load(spark, table):
    table.compact_after = 3
    table.append(spark.range(20_000).selectExpr("sha(string(id)) AS key", "0 AS value"))
    (large_load,) = table.loads()
    for number in (1, 2, 3):
        table.append_rows([("a", number)])
    assert [load == large_load for load in table.loads()] == [True, False]
    assert (table.read().count(), table.version()) == (20_003, 4)
    assert collect_sorted_rows(table.read_between(2, 3)) == [("a", 2)]


def test_discard_deletes_only_managed_folders(spark, table, tmp_path):
    fs = HadoopFileSystem(spark, str(tmp_path))
    unmanaged_dir = tmp_path / "foreign"
    unmanaged_dir.mkdir()
    table.append_rows([("a", 1)])
    (load,) = table.loads()
    fs.move(str(unmanaged_dir), f"{unmanaged_dir} moved")
    for folder in (
        f"{unmanaged_dir} moved",
        table.path,
        f"{load.path}/..",
        str(tmp_path),
    ):
        assert not fs.discard(folder) and Path(folder).exists()
    with pytest.raises(FileExistsError):
        fs.claim(f"{unmanaged_dir} moved")
    assert fs.discard(load.path) and not Path(load.path).exists()


def test_working_copies_from_any_thread_are_deleted_on_context_exit(spark):
    outer_df = materialize(spark.range(1))
    with working_copies(spark):
        (scoped_df,) = run_parallel(spark, lambda: materialize(outer_df))
        paths = [
            Path(urlparse(df.inputFiles()[0]).path) for df in (outer_df, scoped_df)
        ]
    assert [path.exists() for path in paths] == [True, False]


def test_extract_is_archived_under_replacement_date(spark, tmp_path):
    extract = Extract(spark, str(tmp_path), "orders", SCHEMA)
    for value, day in enumerate([DAY_1, DAY_2, DAY_2]):
        extract.replace(create_small_df(spark, SCHEMA, [("a", value)]), day)
    assert collect_sorted_rows(extract.read_stored(), "value", "folder", "run_day") == [
        (0, "archive/2025/06/30/orders", DAY_1),
        (2, "orders", DAY_2),
    ]
    assert collect_sorted_rows(extract.read(DAY_1)) == [("a", 0)]
    assert collect_sorted_rows(extract.read(DAY_2)) == [("a", 2)]
    assert collect_sorted_rows(extract.read(DAY_3)) == []


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(spark.range(3))
    assert collect_sorted_rows(df) == [(0,), (1,), (2,)]
    assert spark.conf.get("spark.checkpoint.dir") in df.inputFiles()[0]


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
