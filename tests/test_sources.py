import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tillhouse.sources.folder import SchemaMismatch, SourceFolder
from tillhouse.sources.schemas import A_CATEGORIES

# Synthetic strings that a misconfigured CSV reader would corrupt.
EDGE_CASE_TEXTS = [
    'a, "quoted" word',
    "ends in a backslash\\",
    'backslash before a quote \\" here',
    "two\nlines",
    "two\r\nlines",
    "  padded  ",
    "   ",
    "#not a comment",
    "箱は青いです 🙂",
]


def test_missing_and_extra_columns_raise_schema_mismatch(spark, tmp_path):
    drifted_table = pa.table(
        {"category_id": ["1"], "category_name": ["Home"], "colour": ["red"]}
    )
    pq.write_table(drifted_table, tmp_path / f"{A_CATEGORIES.name}.parquet")
    with pytest.raises(SchemaMismatch, match="missing.*parent_category.*extra.*colour"):
        SourceFolder(spark, str(tmp_path)).read(A_CATEGORIES)
    with pytest.raises(SchemaMismatch):
        SourceFolder(spark, str(tmp_path)).stream_common([A_CATEGORIES])
