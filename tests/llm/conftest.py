import pytest


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Reduce shuffle partitions, as these jobs write a file per partition in many small steps."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def small_blocks(monkeypatch):
    """Lower the block size so that even a tiny corpus is split into many blocks."""
    monkeypatch.setattr("tillhouse.llm.block_join.BLOCK_BYTES", 2_000)
