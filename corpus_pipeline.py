"""From raw documents to the token ids of a clean, deduplicated training corpus.

spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import stages
from tillhouse.llm.frames import stage_and_clean_up
from tillhouse.llm.queries import read_table
from tillhouse.session import build_session

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.drop_copies),
    ("substring_dedup", stages.cut_repeats),
    ("decontamination", stages.drop_contaminated),
    ("byte_bpe", stages.tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, using `labels` and `benchmark` from `sf_dir`.

    Each stage's output is written as Parquet to the shared directory and read back by the next
    stage, so losing an executor never triggers recomputation of earlier stages.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
