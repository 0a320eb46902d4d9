"""Test the pipeline on a synthetic corpus with a case injected for each stage."""

from concurrent.futures import ThreadPoolExecutor, wait
from hashlib import sha256

import pytest

import corpus_pipeline
from tests.llm.support import make_documents, replace_words, random_text
from tests.support.results import executed_plan, collect_sorted_rows
from tillhouse.llm.frames import staged
from tillhouse.llm.queries import read_table
from tillhouse.llm.stages import cut_repeats
from tillhouse.storage.frames import create_small_df

PASSAGE = random_text(900, 60)
ITEM = random_text(901, 25)
CLEAN_TEXTS = {doc_id: random_text(doc_id, 80) for doc_id in range(60)} | {
    60: None,
    61: "",
}
TOXIC_TEXTS = {
    doc_id: f"{random_text(doc_id, 80)} grobnik" for doc_id in range(100, 125)
}
INJECTED_TEXTS = {
    200: CLEAN_TEXTS[0],
    201: replace_words(CLEAN_TEXTS[1], {79}),
    202: f"{random_text(202, 80)}\n{PASSAGE}",
    203: f"{PASSAGE}\n{random_text(203, 80)}",
    204: PASSAGE,
    205: f"{random_text(205, 80)} {replace_words(ITEM, {9})}",
}
EXPECTED_TEXTS = CLEAN_TEXTS | {202: INJECTED_TEXTS[202], 203: random_text(203, 80)}


def write_tables(spark, tables_dir, texts):
    docs = make_documents(
        spark, texts.items(), "score", "row", "contaminated", "n_removed"
    )
    docs = docs.selectExpr("*", "bigint(length(text)) AS n_chars")
    docs.write.parquet(f"{tables_dir}/documents.parquet")
    labels = [(i, int(i in TOXIC_TEXTS)) for i in texts if i < 120]
    create_small_df(spark, {"doc_id": "bigint", "toxic": "int"}, labels).write.parquet(
        f"{tables_dir}/labels.parquet"
    )
    items = make_documents(spark, [(1, ITEM)]).toDF("item_id", "text")
    items.write.parquet(f"{tables_dir}/benchmark.parquet")
    return str(tables_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    tables_dir = write_tables(
        spark,
        tmp_path_factory.mktemp("tables"),
        CLEAN_TEXTS | TOXIC_TEXTS | INJECTED_TEXTS,
    )
    stage_dfs = [read_table(spark, tables_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(staged(stage(spark, stage_dfs[-1], tables_dir)))
    return stage_dfs


def test_each_stage_drops_only_expected_documents(outputs):
    ids = [
        {doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")} for df in outputs
    ]
    dropped = [before - after for before, after in zip(ids, ids[1:], strict=False)]
    assert dropped == [set(TOXIC_TEXTS), {200, 201}, {204}, {205}, set()]


def test_columns_are_preserved_until_tokenisation(outputs):
    assert [df.dtypes for df in outputs[1:-1]] == [outputs[0].dtypes] * 4
    assert collect_sorted_rows(outputs[-2]) == [
        (i, text, *["mine"] * 4, None if text is None else len(text))
        for i, text in EXPECTED_TEXTS.items()
    ]


def test_token_ids_decode_to_cleaned_texts(outputs):
    assert collect_sorted_rows(outputs[-1], "doc_id", "decoded_sha256") == [
        (doc_id, sha256((text or "").encode()).hexdigest())
        for doc_id, text in EXPECTED_TEXTS.items()
    ]


def test_filtering_emptied_documents_does_not_reevaluate_udf(spark):
    deduplicated = cut_repeats(spark, make_documents(spark, INJECTED_TEXTS.items()), "")
    assert executed_plan(deduplicated).count("ArrowEvalPython") == 1


def test_result_is_unchanged_after_repeated_shuffle_output_loss(
    spark, tmp_path, outputs
):
    """Simulate executor loss by unregistering all shuffle outputs while the pipeline runs."""
    tables_dir = write_tables(
        spark, tmp_path, CLEAN_TEXTS | TOXIC_TEXTS | INJECTED_TEXTS
    )
    sc = spark.sparkContext
    spark_env, tracker, disrupted_jobs = sc._jsc.sc().env(), sc.statusTracker(), []
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            lambda: collect_sorted_rows(corpus_pipeline.run(spark, tables_dir))
        )
        while not wait([future], timeout=0.005).done:
            # Disrupt each job at most once, as Spark aborts a stage after a few consecutive failures.
            active_jobs = tracker.getActiveJobsIds()
            if active_jobs and min(active_jobs) > max(disrupted_jobs, default=-1):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                disrupted_jobs += active_jobs
    stages = [
        tracker.getStageInfo(stage_id)
        for job_id in disrupted_jobs
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert any(stage and stage.currentAttemptId > 0 for stage in stages)
    assert future.result() == collect_sorted_rows(outputs[-1])


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, write_tables(spark, tmp_path, {}))
        )
        == []
    )
