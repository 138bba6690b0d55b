import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.frames import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support.disk import shuffle_files, total_size
from touchline.operators import joins

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture
def fresh_text(sample_rows):
    """Return a function that builds clean, unseen text from the words of high-quality sample documents in reverse."""
    high_quality_ids = {
        label["doc_id"] for label in sample_rows("labels") if label["quality"] == 1
    }
    texts = dict.fromkeys(
        doc["text"]
        for doc in sample_rows("documents")
        if doc["doc_id"] in high_quality_ids
    )
    words = " ".join(texts).split()
    return lambda n_words: " ".join(words.pop() for _ in range(n_words))


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, sample_dir, tmp_path, monkeypatch
):
    def fail_after_partial_write(spark, docs, sf_dir):
        docs.limit(1).write.parquet(str(tmp_path / "second.parquet"))
        raise InterruptedError

    def run_pipeline(first_stage, second_stage, sf_dir=sample_dir):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("first", first_stage), ("second", second_stage)],
        )
        return sorted(
            row.doc_id
            for row in corpus_pipeline.run(spark, sf_dir, str(tmp_path)).collect()
        )

    def make_filter_stage(condition):
        return lambda spark, docs, sf_dir: docs.filter(condition)

    def fail_if_rerun(*_):
        pytest.fail("a finished stage was run again")

    with pytest.raises(InterruptedError):
        run_pipeline(
            make_filter_stage("doc_id between 1 and 6"), fail_after_partial_write
        )
    assert run_pipeline(fail_if_rerun, make_filter_stage("doc_id > 3")) == [4, 5, 6]
    assert run_pipeline(fail_if_rerun, fail_if_rerun) == [4, 5, 6]
    with pytest.raises(ValueError, match="holds results for"):
        run_pipeline(fail_if_rerun, fail_if_rerun, str(tmp_path / "other"))


@pytest.mark.parametrize(
    ("stage", "kept_ids"),
    [
        (corpus_pipeline.filter_quality, [0, 3, 3, 4]),
        (corpus_pipeline.deduplicate_lines, [0, 1, 2, 3, 3, 4]),
        (corpus_pipeline.deduplicate_documents, [0, 1, 3, 4]),
        (corpus_pipeline.decontaminate, [0, 1, 2, 3, 3, 4]),
        (corpus_pipeline.tokenize, [0, 1, 2, 3, 3, 4]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, sample_dir, fresh_text, stage, kept_ids
):
    duplicate_text = fresh_text(100)
    input_rows = [
        (None, fresh_text(100)),
        (1, None),
        (2, ""),
        (3, duplicate_text),
        (3, duplicate_text),
        (4, fresh_text(50_000)),
    ]
    docs = spark.createDataFrame(
        [(*row, None, None, None) for row in input_rows], DOCUMENTS_SCHEMA
    ).coalesce(2)
    docs = with_conflicting_columns(
        docs, "score", "predicted", "leaks", "fingerprint", "ids"
    )
    result_df = stage(spark, docs, sample_dir)
    rows = result_df.collect()
    assert sorted(row.doc_id or 0 for row in rows) == kept_ids
    if stage is not corpus_pipeline.tokenize:
        assert result_df.dtypes == docs.dtypes
        assert_conflicting_columns_preserved(rows)
    assert stage(spark, docs.limit(0), sample_dir).collect() == []


def test_line_dedup_stage_cleans_up_shuffle_files_when_broadcast_is_disabled(
    spark, sample_dir, prose, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    texts = [f"It was {prose(3000)}" for _ in range(100)]
    docs = spark.createDataFrame(
        [(i, f"{text}\nMenu") for i, text in enumerate(texts)],
        "doc_id bigint, text string",
    )
    files_before = shuffle_files(spark)
    result_df = corpus_pipeline.deduplicate_lines(spark, docs, sample_dir)
    assert total_size(shuffle_files(spark) - files_before) < sum(map(len, texts)) / 10
    assert sorted(result_df.collect()) == list(
        enumerate([f"{texts[0]}\nMenu", *texts[1:]])
    )
