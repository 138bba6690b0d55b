"""Corpus preprocessing pipeline: quality filtering, line and document deduplication, decontamination, tokenization.

Each stage takes the Spark session, the previous stage's output, and the directory containing the `documents`,
`labels` and `benchmark` tables. Every stage except the last returns exactly its input columns, regardless of their
names. Empty input produces empty output.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from touchline.llm import bpe
from touchline.llm.decontamination import drop_contaminated
from touchline.llm.frames import read_table
from touchline.llm.jobs import load_vocabulary, quality_model
from touchline.llm.line_dedup import drop_recurring_lines
from touchline.llm.quality import filter_by_quality
from touchline.llm.simhash import drop_near_duplicates
from touchline.sources import files
from touchline.sources.scratch import get_scratch_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the classifier rejects, including null and empty texts. Duplicate rows get the same result."""
    return filter_by_quality(
        docs,
        quality_model(
            read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
        ),
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines and recompute `n_chars` if present. No rows are dropped, and null texts stay null.

    A recurring line is kept in the first document that contains it. Otherwise near duplicates would all lose their
    shared lines here, before the next stage can keep one of them.
    """
    deduped_df = drop_recurring_lines(docs, keep_first=True)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item. Null and empty texts are kept; duplicate rows get the same result."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens` and the BPE token `ids` for each row. Null and empty texts produce no tokens."""
    return bpe.encode(docs, load_vocabulary()).select(
        "doc_id", size("ids").cast("bigint").alias("n_tokens"), "ids"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def _unused_table_name(spark: SparkSession, folder: str, name: str) -> str:
    """Return `name`, suffixed with the attempt number if an interrupted run left files under that name."""
    candidates = (f"{name}_{attempt}" if attempt > 1 else name for attempt in count(1))
    return next(
        table
        for table in candidates
        if not files.exists(spark, f"{folder}/{table}.parquet")
    )


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run `STAGES` on `documents`, each reading the previous stage's materialized output, and return the final result.

    Outputs are written to `<stage>.parquet` in `output_dir`, which defaults to a new directory under
    `spark.checkpoint.dir`. A journal in its `_stages` subdirectory records completed stages, so a rerun reuses their
    output as is and resumes after them. Use a new `output_dir` whenever the input changes; one that was written from a
    different input directory raises `ValueError`.
    """
    output_dir = output_dir or files.make_unique_path(get_scratch_dir(spark))
    journal = files.Journal(spark, f"{output_dir}/_stages")
    input_path = files.qualify_path(spark, sf_dir)
    progress = journal.latest() or {"input": input_path, "tables": {}}
    if progress["input"] != input_path:
        raise ValueError(
            f"{output_dir} holds results for {progress['input']}, not for {input_path}"
        )
    docs = read_table(spark, sf_dir, "documents")
    stage_tables = progress["tables"]
    for name, stage in STAGES:
        if name not in stage_tables:
            stage_tables[name] = _unused_table_name(spark, output_dir, name)
            stage(spark, docs, sf_dir).write.parquet(
                f"{output_dir}/{stage_tables[name]}.parquet"
            )
            journal.add(progress)
        docs = read_table(spark, output_dir, stage_tables[name])
    return docs
