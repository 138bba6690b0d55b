"""Tests for warehouse commits, the scratch directory and CSV I/O."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from tests.support.odd_tables import TEXTS
from tests.support.tables import assert_same_rows, index_by, rows
from touchline.sources import warehouse
from touchline.sources.csv_files import read_csv, write_csv
from touchline.sources.scratch import get_scratch_dir
from touchline.sources.warehouse import Upsert, Warehouse


def test_failed_commit_leaves_tables_unchanged(spark, odd, odd_dir, output_dir):
    tables = Warehouse(spark, odd_dir, output_dir)
    tables.commit(replace={"numbers": spark.range(3)})
    failing_df = spark.range(3).select((1 / col("id")).alias("id"))
    with pytest.raises(PySparkException):
        tables.commit(
            replace={"teams": tables["teams"].limit(1), "numbers": failing_df},
            progress={"job": 1},
        )
    reopened = Warehouse(spark, odd_dir, output_dir)
    assert (
        reopened["numbers"].count(),
        reopened["teams"].count(),
        reopened.progress,
    ) == (3, len(odd["teams"]), {})


def test_table_can_be_overwritten_by_query_that_reads_it(
    spark, odd, odd_dir, output_dir
):
    tables = Warehouse(spark, odd_dir, output_dir)
    tables.commit(append={"teams": spark.range(100, 102).toDF("team_id")})
    snapshot_df = tables["teams"]
    tables.commit(replace={"teams": snapshot_df.filter("team_id > 100")})
    assert snapshot_df.count() == len(odd["teams"]) + 2
    assert list(index_by("team_id", Warehouse(spark, output_dir)["teams"])) == [101]
    assert_same_rows(Warehouse(spark, odd_dir)["teams"], odd["teams"])


def test_conflicting_commit_from_second_writer_is_rejected(spark, odd_dir, output_dir):
    first_writer = Warehouse(spark, odd_dir, output_dir)
    second_writer = Warehouse(spark, odd_dir, output_dir)
    first_writer.commit(replace={"numbers": spark.range(1)})
    with pytest.raises(RuntimeError, match="another job"):
        second_writer.commit(replace={"numbers": spark.range(2)})


def test_upserts_keep_latest_rows_across_compactions(
    spark, odd_dir, output_dir, monkeypatch
):
    monkeypatch.setattr(warehouse, "MAX_FOLDERS_PER_TABLE", 2)
    tables = Warehouse(spark, odd_dir, output_dir)
    for step in range(4):
        tables.commit(
            append={
                "values": Upsert(
                    spark.range(step, step + 2).withColumn("step", lit(step)), ["id"]
                )
            }
        )
        assert len(tables.paths("values")) <= 2
    assert_same_rows(
        tables["values"], [{"id": key, "step": min(key, 3)} for key in range(5)]
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_csv_round_trip_preserves_arbitrary_text(spark, output_dir):
    texts = [
        *TEXTS,
        '"',
        '""',
        "\r",
        "\n",
        "a\rb",
        "\t",
        " ",
        "\\",
        '\\"',
        "null",
        "\ufeffmark",
        "nul\0byte",
        "x" * 100_000,
    ]
    df = spark.createDataFrame(
        [(text, text) for text in texts * 2], "first string, last string"
    )
    write_csv(df, output_dir)
    assert_same_rows(read_csv(spark, output_dir, df.schema), df)
