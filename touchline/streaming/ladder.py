"""Maintain ranks incrementally without a global sort of users.

Tied users share a rank, so ranks can be derived from a histogram of point totals (the *ladder*), which has far fewer
buckets than there are users. Each batch moves its users between buckets and upserts those whose count or rank changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from touchline.operators.joins import make_id_filter, prepare_lookup_table, union_all
from touchline.plans.game.leaderboard import with_shared_rank
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Upsert, Tables, Warehouse
from touchline.streaming.runner import Changes, Pace, run_stream

TOTALS, LADDER = "live_points", "live_rank_ladder"


def _get_points_histogram(tables: Tables) -> DataFrame:
    return tables[LADDER].filter("n_fans > 0")


def compute_ladder_changes(predictions: DataFrame, tables: Tables) -> Changes:
    """Return upserts for the user totals and buckets changed by `predictions`. Emptied buckets get a count of 0."""
    point_deltas = materialize(
        predictions.groupBy("user_id")
        .agg(F.sum("points_earned").alias("gain"))
        .filter("gain != 0")
    )
    user_filter = make_id_filter(point_deltas.select("user_id"))
    histogram = materialize(_get_points_histogram(tables))
    transitions = materialize(
        point_deltas.join(user_filter(tables["app_users"]), "user_id", "left_semi")
        .join(user_filter(tables[TOTALS]), "user_id", "left")
        .selectExpr(
            "user_id",
            "zeroifnull(total_points) as before",
            "zeroifnull(total_points) + gain as total_points",
        )
    )
    count_deltas = transitions.selectExpr(
        "stack(2, before, -1, total_points, 1) as (total_points, n_fans)"
    )
    counts = materialize(
        union_all([histogram, count_deltas])
        .groupBy("total_points")
        .agg(F.sum("n_fans").alias("n_fans"))
    )
    changed_buckets = with_shared_rank(counts).join(
        histogram, histogram.columns, "left_anti"
    )
    totals = transitions.drop("before").sortWithinPartitions("user_id")
    return {
        TOTALS: Upsert(totals, ["user_id"]),
        LADDER: Upsert(changed_buckets, ["total_points"]),
    }


def stream_rank_ladder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Update the rank of each point total as scored predictions arrive, and return the ranked histogram.

    Every user starts with 0 points; `live_points` only stores users whose total has changed since.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    if LADDER not in warehouse:
        zero_totals = warehouse["app_users"].selectExpr("user_id", "0L as total_points")
        initial_bucket = zero_totals.groupBy("total_points").agg(
            count("*").alias("n_fans"), expr("1L as rank_shared")
        )
        initial_changes = {
            TOTALS: Upsert(zero_totals.limit(0), ["user_id"]),
            LADDER: Upsert(initial_bucket, ["total_points"]),
        }
        warehouse.commit(append=initial_changes)
    prediction_stream = warehouse.stream(
        "user_predictions", pace.max_files_per_batch
    ).select("user_id", "points_earned")
    run_stream(
        warehouse,
        "stream_rank_ladder",
        prediction_stream,
        lambda batch: compute_ladder_changes(batch, warehouse),
        pace,
    )
    return _get_points_histogram(warehouse)


def live_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's points and shared rank from the `stream_rank_ladder` output. User filters are pushed down."""
    tables = Warehouse(spark, data_dir)
    totals = (
        tables["app_users"]
        .select("user_id")
        .join(tables[TOTALS], "user_id", "left")
        .fillna(0, ["total_points"])
    )
    return totals.join(
        prepare_lookup_table(_get_points_histogram(tables)), "total_points"
    ).select("user_id", "total_points", "rank_shared")
