"""The leaderboard and users' prediction histories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_first,
    get,
    lit,
    percentile_approx,
    posexplode,
    struct,
    zeroifnull,
)

from touchline.functions.football import accuracy_percentage
from touchline.operators.joins import prepare_lookup_table
from touchline.operators.merge import upsert
from touchline.operators.ordering import (
    MAX_PAGE_SIZE,
    validate_pagination,
    add_row_number,
    page,
    add_running_aggregates,
    top_n_per_group,
)
from touchline.sources.warehouse import Warehouse

COUNTERS = ("total_predictions", "correct_predictions", "total_points")
TOTALS = (*COUNTERS, "accuracy_percentage")
RANKS = ("rank_sequential", "rank_shared")

CUTOFF_PERCENTILES = (50, 75, 90, 99)
# Accuracy for `percentile_approx`: a cutoff's relative rank error is at most 1 / CUTOFF_ACCURACY.
CUTOFF_ACCURACY = 10_000


def leaderboard_order() -> list[Column]:
    """Return the leaderboard sort order: points descending, with ties broken by user id."""
    return [desc("total_points"), asc("user_id")]


def with_accuracy(counters: DataFrame) -> DataFrame:
    accuracy = accuracy_percentage(col("correct_predictions"), col("total_predictions"))
    return counters.withColumn("accuracy_percentage", accuracy)


def prediction_totals(predictions: DataFrame) -> DataFrame:
    """Aggregate predictions into `TOTALS` per user. Unsettled ones count, but not as correct. Supports streaming."""
    counters = predictions.groupBy("user_id").agg(
        count("*").alias("total_predictions"),
        count_if("is_correct").alias("correct_predictions"),
        F.sum(zeroifnull("points_earned")).alias("total_points"),
    )
    return with_accuracy(counters)


def with_zero_totals(users: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join `totals` onto `users`, filling missing totals with zero."""
    return users.join(totals, "user_id", "left").withColumns(
        {name: zeroifnull(name) for name in TOTALS}
    )


def with_ranks(entries: DataFrame) -> DataFrame:
    """Add `rank_sequential`, which breaks ties by user id, and `rank_shared`, which is equal for tied users."""
    ranked = add_row_number(entries, leaderboard_order(), "rank_sequential")
    shared_ranks = prepare_lookup_table(
        ranked.groupBy("total_points").agg(
            F.min("rank_sequential").alias("rank_shared")
        )
    )
    return ranked.join(shared_ranks, "total_points").select(*entries.columns, *RANKS)


def with_shared_rank(points_histogram: DataFrame) -> DataFrame:
    """Add `rank_shared` to a histogram of user counts (`n_fans`) per distinct `total_points`."""
    cumulative = add_running_aggregates(
        points_histogram,
        [],
        [desc("total_points")],
        sums={"rank_shared": col("n_fans")},
    )
    return cumulative.withColumn("rank_shared", col("rank_shared") + 1)


def leaderboard(users: DataFrame, predictions: DataFrame) -> DataFrame:
    """Build the leaderboard table: every user with totals and ranks."""
    return with_ranks(
        with_zero_totals(
            users.select("user_id", "username"), prediction_totals(predictions)
        )
    )


class Leaderboard:
    """Per-user totals for incremental leaderboard updates by jobs that change predictions.

    The stored leaderboard is reused if it was last committed with `progress` and no job has changed the users or their
    predictions since. Otherwise the totals are recomputed from all predictions.
    """

    _COUNTED = "leaderboard/counted"

    def __init__(self, warehouse: Warehouse):
        last_synced_commit = warehouse.progress.get(self._COUNTED)
        sources = ("leaderboard", "app_users", "user_predictions")
        self.is_stored = last_synced_commit is not None and not warehouse.changed_since(
            last_synced_commit, *sources
        )
        self.progress = {self._COUNTED: warehouse.n_commits + 1}
        if self.is_stored:
            self.entries = warehouse["leaderboard"].drop(*RANKS)
        else:
            users = warehouse["app_users"].select("user_id", "username")
            self.entries = with_zero_totals(
                users, prediction_totals(warehouse["user_predictions"])
            )

    def after(self, increments: DataFrame) -> DataFrame:
        """Add per-user `increments` to the `COUNTERS` and return the re-ranked leaderboard for the next commit."""
        joined = self.entries.join(
            increments.select("user_id", struct(*COUNTERS).alias("gain")),
            "user_id",
            "left",
        )
        updated = joined.withColumns(
            {name: col(name) + zeroifnull(f"gain.{name}") for name in COUNTERS}
        )
        return with_ranks(with_accuracy(updated.drop("gain")))


def build_unranked_entries(users: DataFrame) -> DataFrame:
    """Build leaderboard rows for new users, with zero totals and null ranks."""
    zeros = with_accuracy(
        users.withColumns({name: lit(0).cast("bigint") for name in COUNTERS})
    )
    return zeros.select(
        "user_id",
        "username",
        *TOTALS,
        *[lit(None).cast("bigint").alias(name) for name in RANKS],
    )


def build_leaderboard_entries(users: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return the username and totals of each known user with at least one prediction."""
    return (
        prediction_totals(predictions)
        .join(users, "user_id")
        .select("user_id", "username", *TOTALS)
    )


def merge_totals(warehouse: Warehouse, target: DataFrame) -> DataFrame:
    """Upsert current totals into `target` and commit it as the leaderboard. Returns rows with stored and shown ranks."""
    updates = build_leaderboard_entries(
        warehouse["app_users"], warehouse["user_predictions"]
    )
    merged = add_row_number(
        upsert(target, updates, ["user_id"], TOTALS), leaderboard_order(), "place"
    )
    warehouse.commit(replace={"leaderboard": merged.select(*target.columns)})
    ranks = [
        col("rank_shared").alias("stored_rank"),
        coalesce("rank_shared", "place").alias("shown_rank"),
    ]
    return merged.select("user_id", *TOTALS, *ranks, "merge_action")


def leaderboard_rebuild(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute every user's totals, accuracy and ranks from the stored predictions, and replace the leaderboard."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    board = leaderboard(warehouse["app_users"], warehouse["user_predictions"])
    warehouse.commit(
        replace={"leaderboard": board}, progress=Leaderboard(warehouse).progress
    )
    return warehouse["leaderboard"]


def leaderboard_top(
    spark: SparkSession, data_dir: str, skip: int = 0, limit: int = MAX_PAGE_SIZE
) -> DataFrame:
    """Return one page of the leaderboard without ranking all users."""
    tables = Warehouse(spark, data_dir)
    users = tables["app_users"].select("user_id", "username")
    entries = with_zero_totals(users, prediction_totals(tables["user_predictions"]))
    output_columns = (
        "username",
        "total_points",
        "total_predictions",
        "correct_predictions",
        "accuracy_percentage",
    )
    return page(entries, leaderboard_order(), skip, limit, "board_rank").select(
        "user_id", "board_rank", *output_columns
    )


def leaderboard_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the leaderboard totals between rebuilds, leaving the stored ranks unchanged.

    Newly inserted users have no stored rank yet and are shown with their position by points.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    return merge_totals(
        warehouse,
        warehouse.or_empty(
            "leaderboard", like=build_unranked_entries(warehouse["app_users"])
        ),
    )


def approx_leaderboard_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the points cutoffs for the top 50%, 25%, 10% and 1% of users without a global sort."""
    tables = Warehouse(spark, data_dir)
    quantiles = [percentile / 100 for percentile in CUTOFF_PERCENTILES]
    return (
        build_leaderboard_entries(tables["app_users"], tables["user_predictions"])
        .agg(
            count("*").alias("n_fans"),
            percentile_approx("total_points", quantiles, CUTOFF_ACCURACY).alias(
                "cutoffs"
            ),
        )
        .select("n_fans", posexplode("cutoffs").alias("place", "cutoff_points"))
        .select(
            get(lit(list(CUTOFF_PERCENTILES)), "place").alias("percentile"),
            "n_fans",
            "cutoff_points",
        )
    )


def prediction_history(
    spark: SparkSession, data_dir: str, skip: int = 0, limit: int = 50
) -> DataFrame:
    """Return one page of predictions per user, newest first. Null timestamps sort before all others."""
    validate_pagination(skip, limit)
    predictions = Warehouse(spark, data_dir)["user_predictions"].drop("season_id")
    newest_first = [desc_nulls_first("created_at"), desc("prediction_id")]
    return (
        top_n_per_group(
            predictions, ["user_id"], newest_first, skip + limit, "history_no"
        )
        .filter(col("history_no") > skip)
        .select("prediction_id", "user_id", "history_no", *predictions.columns[2:])
    )
