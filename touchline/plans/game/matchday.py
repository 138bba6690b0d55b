"""Post-matchday pipeline: load new results, update followers' feeds, settle due picks and re-rank the leaderboard.

Before loading, a run snapshots the existing results and goals as a baseline. The baseline is kept until the user tables
are committed atomically, so an interrupted run loses no feed items even if more pages arrive before the retry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from touchline.functions.football import is_played
from touchline.functions.time import DUMP_TIME
from touchline.operators.joins import (
    make_id_filter,
    count_rows_by_key,
    prepare_lookup_table,
    union_all,
)
from touchline.plans.fans.feed import (
    to_feed_items,
    filter_relevant_followers,
    fan_out_news,
    build_goal_news,
    build_result_news,
    get_subscriptions,
)
from touchline.plans.fans.feed_upkeep import BATCH_FEED
from touchline.plans.game.leaderboard import Leaderboard, with_shared_rank
from touchline.plans.game.seasons import (
    settle_ended_seasons,
    compute_settlement_increments,
)
from touchline.plans.ingest.season import pages_fingerprint
from touchline.plans.ingest.top_up import top_up
from touchline.plans.stages import StageTracker
from touchline.session import run_concurrently
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Warehouse

_BASELINE_PREFIX = "matchday/known"


def _snapshot_baseline(warehouse: Warehouse) -> None:
    """Snapshot the matches and record the maximum event id as a high-water mark.

    Stored files are immutable, so the matches are linked rather than copied. Appended events always get higher ids.
    """
    max_event_id = warehouse["match_events"].agg(F.max("event_id")).first()[0]
    warehouse.commit(
        link={_BASELINE_PREFIX: ["league_matches"]},
        progress={_BASELINE_PREFIX: {"last_event_id": max_event_id or 0}},
    )


def _find_new_results(warehouse: Warehouse) -> DataFrame:
    """Return the matches that have a score now but had none in the baseline.

    Results already in the feed are excluded, since a score can be published, retracted and then restored.
    """
    played_before = warehouse[_BASELINE_PREFIX].filter(is_played())
    results = materialize(
        warehouse["league_matches"]
        .filter(is_played())
        .join(played_before, "match_id", "left_anti")
    )
    if BATCH_FEED not in warehouse:
        return results
    published = (
        warehouse[BATCH_FEED]
        .filter("activity_type = 'match_result'")
        .selectExpr("related_match_id as match_id")
    )
    return results.join(
        make_id_filter(results.select("match_id"))(published).distinct(),
        "match_id",
        "left_anti",
    )


def _build_new_feed_items(warehouse: Warehouse) -> DataFrame:
    new_events = warehouse["match_events"].filter(
        col("event_id") > warehouse.progress[_BASELINE_PREFIX]["last_event_id"]
    )
    news = materialize(
        union_all(
            [
                build_goal_news(new_events, warehouse["league_matches"]),
                build_result_news(_find_new_results(warehouse)),
            ]
        )
    )
    followers = filter_relevant_followers(
        get_subscriptions(warehouse["user_follows"], warehouse["app_users"]), news
    )
    return materialize(to_feed_items(fan_out_news(news, followers), warehouse))


def _build_report(
    before: DataFrame, after: DataFrame, feed_items: DataFrame, settled: DataFrame
) -> DataFrame:
    rank_by_points = with_shared_rank(
        before.groupBy("total_points").agg(count("*").alias("n_fans"))
    )
    previous_ranks = before.select("user_id", "total_points").join(
        prepare_lookup_table(rank_by_points), "total_points"
    )
    rows_by_metric = {
        "n_new_results": feed_items.filter("activity_type = 'match_result'"),
        "n_new_goals": feed_items.filter("activity_type = 'goal'"),
        "n_settled": settled.filter("settled_now"),
    }
    return (
        after.join(
            previous_ranks.selectExpr("user_id", "rank_shared as previous_rank"),
            "user_id",
        )
        .join(count_rows_by_key(["user_id"], **rows_by_metric), "user_id", "left")
        .fillna(0, list(rows_by_metric))
        .select(
            "user_id", *rows_by_metric, "total_points", "rank_shared", "previous_rank"
        )
    )


def _fan_changes(warehouse: Warehouse, now: str) -> dict:
    feed_items, settled, board = run_concurrently(
        warehouse.spark,
        lambda: _build_new_feed_items(warehouse),
        lambda: settle_ended_seasons(warehouse, now),
        lambda: Leaderboard(warehouse),
    )
    ranked = board.after(
        compute_settlement_increments(warehouse["user_predictions"], settled)
    )
    tables = {
        "leaderboard": ranked,
        "matchday_report": _build_report(board.entries, ranked, feed_items, settled),
    }
    if not settled.filter("settled_now").isEmpty():
        tables["user_predictions"] = settled.drop("settled_now")
    return {
        "replace": tables,
        "append": {BATCH_FEED: feed_items},
        "progress": {**board.progress, _BASELINE_PREFIX: None},
    }


def matchday_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pages_dir: str | None = None,
    now: str = DUMP_TIME,
) -> DataFrame:
    """Incrementally load the football tables, add new results and goals to the feed, settle due picks and re-rank.

    Returns each user's counts of new feed items and settled picks, with their new and previous rank. Score corrections
    create no feed items. Seasons that ended before `now` are settled. Rerunning on the same pages is idempotent and
    returns the same report.
    """
    warehouse = Warehouse(spark, data_dir, output_dir).with_input(
        "site_pages", pages_dir
    )
    stages = StageTracker(
        warehouse, "matchday_refresh", f"{pages_fingerprint(warehouse)} {now}"
    )
    if stages.due("fans") or warehouse.progress.get(_BASELINE_PREFIX):
        if not warehouse.progress.get(_BASELINE_PREFIX):
            _snapshot_baseline(warehouse)
        top_up(warehouse)
        stages.finish("fans", **_fan_changes(warehouse, now))
    return warehouse["matchday_report"]
