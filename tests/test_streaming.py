"""Streaming jobs match the batch SQL results regardless of arrival order, including after crash recovery."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit

from tests.support.application import Application
from tests.support.tables import (
    assert_same_rows,
    index_by,
    select_fields,
    rows,
    run_sql,
    write_parquet_file,
    write_tables,
)
from touchline.operators.joins import fan_out
from touchline.plans.fans.feed import build_goal_news, get_subscriptions
from touchline.plans.game.picks import match_pick_game
from touchline.sources.warehouse import Warehouse
from touchline.streaming import fans, football, game, ladder, reminders
from touchline.streaming.feed import (
    compute_feed_changes,
    live_feed,
    stream_activity_feed,
    stream_news_feed,
    stream_result_feed,
)
from touchline.streaming.runner import Pace

ONE_FILE_PER_BATCH = Pace(max_files_per_batch=1)
SOURCES = {
    football.stream_page_ingest: "site_pages",
    football.stream_event_ingest: "match_events",
    football.stream_standings: "league_matches",
    stream_activity_feed: "match_events",
    fans.stream_follower_counts: "api_requests",
    game.stream_pick_cooldown: "api_requests",
    game.stream_leaderboard: "user_predictions",
    ladder.stream_rank_ladder: "user_predictions",
    reminders.stream_pick_reminders: "api_requests",
}


@pytest.fixture
def feed(spark, odd, tmp_path, output_dir, monkeypatch):
    def run(job, source, **options):
        """Stream the shuffled rows as three files, crashing the first run between the warehouse and Spark commits."""
        input_dir = write_tables(tmp_path / "input", odd, skip=[source])
        original_commit = Warehouse.commit

        def write_part(part):
            write_parquet_file(
                Path(input_dir) / f"{source}.parquet" / f"{part}.parquet",
                source,
                odd[source][part::3],
            )

        def commit_then_crash(self, **changes):
            original_commit(self, **changes)
            if "progress" in changes:
                raise InterruptedError

        write_part(0)
        with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
            patched.setattr(Warehouse, "commit", commit_then_crash)
            job(
                spark,
                input_dir,
                output_dir=output_dir,
                pace=ONE_FILE_PER_BATCH,
                **options,
            )
        write_part(1)
        write_part(2)
        return job(
            spark, input_dir, output_dir=output_dir, pace=ONE_FILE_PER_BATCH, **options
        )

    return run


@pytest.mark.parametrize("job", SOURCES, ids=lambda job: job.__name__)
def test_stream_output_matches_batch(spark, feed, odd_dir, output_dir, job):
    assert_same_rows(feed(job, SOURCES[job]), run_sql(job.__name__, odd_dir))
    warehouse = Warehouse(spark, output_dir)
    if job is fans.stream_follower_counts:
        follows_df = (
            warehouse["live_follows"]
            .filter("is_following")
            .drop("at_start", "is_following")
        )
        assert_same_rows(follows_df, run_sql("follow_requests_apply", odd_dir))
    if job is game.stream_pick_cooldown:
        assert_same_rows(warehouse["live_picks"], run_sql("pick_cooldown", odd_dir))
    if job is ladder.stream_rank_ladder:
        ranks_df = ladder.live_ranks(spark, output_dir)
        assert_same_rows(
            ranks_df,
            [
                select_fields(row, ranks_df.columns)
                for row in run_sql("leaderboard_rebuild", odd_dir)
            ],
        )
    if job is reminders.stream_pick_reminders:
        assert not warehouse["live_reminders"].filter("not stands").isEmpty()


def test_result_feed_emits_each_result_once_with_one_day_horizon(feed, odd_dir):
    items_df = feed(stream_result_feed, "league_matches", horizon_days=1)
    assert_same_rows(
        items_df.drop("related_match_id", "title"),
        run_sql("announced_results", odd_dir),
    )


def test_match_pick_stream_retracts_superseded_picks(
    spark, feed, odd_dir, tmp_path, small_models, output_dir
):
    live_df = feed(game.stream_match_pick_game, "api_requests", model_dir=small_models)
    batch_df = match_pick_game(spark, odd_dir, small_models, str(tmp_path / "batch"))
    expected_df = batch_df.groupBy("user_id").agg(
        count("*").alias("new_picks"),
        count_if("overridden").alias("override_picks"),
        count_if(expr("overridden and is_correct")).alias("override_points"),
        F.sum("points_earned").alias("new_points"),
    )
    leaderboard_df = Warehouse(spark, str(tmp_path / "batch"))["leaderboard"]
    assert_same_rows(
        live_df, expected_df.join(leaderboard_df, "user_id").select(*live_df.columns)
    )

    scored_df = Warehouse(spark, output_dir)["live_scored_picks"]
    assert not scored_df.filter("not stands").isEmpty()
    assert_same_rows(
        scored_df.filter("stands").select("request_id", "p_home"),
        batch_df.select("request_id", "p_home"),
    )


def test_news_feed_fans_out_all_applied_updates_to_followers(spark, feed, odd):
    statuses = Application(odd).serve("update_team", "update_player")
    known_user_ids = {user["user_id"] for user in odd["app_users"]}
    expected = set()
    for request in (
        row
        for row in odd["api_requests"]
        if statuses.get(row["request_id"]) == "applied"
    ):
        entity_type = request["route"].removeprefix("update_")
        received_at = request["received_at"]
        team_id = (
            request["team_id"]
            if entity_type == "team" or "team_id" in (request["sent_fields"] or [])
            else None
        )
        player_id = request["player_id"] if entity_type == "player" else None
        for follow in odd["user_follows"]:
            matches_target = (
                follow["team_id"] == team_id
                if follow["player_id"] is None
                else follow["player_id"] == player_id
            )
            has_target = (follow["team_id"], follow["player_id"]) != (None, None)
            if (
                has_target
                and matches_target
                and follow["user_id"] in known_user_ids
                and (follow["followed_at"] or received_at) <= received_at
            ):
                expected.add(
                    (
                        follow["user_id"],
                        request["request_id"],
                        f"{entity_type}_news",
                        team_id,
                        player_id,
                        received_at,
                    )
                )
    live_df = feed(stream_news_feed, "api_requests")
    assert len(index_by("activity_id", live_df)) == len(expected) > 0
    assert set(map(tuple, live_df.drop("activity_id", "title").collect())) == expected


def test_late_renames_retract_and_restore_news_with_same_id(
    spark, tmp_path, output_dir
):
    tables = {
        "app_users": [{"user_id": 1, "is_admin": True, "is_active": True}],
        "teams": [
            {"team_id": 1, "team_name": "One"},
            {"team_id": 2, "team_name": "Two"},
        ],
        "user_follows": [{"user_id": 1, "team_id": 1}],
        "league_matches": [{"match_id": 1, "match_date": datetime(2025, 1, 1)}],
        "match_events": [
            {"match_id": 1, "event_id": 1, "event_type": "Goal", "team_id": 1}
        ],
    }
    input_dir = write_tables(tmp_path / "input", tables, skip=["api_requests"])

    def process_rename(day, team_id, name):
        base_request = {
            "route": "update_team",
            "user_id": 1,
            "payload": {"team_name": name},
            "sent_fields": ["team_name"],
        }
        request = {
            **base_request,
            "request_id": day,
            "received_at": datetime(2025, 1, day),
            "team_id": team_id,
        }
        write_parquet_file(
            Path(input_dir) / "api_requests.parquet" / f"{day}.parquet",
            "api_requests",
            [request],
        )
        return rows(stream_news_feed(spark, input_dir, output_dir))

    initial_items = process_rename(9, 1, "United")
    assert [item["request_id"] for item in initial_items] == [9]
    assert process_rename(3, 2, "United") == []
    assert process_rename(5, 2, "City") == initial_items
    stream_activity_feed(spark, input_dir, output_dir)
    items = index_by("activity_id", live_feed(spark, output_dir)).values()
    assert sorted((item["activity_type"], item["is_read"]) for item in items) == [
        ("goal", False),
        ("team_news", False),
    ]


def test_feed_prunes_followers_before_fan_out_and_rejects_unknown_activity_types(
    spark, monkeypatch
):
    follow_counts = []
    monkeypatch.setattr(
        "touchline.plans.fans.feed.fan_out",
        lambda news, follows, topic: follow_counts.append(follows.count())
        or fan_out(news, follows, topic),
    )
    users_df = spark.range(1000).selectExpr(
        "id as user_id", "cast(null as timestamp_ntz) as last_login"
    )
    follows_df = users_df.selectExpr(
        "user_id",
        "user_id % 100 team_id",
        "bigint(null) player_id",
        "last_login followed_at",
    )
    goal_df = spark.sql(
        "select 1L match_id, 1L event_id, 5 event_minute, 7L team_id, 9L player_id"
    )
    news_df = build_goal_news(
        goal_df, spark.sql("select 1L match_id, timestamp_ntz'2025-01-01' match_date")
    )
    unknown_type_df = news_df.withColumn("activity_type", lit("gossip"))
    items_df, rejected_df = compute_feed_changes(
        news_df.union(unknown_type_df),
        get_subscriptions(follows_df, users_df),
        first_id=50,
    ).values()
    assert follow_counts == [10]
    assert sorted(index_by("activity_id", items_df)) == list(range(50, 60))
    assert [row["activity_type"] for row in rows(rejected_df)] == ["gossip"]


def test_follow_batch_pushes_down_user_id_filter(spark, tmp_path, capsys):
    spark.range(100).selectExpr(
        "id % 50 user_id", "'team' target_type", "id target_id"
    ).write.parquet(f"{tmp_path}/s")
    state_df = spark.read.parquet(f"{tmp_path}/s")
    (changed_df,) = fans.filter_to_changed_follows(
        state_df.filter("target_id in (3, 7)"), state_df
    )
    changed_df.explain("formatted")
    assert "In(user_id, [3,7])" in capsys.readouterr().out
    assert sorted(index_by("target_id", changed_df)) == [3, 7]


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    input_dir = write_tables(tmp_path, {}, skip=["league_matches"])
    (tmp_path / "league_matches.parquet").mkdir()
    assert rows(football.stream_standings(spark, input_dir)) == []


def test_stream_rejects_fresh_start_on_its_own_output(spark, odd_dir, output_dir):
    football.stream_event_ingest(spark, odd_dir, output_dir)
    with pytest.raises(StreamingQueryException, match="resume it"):
        football.stream_event_ingest(spark, output_dir)


def test_stream_fails_to_resume_without_checkpoint(spark, odd_dir, output_dir):
    Warehouse(spark, odd_dir, output_dir).commit(progress={"stream_standings": 4})
    with pytest.raises(RuntimeError, match="is gone"):
        football.stream_standings(spark, odd_dir, output_dir)


def test_stream_with_trigger_interval_waits_for_new_files(
    spark, odd, odd_dir, tmp_path, output_dir
):
    input_dir = write_tables(tmp_path / "input", odd, skip=["match_events"])
    source_dir = Path(input_dir) / "match_events.parquet"
    write_parquet_file(
        source_dir / "first.parquet", "match_events", odd["match_events"][:100]
    )
    write_parquet_file(
        tmp_path / "second.parquet", "match_events", odd["match_events"][100:]
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            football.stream_event_ingest,
            spark,
            input_dir,
            output_dir,
            Pace(interval="100 milliseconds"),
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            (tmp_path / "second.parquet").rename(source_dir / "second.parquet")
            # Wait twice: the first call may return after a file listing that began before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert_same_rows(future.result(), run_sql("stream_event_ingest", odd_dir))
