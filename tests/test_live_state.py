"""Tests for streaming state and output after each micro-batch."""

import time
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from functools import partial
from itertools import count
from pathlib import Path
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.tables import (
    index_by,
    rows,
    run_sql,
    write_parquet_file,
    write_tables,
)
from touchline.plans.admin.deletes import cascade_delete
from touchline.sources.warehouse import Warehouse
from touchline.streaming import read_state
from touchline.streaming.feed import live_feed, stream_result_feed
from touchline.streaming.ladder import stream_rank_ladder
from touchline.streaming.read_state import UNREAD_COUNTS, stream_feed_read_state
from touchline.streaming.reminders import stream_pick_reminders
from touchline.streaming.runner import Pace, run_stream, run_streams_concurrently

START_TIME = datetime(2024, 12, 1)
FOLLOWER_TABLES = {
    "app_users": [{"user_id": 1, "is_active": True, "is_admin": True}],
    "user_follows": [{"user_id": 1, "team_id": 1}],
}
TEAM_TABLES = {
    "teams": [{"team_id": 1, "team_name": "One"}, {"team_id": 2, "team_name": "Two"}]
}


def at(hours):
    return START_TIME + timedelta(hours=hours)


def result(match_id, hours):
    match_fields = {
        "home_team_id": 1,
        "away_team_id": 2,
        "home_score": 1,
        "away_score": 0,
    }
    return {"match_id": match_id, "match_date": at(hours), **match_fields}


@pytest.fixture
def arrive():
    file_counter = count()
    return lambda data_dir, table_name, *records: write_parquet_file(
        Path(data_dir) / f"{table_name}.parquet" / f"{next(file_counter)}.parquet",
        table_name,
        records,
    )


def test_result_feed_evicts_expired_state_without_loss_or_duplicates(
    spark, tmp_path, output_dir, arrive
):
    data_dir = write_tables(
        tmp_path / "input", FOLLOWER_TABLES, skip=["league_matches"]
    )

    def run_batch(*matches):
        arrive(data_dir, "league_matches", *matches)
        emitted_ids = sorted(
            item["related_match_id"]
            for item in rows(stream_result_feed(spark, data_dir, output_dir))
        )
        return (
            emitted_ids,
            spark.read.format("statestore")
            .load(f"{output_dir}/_streams/stream_result_feed")
            .count(),
        )

    assert run_batch(result(1, 0), result(2, 24)) == ([1, 2], 2)
    assert run_batch(result(3, 2400), result(4, 24)) == ([1, 2, 3], 1)
    assert run_batch(
        result(5, 0), result(6, 48), result(7, 2400), result(8, -600_000)
    ) == ([1, 2, 3, 6, 8], 1)


def test_rank_ladder_writes_only_changed_users_and_point_totals(
    spark, tmp_path, output_dir, arrive
):
    users = {"app_users": [{"user_id": n} for n in range(5)]}
    data_dir = write_tables(tmp_path / "input", users, skip=["user_predictions"])

    def run_batch(*scores):
        arrive(
            data_dir,
            "user_predictions",
            *[{"user_id": user, "points_earned": points} for user, points in scores],
        )
        ladder = sorted(stream_rank_ladder(spark, data_dir, output_dir).collect())
        output = Warehouse(spark, output_dir)
        latest_writes = [
            spark.read.parquet(output.paths(name)[-1])
            for name in ("live_points", "live_rank_ladder")
        ]
        return ladder, *[
            sorted(row[0] for row in changes_df.collect())
            for changes_df in latest_writes
        ]

    ladder, _, _ = run_batch(
        (0, 9), (1, 3), (2, 2), (2, 1), (3, -1), (4, None), (99, 5)
    )
    assert ladder == [(-1, 1, 5), (0, 1, 4), (3, 2, 2), (9, 1, 1)]
    assert run_batch((4, 4), (1, 0)) == (
        [(-1, 1, 5), (3, 2, 3), (4, 1, 2), (9, 1, 1)],
        [4],
        [0, 3, 4],
    )


def test_any_request_advances_reminder_event_time_and_late_picks_update_reminders(
    spark, tmp_path, output_dir, arrive
):
    predictions = [
        {
            "prediction_id": 1,
            "user_id": 1,
            "prediction_type": "match_outcome",
            "created_at": at(-1),
        }
    ]
    data_dir = write_tables(
        tmp_path / "input",
        {**FOLLOWER_TABLES, **TEAM_TABLES, "user_predictions": predictions},
        skip=["api_requests"],
    )
    team_stats = dict.fromkeys(
        ["points", "wins", "draws", "losses", "gf", "ga", "gd"], 1
    )
    pick = {
        "route": "pick_season",
        "user_id": 1,
        "team_id": 1,
        "team_stats": team_stats,
    }
    pick |= {"predicted_points": 1, "predicted_position": 1}

    def run_batch(request_id, received_at, request):
        arrive(
            data_dir,
            "api_requests",
            {"request_id": request_id, "received_at": received_at, **request},
        )
        return {
            row.available_at: row.request_id
            for row in stream_pick_reminders(spark, data_dir, output_dir).collect()
        }

    arrive(data_dir, "api_requests", {"request_id": 1, "received_at": at(5), **pick})
    assert run_batch(2, at(29) - timedelta(microseconds=1), {"route": "get_team"}) == {
        at(23): None
    }
    assert run_batch(3, at(29), {"route": "get_team"}) == {at(23): None, at(29): 1}
    assert run_batch(4, at(2), pick) == {at(23): None, at(26): 4}


def assert_read_state_matches_replay(spark, state_df, output_dir, requests, hours):
    visits = defaultdict(set)
    items = index_by("activity_id", live_feed(spark, output_dir)).values()
    for request in requests:
        visits[request["user_id"]].add(request["received_at"])
    for item in items:
        window_start, window_end = item["created_at"], item["created_at"] + timedelta(
            hours=hours
        )
        first_visit = min(
            (ts for ts in visits[item["user_id"]] if window_start < ts <= window_end),
            default=None,
        )
        assert (item["is_read"], item["read_at"]) == (
            first_visit is not None,
            first_visit,
        )
    unread_counts = Counter(item["user_id"] for item in items if not item["is_read"])
    groups = Counter(
        (item["user_id"], item["activity_type"], item["created_at"], item["read_at"])
        for item in items
    )
    expected = [
        (*key, n, read_at is not None, read_at, unread_counts[key[0]])
        for (*key, read_at), n in groups.items()
    ]
    assert Counter(tuple(row.values()) for row in rows(state_df)) == Counter(expected)
    assert (
        Counter(dict(Warehouse(spark, output_dir)["live_unread_counts"].collect()))
        == unread_counts
    )
    return items


def test_read_state_matches_replay_regardless_of_arrival_order(
    spark, odd, odd_dir, tmp_path, output_dir, arrive
):
    data_dir = write_tables(
        tmp_path / "input", odd, skip=["api_requests", "match_events"]
    )
    for batch_index in range(2):
        for name in ("api_requests", "match_events"):
            arrive(data_dir, name, *odd[name][batch_index::2])
        state_df = stream_feed_read_state(spark, data_dir, output_dir, hours=3)
    items = assert_read_state_matches_replay(
        spark, state_df, output_dir, odd["api_requests"], hours=3
    )
    type_counts = Counter(item["activity_type"] for item in items)
    assert (
        type_counts["goal"] == len(run_sql("stream_activity_feed", odd_dir))
        and len(type_counts) == 4
    )
    assert type_counts["match_result"] == len(run_sql("announced_results", odd_dir))
    assert {item["is_read"] for item in items} == {False, True}


def test_unread_count_excludes_retracted_and_deleted_items(
    spark, tmp_path, output_dir, arrive
):
    users = [*FOLLOWER_TABLES["app_users"], {"user_id": 2}]
    tables = {
        **TEAM_TABLES,
        "app_users": users,
        "user_follows": [{"user_id": 2, "team_id": 1}],
    }
    tables["league_matches"] = [result(1, -168), result(2, 0)]
    data_dir = write_tables(tmp_path / "input", tables, skip=["api_requests"])
    rename = {
        "route": "update_team",
        "user_id": 1,
        "payload": {"team_name": "United"},
        "sent_fields": ["team_name"],
    }
    visit = {"request_id": 1, "received_at": at(0), "route": "get_team", "user_id": 2}

    def run_and_get_unread_types():
        state_df = stream_feed_read_state(spark, data_dir, output_dir)
        items = assert_read_state_matches_replay(
            spark, state_df, output_dir, [visit], hours=168
        )
        return sorted(item["activity_type"] for item in items if not item["is_read"])

    arrive(
        data_dir,
        "api_requests",
        visit,
        {**rename, "request_id": 2, "received_at": at(9), "team_id": 1},
    )
    assert run_and_get_unread_types() == ["match_result", "team_news"]
    deletion = {
        "request_id": 4,
        "received_at": at(3),
        "route": "delete_match",
        "user_id": 1,
        "match_id": 2,
    }
    arrive(
        data_dir,
        "api_requests",
        deletion,
        {**rename, "request_id": 3, "received_at": at(3), "team_id": 2},
    )
    assert run_and_get_unread_types() == ["match_result"]
    cascade_delete(spark, data_dir, output_dir)
    assert run_and_get_unread_types() == []


def test_stream_failure_stops_concurrent_streams(spark, tmp_path, output_dir):
    def fail_batch(batch_df):
        raise ValueError("no room")

    warehouse = Warehouse(
        spark, write_tables(tmp_path / "input", TEAM_TABLES), output_dir
    )
    jobs = {"sound": lambda batch_df: {"copied_teams": batch_df}, "failing": fail_batch}
    streams = [
        partial(run_stream, warehouse, job, warehouse.stream("teams"), handler)
        for job, handler in jobs.items()
    ]
    with pytest.raises(StreamingQueryException, match="no room"):
        run_streams_concurrently(spark, Pace(interval="100 milliseconds"), *streams)
    assert not spark.streams.active


def test_running_feed_updates_unread_count_until_stopped(
    spark, tmp_path, output_dir, arrive
):
    visit = {"request_id": 1, "received_at": at(1), "route": "get_team", "user_id": 1}
    data_dir = write_tables(
        tmp_path / "input",
        {**FOLLOWER_TABLES, **TEAM_TABLES, "api_requests": [visit]},
        skip=["league_matches"],
    )
    arrive(data_dir, "league_matches", result(1, 0))
    write_parquet_file(tmp_path / "later.parquet", "league_matches", [result(2, 5)])
    trigger = Pace(interval="500 milliseconds", until=Event())

    def wait_for_unread(n_unread):
        deadline = time.monotonic() + 300
        while time.monotonic() < deadline and not future.done():
            counts_df = Warehouse(spark, data_dir, output_dir).get(UNREAD_COUNTS)
            if counts_df is not None and rows(counts_df) == [
                {"user_id": 1, "n_unread": n_unread}
            ]:
                return
            time.sleep(1)
        pytest.fail(
            f"the count never became {n_unread}: {future.done() and future.exception()}"
        )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_feed_read_state, spark, data_dir, output_dir, trigger
        )
        try:
            wait_for_unread(0)
            (tmp_path / "later.parquet").rename(
                Path(data_dir) / "league_matches.parquet" / "later.parquet"
            )
            wait_for_unread(1)
        finally:
            trigger.until.set()
    assert {row["created_at"]: row["read_at"] for row in rows(future.result())} == {
        at(0): at(1),
        at(5): None,
    }
    assert not spark.streams.active


def test_first_visit_lookup_sorts_only_items_within_read_window(
    spark, tmp_path, output_dir, monkeypatch
):
    original_first_visits = read_state.first_visits
    captured_times = []

    def spy_first_visits(item_times_df, visits_df, within):
        captured_times.extend(row.at for row in item_times_df.collect())
        return original_first_visits(item_times_df, visits_df, within)

    monkeypatch.setattr(read_state, "first_visits", spy_first_visits)
    items = [
        (hour, user_id, at(hour), False) for hour in range(100) for user_id in (1, 2)
    ]
    feed_df = spark.createDataFrame(
        items,
        "activity_id bigint, user_id bigint, created_at timestamp_ntz, is_read boolean",
    )
    warehouse = Warehouse(spark, str(tmp_path / "input"), output_dir)
    warehouse.commit(replace={read_state.FEED: feed_df})
    visits_df = spark.createDataFrame(
        [(1, at(50), True), (1, at(52), True)],
        "user_id long, at timestamp_ntz, v boolean",
    )
    batch_df = feed_df.selectExpr(
        "user_id", "created_at as at", "false as is_visit"
    ).union(visits_df)
    changes = read_state.compute_read_state_changes(batch_df, warehouse, hours=2)
    assert sorted(changes[read_state.READS_TABLE].rows.collect()) == [
        (1, hour, at(visit_hour))
        for hour, visit_hour in [(48, 50), (49, 50), (50, 52), (51, 52)]
    ]
    assert dict(changes[UNREAD_COUNTS].rows.collect()) == {1: 96, 2: 100}
    assert sorted(captured_times) == [at(hour) for hour in range(48, 53)]
