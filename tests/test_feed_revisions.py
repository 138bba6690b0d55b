"""Check that repairs, replays and late-arriving renames update only the affected feed items."""

from datetime import datetime
from pathlib import Path

import pytest

from tests.support.tables import index_by, rows, write_parquet_file, write_tables
from touchline.operators.components import find_reachable_superset
from touchline.plans.admin import patches
from touchline.plans.admin.replay import request_log_replay
from touchline.plans.fans.feed_upkeep import FEEDS, LIVE_FEED, REFERENCE_COLUMNS
from touchline.plans.quality.repair import catalog_repair
from touchline.sources.warehouse import Warehouse, as_table
from touchline.streaming.feed import stream_news_feed

FEED_ITEMS_SCHEMA = "activity_id bigint, related_match_id bigint, related_team_id bigint, related_player_id bigint"
ADMIN = {"user_id": 1, "is_admin": True, "is_active": True}


@pytest.mark.parametrize(
    ("start", "max_steps", "expected"),
    [([1, 9], 8, [1, 2, 3, 9]), ([1], 1, [1, 2, 3, 4, 5]), ([], 8, [])],
)
def test_reachable_superset_contains_entire_connected_components(
    spark, start, max_steps, expected
):
    edges_df = spark.sql(
        "values (1, 10), (2, 10), (2, 10), (2, 11), (3, 11), (4, 12), (5, 12) as links(node, key)"
    )
    start_nodes_df = spark.sql(
        f"select explode(cast(array({', '.join(map(str, start))}) as array<int>)) as node"
    )
    assert (
        sorted(
            index_by(
                "node", find_reachable_superset(edges_df, start_nodes_df, max_steps)
            )
        )
        == expected
    )


def test_late_rename_reprocesses_only_related_name_conflicts(
    spark, tmp_path, output_dir, monkeypatch
):
    team_names = dict(enumerate(["One", "Two", "Three", "Four", "Five"], 1))
    tables = {
        "app_users": [ADMIN],
        "teams": [
            {"team_id": team_id, "team_name": name}
            for team_id, name in team_names.items()
        ],
        "user_follows": [{"user_id": 1, "team_id": team_id} for team_id in team_names],
    }
    data_dir = write_tables(tmp_path / "input", tables, skip=["api_requests"])

    def make_rename(day, team_id, name):
        base_request = {
            "route": "update_team",
            "user_id": 1,
            "payload": {"team_name": name},
            "sent_fields": ["team_name"],
        }
        return {
            **base_request,
            "request_id": day,
            "received_at": datetime(2025, 1, day),
            "team_id": team_id,
        }

    def ingest_and_get_request_ids(batch_name, *requests):
        write_parquet_file(
            Path(data_dir) / "api_requests.parquet" / f"{batch_name}.parquet",
            "api_requests",
            requests,
        )
        return sorted(
            index_by("request_id", stream_news_feed(spark, data_dir, output_dir))
        )

    def spy_name_clashes(requests, teams, original_fn=patches.name_clashes):
        calls.append(
            (
                sorted(index_by("request_id", requests)),
                sorted(index_by("team_id", teams)),
            )
        )
        return original_fn(requests, teams)

    chained = [make_rename(2, 2, "One"), make_rename(3, 3, "Two")]
    unrelated = [make_rename(4, 4, "City"), make_rename(5, 5, "City")]
    assert ingest_and_get_request_ids("early", *chained, *unrelated) == [4]
    calls = []
    monkeypatch.setattr(patches, "name_clashes", spy_name_clashes)
    assert ingest_and_get_request_ids("late", make_rename(1, 1, "United")) == [
        1,
        2,
        3,
        4,
    ]
    assert calls == [([1, 2, 3], [1, 2, 3])]


def test_repair_remaps_feed_items_to_source_ids_and_removes_orphans(
    spark, tmp_path, output_dir
):
    base_match = {
        "season_id": 1,
        "home_team_id": 1,
        "away_team_id": 2,
        "match_date": datetime(2024, 1, 1),
    }
    tables = {
        "seasons": [{"season_id": 1, "season_year": "2023-24"}],
        "teams": [
            {"team_id": 1, "team_name": "One", "ext_id": "0000000a"},
            {"team_id": 2, "team_name": "Two", "ext_id": "0000000b"},
        ],
        "players": [
            {"player_id": 1, "full_name": "Kept"},
            {"player_id": 2, "full_name": "x" * 200},
        ],
        "league_matches": [
            {**base_match, "match_id": 1},
            {**base_match, "match_id": 2, "season_id": 7},
        ],
    }
    data_dir = write_tables(tmp_path / "input", tables)
    swapped_teams_df = spark.sql(
        "values (2, 'One', '0000000a'), (1, 'Two', '0000000b') as teams(team_id, team_name, ext_id)"
    )
    items = [
        (1, 1, 2, 1),
        (2, None, 1, None),
        (3, 2, 2, None),
        (4, 1, 2, 2),
        (5, None, 99, None),
    ]
    feeds = dict.fromkeys(
        FEEDS, spark.createDataFrame(items, FEED_ITEMS_SCHEMA).coalesce(1)
    )
    Warehouse(spark, data_dir, output_dir).commit(
        replace={"teams": as_table("teams", swapped_teams_df), **feeds}
    )

    catalog_repair(spark, data_dir, output_dir)
    warehouse = Warehouse(spark, output_dir)
    for feed in FEEDS:
        assert sorted(map(tuple, warehouse[feed].collect())) == [
            (1, 1, 1, 1),
            (2, None, 2, None),
        ]
        assert sorted(map(tuple, warehouse[f"{feed}_removed"].collect())) == [
            (*item, "withdrawn") for item in items[2:]
        ]


def test_replay_removes_feed_items_referencing_deleted_rows(
    spark, odd, odd_dir, output_dir, small_models
):
    primary_keys = {
        table: column.removeprefix("related_")
        for table, column in REFERENCE_COLUMNS.items()
    }
    targets = [
        (table, row[key]) for table, key in primary_keys.items() for row in odd[table]
    ]
    items = [
        {"activity_id": n, REFERENCE_COLUMNS[table]: target}
        for n, (table, target) in enumerate(targets)
    ]
    Warehouse(spark, odd_dir, output_dir).commit(
        replace={LIVE_FEED: spark.createDataFrame(items, FEED_ITEMS_SCHEMA).coalesce(1)}
    )

    request_log_replay(spark, odd_dir, small_models, output_dir)
    warehouse = Warehouse(spark, output_dir)
    remaining_targets = {
        (table, row[key])
        for table, key in primary_keys.items()
        for row in rows(warehouse[table])
    }
    orphaned_ids = {
        n for n, target in enumerate(targets) if target not in remaining_targets
    }
    assert 0 < len(orphaned_ids) < len(targets)
    assert (
        set(index_by("activity_id", warehouse[f"{LIVE_FEED}_removed"])) == orphaned_ids
    )
    retained_items = index_by("activity_id", warehouse[LIVE_FEED])
    assert set(retained_items) == set(range(len(targets))) - orphaned_ids
    assert all(items[n].items() <= item.items() for n, item in retained_items.items())
