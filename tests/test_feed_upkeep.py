"""Feeds and picks must keep referencing the same matches, teams and players when the football tables change."""

from collections import Counter

import pytest

from tests.support.tables import (
    assert_same_rows,
    index_by,
    select_fields,
    rows,
    run_sql,
    write_tables,
)
from touchline.operators import joins
from touchline.plans.fans import feed_upkeep
from touchline.plans.game import leaderboard, matchday
from touchline.plans.game.picks import match_pick_game
from touchline.plans.game.seasons import season_picks_settle
from touchline.sources.schemas import DATABASE_TABLES
from touchline.sources.warehouse import Warehouse

TARGET_TABLES = {"match": "league_matches", "team": "teams", "player": "players"}
FEED_ITEM_COLUMNS = ["user_id", "activity_type", "related_match_id", "event_id"]


def get_external_ids(tables):
    return {
        (entity, row[f"{entity}_id"]): row["ext_id"]
        for entity, name in TARGET_TABLES.items()
        for row in tables[name]
    }


def get_item_targets(item):
    return [
        (entity, item[f"related_{entity}_id"])
        for entity in TARGET_TABLES
        if item[f"related_{entity}_id"] is not None
    ]


def test_matchday_refresh_resumes_and_reports_only_new_activity(
    spark, odd, odd_dir, tmp_path, output_dir, monkeypatch
):
    def interrupt(*args):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(matchday, "_fan_changes", interrupt)
        matchday.matchday_refresh(spark, odd_dir, output_dir)
    merged_tables = {
        name: rows(Warehouse(spark, output_dir)[name]) for name in DATABASE_TABLES
    }
    report = rows(matchday.matchday_refresh(spark, odd_dir, output_dir))
    assert_same_rows(matchday.matchday_refresh(spark, odd_dir, output_dir), report)

    merged_dir = write_tables(tmp_path / "merged", merged_tables)
    existing_keys = {(row["match_id"], row["event_id"]) for row in odd["match_events"]}
    existing_keys |= {
        (m["match_id"], None)
        for m in odd["league_matches"]
        if None not in (m["home_score"], m["away_score"])
    }
    feed = run_sql("activity_feed", merged_dir)
    new_items = [
        select_fields(item, FEED_ITEM_COLUMNS)
        for item in feed
        if (item["related_match_id"], item["event_id"]) not in existing_keys
    ]
    settlements = index_by("prediction_id", run_sql("season_picks_settle", merged_dir))
    picks = [
        {**pick, **settlements.get(pick["prediction_id"], {})}
        for pick in odd["user_predictions"]
    ]
    expected_leaderboard = run_sql(
        "leaderboard_rebuild",
        write_tables(
            tmp_path / "settled", {**merged_tables, "user_predictions": picks}
        ),
    )
    previous_ranks = {
        fan["user_id"]: fan["rank_shared"]
        for fan in run_sql("leaderboard_rebuild", odd_dir)
    }
    counts = Counter((item["user_id"], item["activity_type"]) for item in new_items)
    counts += Counter(
        (pick["user_id"], "settled") for pick in picks if pick.get("settled_now")
    )
    categories = ["match_result", "goal", "settled"]
    assert {category for _, category in counts} == set(categories)
    assert sorted(list(row.values()) for row in report) == sorted(
        [
            user_id,
            *(counts[user_id, category] for category in categories),
            entry["total_points"],
            entry["rank_shared"],
            previous_ranks[user_id],
        ]
        for user_id, entry in index_by("user_id", expected_leaderboard).items()
    )
    warehouse = Warehouse(spark, output_dir)
    assert_same_rows(
        [
            select_fields(item, FEED_ITEM_COLUMNS)
            for item in index_by("activity_id", warehouse["activity_feed"]).values()
        ],
        new_items,
    )
    assert_same_rows(warehouse["leaderboard"], expected_leaderboard)
    assert_same_rows(
        warehouse["user_predictions"],
        [select_fields(pick, warehouse["user_predictions"].columns) for pick in picks],
    )


def test_picks_and_settlement_update_current_leaderboard_incrementally(
    spark, odd_dir, output_dir, small_models, monkeypatch
):
    leaderboard.leaderboard_rebuild(spark, odd_dir, output_dir)
    with monkeypatch.context() as patched:
        patched.setattr(
            leaderboard,
            "prediction_totals",
            lambda _: pytest.fail("all predictions were counted again"),
        )
        season_picks_settle(spark, odd_dir, output_dir)
        match_pick_game(spark, odd_dir, small_models, output_dir)
    warehouse = Warehouse(spark, odd_dir, output_dir)
    assert_same_rows(
        warehouse["leaderboard"],
        leaderboard.leaderboard(warehouse["app_users"], warehouse["user_predictions"]),
    )
    warehouse.commit(
        replace={"user_predictions": warehouse["user_predictions"].limit(1)}
    )
    assert not leaderboard.Leaderboard(warehouse).is_stored


def test_feed_uses_single_join_for_all_referenced_tables(
    spark, tmp_path, output_dir, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    input_tables = {
        "league_matches": [
            {"match_id": 1, "ext_id": "a"},
            {"match_id": 2, "ext_id": "b"},
        ],
        "teams": [{"team_id": 1, "ext_id": "a"}],
        "players": [{"player_id": 1, "ext_id": "a"}, {"player_id": 2}],
    }
    warehouse = Warehouse(
        spark, write_tables(tmp_path / "input", input_tables), output_dir
    )
    items = [
        (1, 1, 1, 1),
        (2, 1, 1, 1),
        (3, 1, 1, None),
        (4, None, None, None),
        (5, 2, 1, None),
        (6, None, 1, 2),
    ]
    schema = ", ".join(
        f"{column} bigint"
        for column in ["activity_id", *feed_upkeep.REFERENCE_COLUMNS.values()]
    )
    warehouse.commit(replace={"activity_feed": spark.createDataFrame(items, schema)})
    reloaded_tables = {
        name: spark.createDataFrame([(7, "a")], f"{entity}_id bigint, ext_id string")
        for entity, name in TARGET_TABLES.items()
    }
    deleted_ids = {
        "league_matches": spark.range(2, 3),
        "teams": spark.range(0),
        "players": spark.range(2, 3),
    }
    relinked_items = [(1, 7, 7, 7), (2, 7, 7, 7), (3, 7, 7, None), items[3]]
    for changes, effect, expected in [
        (
            feed_upkeep.cascade_deletes_to_feed(warehouse, deleted_ids),
            "deleted",
            items[:4],
        ),
        (
            feed_upkeep.relink_after_reload(warehouse, reloaded_tables),
            "withdrawn",
            relinked_items,
        ),
    ]:
        retained_df = changes.replace["activity_feed"]
        removed_df = changes.append["activity_feed_removed"]
        assert (
            retained_df._jdf.queryExecution().optimizedPlan().toString().count("Join ")
            == 1
        )
        assert sorted(retained_df.collect()) == expected
        assert sorted(removed_df.collect()) == [(*item, effect) for item in items[4:]]
