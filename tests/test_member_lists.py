"""Tests for follow lists and rosters with one row per entry, including data skewed to one user or team."""

from datetime import datetime

from pyspark.sql.functions import col, posexplode, spark_partition_id

from tests.support.tables import assert_same_rows, rows, run_sql, write_tables
from touchline.plans.fans.follows import follow_lists, followed_teams_and_players
from touchline.plans.league.directory import team_overview, team_rosters


def values(df, *columns):
    return sorted(tuple(row.values()) for row in rows(df.select(*columns)))


def test_handles_duplicate_unknown_and_null_entries(spark, tmp_path):
    early = datetime(2024, 1, 1)
    late = datetime(2024, 2, 1)
    staff = [{"full_name": "Zed", "job_title": "Coach"}, None, {"job_title": "Scout"}]
    tables = {
        "app_users": [{"user_id": 1}, {"user_id": 2}],
        "teams": [
            {"team_id": 5, "team_name": "Five", "staff": staff},
            {"team_id": 6, "team_name": "Six"},
        ],
        "players": [
            {"player_id": 7, "full_name": "Ann", "team_id": 5},
            {
                "player_id": 5,
                "full_name": "Bo",
                "team_id": 5,
                "player_position": "Forward",
            },
            {"player_id": 8, "full_name": "Cy", "team_id": 99},
            {"player_id": 9, "full_name": "Di"},
        ],
        "user_follows": [
            *(
                {"user_id": 1, "team_id": 5, "followed_at": followed_at}
                for followed_at in (late, None, early)
            ),
            *({"user_id": 1, "player_id": player_id} for player_id in (9, 5, 6, None)),
            {"user_id": 3, "team_id": 5},
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    assert values(follow_lists(spark, data_dir), "*") == [
        (1, "player", 5, "Bo", None, 1, 2),
        (1, "player", 9, "Di", None, 2, 2),
        (1, "team", 5, "Five", early, 1, 1),
    ]
    assert values(
        team_rosters(spark, data_dir),
        "member_type",
        "list_no",
        "player_id",
        "full_name",
        "job_title",
    ) == [
        ("player", 1, 5, "Bo", "Forward"),
        ("player", 2, 7, "Ann", None),
        ("staff", 1, None, "Zed", "Coach"),
        ("staff", 2, None, None, "Scout"),
    ]


def test_skewed_list_is_numbered_across_partitions(spark, tmp_path, many_partitions):
    tables = {
        "app_users": [{"user_id": 1}],
        "teams": [{"team_id": 1, "team_name": "One"}],
        "players": [
            {"player_id": n * 7 % 3001, "full_name": f"Player {n}", "team_id": 1}
            for n in range(3000)
        ],
        "user_follows": [{"user_id": 1, "player_id": n} for n in range(3000)],
    }
    data_dir = write_tables(tmp_path, tables)
    for job in (follow_lists, team_rosters):
        result_df = job(spark, data_dir)
        assert_same_rows(result_df, run_sql(job.__name__, data_dir))
        assert (
            max(
                size
                for _, size in result_df.groupBy(spark_partition_id()).count().collect()
            )
            < 1000
        )


def test_list_rows_match_exploded_arrays(spark, odd_dir):
    lists_df = follow_lists(spark, odd_dir)
    arrays_df = followed_teams_and_players(spark, odd_dir)
    for entity in ("team", "player"):
        entries = values(
            lists_df.filter(col("target_type") == entity),
            "user_id",
            col("list_no") - 1,
            "target_id",
        )
        assert (
            entries == values(arrays_df, "user_id", posexplode(f"{entity}_ids")) != []
        )
    squads_df = team_rosters(spark, odd_dir).filter("member_type = 'player'")
    expected = values(
        team_overview(spark, odd_dir), "team_id", posexplode("player_ids")
    )
    assert (
        values(squads_df, "team_id", col("list_no") - 1, "player_id") == expected != []
    )


def test_empty_tables(spark, tmp_path):
    data_dir = write_tables(tmp_path, {})
    assert (
        follow_lists(spark, data_dir).isEmpty()
        and team_rosters(spark, data_dir).isEmpty()
    )
