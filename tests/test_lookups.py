"""Tests that bucketed and indexed tables avoid shuffles and limit the rows scanned."""

from datetime import datetime

import pytest

from tests.support.tables import (
    assert_same_rows,
    index_by,
    plan,
    rows,
    count_scanned_rows,
    run_sql,
    write_parquet_file,
    write_tables,
)
from touchline.plans.league import lookups, match_log
from touchline.plans.league.directory import entity_lookup
from touchline.sources.warehouse import Warehouse

N_MATCHES = 100_000
KICK_OFF = datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def large_dir(tmp_path_factory):
    ids = [n * 7919 % N_MATCHES for n in range(N_MATCHES)]
    tables = {
        "league_matches": [
            {
                "match_id": n,
                "match_date": KICK_OFF,
                "ext_id": f"{n * 40503 % 2**20:08x}",
            }
            for n in ids
        ],
        "match_lineups": [
            {"lineup_id": n, "match_id": n, "player_id": 1, "team_id": 1} for n in ids
        ],
        "match_events": [
            {"match_id": n, "event_id": 1, "event_type": "Goal", "player_id": n % 2}
            for n in ids
        ],
    }
    return write_tables(tmp_path_factory.mktemp("large"), tables)


def test_bucketed_tables_join_without_shuffle_and_skewed_matches_are_isolated(
    spark, odd, odd_dir, output_dir, monkeypatch
):
    monkeypatch.setattr(match_log, "MAX_ROWS_PER_MATCH", 6)
    assert_same_rows(
        match_log.player_match_log(spark, odd_dir, output_dir),
        run_sql("player_match_log", odd_dir),
    )
    output = Warehouse(spark, output_dir)
    bucketed_dfs, skewed_dfs = (
        [output[prefix + name] for name in match_log.MATCH_TABLES]
        for prefix in (match_log.BUCKETED, match_log.CROWDED)
    )
    for name, bucketed_df, skewed_df in zip(
        match_log.MATCH_TABLES, bucketed_dfs, skewed_dfs
    ):
        assert_same_rows(bucketed_df.union(skewed_df), odd[name])
    assert not bucketed_dfs[0].isEmpty() and not skewed_dfs[0].isEmpty()
    assert "Exchange" not in plan(
        match_log.build_player_records(*bucketed_dfs, bucketed=True)
    )

    match_log.player_match_log(spark, odd_dir, output_dir)
    assert Warehouse(spark, odd_dir, output_dir).n_commits == 1


def test_bucket_size_stays_bounded_for_large_tables(spark):
    n_rows = spark.sparkContext.defaultParallelism * 500_000
    tables = dict.fromkeys(
        match_log.MATCH_TABLES, spark.range(n_rows).selectExpr("id div 100 as match_id")
    )
    bucketed_tables = match_log.bucket_by_match(tables)
    assert all(
        3 * n_rows / bucketed_tables[match_log.BUCKETED + name].count <= 1_000_000
        for name in tables
    )


def test_match_lookup_scans_few_parquet_pages(spark, large_dir, output_dir):
    match_log.player_match_log(spark, large_dir, output_dir)
    records_df = match_log.match_records(spark, output_dir, "17,50000")
    # Upper bound: 3 tables x 2 buckets x 2 ids, with one 1,000-row page read per id in each bucket.
    assert 0 < count_scanned_rows(records_df) <= 3 * 2 * 2 * 1000
    actual = sorted(records_df.select("match_id", "player_id", "goals").collect())
    assert actual == [(17, 1, 1), (50000, 0, 1), (50000, 1, 0)]


def test_indexed_lookup_scans_few_parquet_pages(spark, large_dir, output_dir):
    lookups.indexed_entity_lookup(spark, large_dir, output_dir)
    by_id_df = lookups.entities_by_id(spark, output_dir, "match", "17,50000,-1")
    assert 0 < count_scanned_rows(by_id_df) <= 0.03 * N_MATCHES and sorted(
        index_by("entity_id", by_id_df)
    ) == [17, 50000]
    by_site_id_df = lookups.entities_by_site_id(
        spark, output_dir, index_by("entity_id", by_id_df)[17]["ext_id"]
    )
    assert count_scanned_rows(by_site_id_df) <= 0.3 * N_MATCHES and list(
        index_by("entity_id", by_site_id_df)
    ) == [17]


def test_incremental_lookup_adds_new_requests_and_reflects_table_changes(
    spark, tmp_path, output_dir
):
    requests = [
        {
            "request_id": n,
            "received_at": KICK_OFF,
            "route": "get_team",
            "team_id": n or None,
        }
        for n in range(3)
    ]
    teams = [{"team_id": 1, "team_name": "One"}, {"team_id": 2, "team_name": "Two"}]
    data_dir = write_tables(
        tmp_path / "input", {"teams": teams[:1], "api_requests": requests[:2]}
    )
    assert sorted(
        row["found"]
        for row in rows(lookups.indexed_entity_lookup(spark, data_dir, output_dir))
    ) == [0, 1]
    for name, records in (("teams", teams), ("api_requests", requests)):
        write_parquet_file(tmp_path / "input" / f"{name}.parquet", name, records)
    assert_same_rows(
        lookups.indexed_entity_lookup(spark, data_dir, output_dir),
        entity_lookup(spark, data_dir),
    )
