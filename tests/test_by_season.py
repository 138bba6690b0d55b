"""Tests for season-partitioned tables: updates rewrite only the affected partitions and reads prune the rest."""

from collections import Counter, defaultdict
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from tests.support.match_pages import current_match_pages, parse_match_details
from tests.support.tables import (
    assert_same_rows,
    index_by,
    select_fields,
    plan,
    rows,
    count_scanned_rows,
    run_sql,
    write_tables,
)
from touchline.plans.admin.patches import match_patch
from touchline.plans.admin.replay import request_log_replay
from touchline.plans.by_season import (
    FACT_TABLES,
    by_season,
    season_facts,
    store_by_season,
)
from touchline.plans.forecasts.scoring import match_forecast_refresh
from touchline.plans.game.matchday import matchday_refresh
from touchline.plans.ingest.top_up import season_top_up
from touchline.plans.quality.consistency import event_dedupe
from touchline.plans.quality.repair import catalog_repair
from touchline.session import run_concurrently
from touchline.sources import warehouse as warehouses
from touchline.sources.layouts import PartitionLayout
from touchline.sources.warehouse import Warehouse
from touchline.streaming.football import stream_event_ingest

NULL_SEASON_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def get_partition_file_mtimes(warehouse_dir):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(warehouse_dir).glob("*/*/season_id=*/*.parquet")
    }


def get_partitions_written_since(previous_mtimes, warehouse_dir):
    """Return the (table, season) pairs that have new files, asserting that existing files are unchanged."""
    current_mtimes = get_partition_file_mtimes(warehouse_dir)
    assert previous_mtimes.items() <= current_mtimes.items()
    return {
        (path.parts[-4], path.parent.name.partition("=")[2])
        for path in current_mtimes.keys() - previous_mtimes.keys()
    }


def reload_row_by_row(tables, data_dir):
    """Return the reloaded season IDs and the resulting fact tables. New matches get negative IDs."""
    seasons = index_by("season_id", tables["seasons"])
    pages = index_by("page_id", tables["site_pages"])
    team_id_by_name = {team["team_name"]: team["team_id"] for team in tables["teams"]}
    team_id_by_ext_id = {
        team["ext_id"]: team["team_id"]
        for team in sorted(tables["teams"], key=lambda row: -row["team_id"])
    }

    def load_parsed_rows(page_kind):
        valid_rows = [
            row
            for row in run_sql(f"{page_kind}_page_load", data_dir)
            if row["season_id"] in seasons
        ]
        return sorted(
            valid_rows,
            key=lambda row: (
                pages[row["page_id"]]["fetched_at"],
                row["page_id"],
                row["row_no"],
            ),
        )

    standings = [
        row
        for row in load_parsed_rows("standings")
        if row["team_ext_id"] in team_id_by_ext_id
    ]
    fixtures = [
        row
        for row in load_parsed_rows("fixtures")
        if {row["home_team"], row["away_team"]} <= team_id_by_name.keys()
    ]
    reloaded_seasons = {row["season_id"] for row in standings} & {
        row["season_id"] for row in fixtures
    }
    deleted_matches = index_by(
        "match_id",
        [
            match
            for match in tables["league_matches"]
            if match["season_id"] in reloaded_seasons
        ],
    )
    retained_ext_ids = {
        match["ext_id"]
        for match in tables["league_matches"]
        if match["match_id"] not in deleted_matches
    }
    matches = {}
    for row in fixtures:
        if (
            row["season_id"] in reloaded_seasons
            and row["match_ext_id"] not in retained_ext_ids
        ):
            team_ids = {
                f"{side}_team_id": team_id_by_name[row[f"{side}_team"]]
                for side in ("home", "away")
            }
            match = matches.setdefault(
                row["match_ext_id"], {**row, **team_ids, "ext_id": row["match_ext_id"]}
            )
            old_ids = [
                match_id
                for match_id, old in deleted_matches.items()
                if old["ext_id"] == match["ext_id"]
            ]
            match.setdefault("match_id", min(old_ids, default=-len(matches)))
            match.update(select_fields(row, ["home_score", "away_score"]))
    lineups, goals = parse_match_details(
        current_match_pages(tables["site_pages"]),
        {**tables, "league_matches": matches.values()},
    )
    team_seasons = {
        (row["season_id"], row["team_ext_id"]): row
        for row in standings
        if row["season_id"] in reloaded_seasons
    }
    new_rows = dict(
        zip(FACT_TABLES, (team_seasons.values(), matches.values(), lineups, goals))
    )

    def is_retained(row):
        return (
            row.get("season_id") not in reloaded_seasons
            and row.get("match_id") not in deleted_matches
        )

    return reloaded_seasons, {
        name: [*filter(is_retained, tables[name]), *new_rows[name]]
        for name in FACT_TABLES
    }


def test_score_update_rewrites_one_partition_and_appends_are_partitioned_later(
    spark, odd, odd_dir, output_dir
):
    store_by_season(spark, odd_dir, output_dir)
    warehouse = Warehouse(spark, odd_dir, output_dir)
    initial_mtimes = get_partition_file_mtimes(output_dir)
    match_id, season_id = select_fields(
        odd["league_matches"][0], ["match_id", "season_id"]
    ).values()
    tables = {name: warehouse[name] for name in FACT_TABLES[:3]}
    tables["league_matches"] = spark.sql(
        f"select * except (home_score), if(match_id = {match_id}, 77, home_score) as home_score from {{matches}}",
        matches=tables["league_matches"],
    )
    event_df = spark.sql(
        f"select {match_id} as match_id, 1000000 as event_id, 'Corner' as event_type"
    )
    warehouse.commit(
        replace=by_season(warehouse, tables), append={"match_events": event_df}
    )
    assert get_partitions_written_since(initial_mtimes, output_dir) == {
        ("league_matches", str(season_id))
    }
    assert_same_rows(warehouse["league_matches"], tables["league_matches"])

    matches_df = season_facts(spark, output_dir, "league_matches", season_id)
    assert (
        "PartitionFilters: [isnotnull(season_id" in plan(matches_df)
        and count_scanned_rows(matches_df) == matches_df.count()
    )
    matches_by_id = index_by("match_id", matches_df)
    n_events = sum(row["match_id"] in matches_by_id for row in odd["match_events"]) + 1
    assert (
        season_facts(spark, output_dir, "match_events", season_id).count() == n_events
    )
    assert (
        index_by("season_id", store_by_season(spark, odd_dir, output_dir))[season_id][
            "match_events"
        ]
        == n_events
    )
    assert (
        stream_event_ingest(spark, output_dir).count()
        == len(run_sql("stream_event_ingest", odd_dir)) + 1
    )


@pytest.fixture(scope="module")
def filed_dir(spark, odd_dir, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("filed"))
    store_by_season(spark, odd_dir, warehouse_dir)
    return warehouse_dir


def rows_by_season(warehouse, table_name):
    """Group a fact table's rows by season, regardless of which partition stores them."""
    matches_by_id = index_by("match_id", warehouse["league_matches"])
    season_rows = defaultdict(Counter)
    for row in rows(warehouse[table_name]):
        season_id = (
            row["season_id"]
            if "season_id" in row
            else matches_by_id.get(row["match_id"], {}).get("season_id")
        )
        season_rows[season_id][repr(sorted(row.items()))] += 1
    return season_rows


@pytest.mark.parametrize(
    "job",
    [
        match_patch,
        event_dedupe,
        catalog_repair,
        match_forecast_refresh,
        request_log_replay,
    ],
)
def test_updates_preserve_partitioning_and_write_only_changed_partitions(
    spark, request, odd_dir, filed_dir, tmp_path, job
):
    uses_models = job in (match_forecast_refresh, request_log_replay)
    run_job = partial(
        job,
        spark,
        **(
            {"model_dir": request.getfixturevalue("small_models")}
            if uses_models
            else {}
        ),
    )
    baseline_dir = str(tmp_path / "plain")
    partitioned_dir = str(tmp_path / "edited")
    runs = partial(run_job, odd_dir, output_dir=baseline_dir), partial(
        run_job, filed_dir, output_dir=partitioned_dir
    )
    assert_same_rows(*run_concurrently(spark, *runs))

    source, baseline, partitioned = (
        Warehouse(spark, path) for path in (odd_dir, baseline_dir, partitioned_dir)
    )
    changed_partitions = set()
    for name in FACT_TABLES:
        before, after = rows_by_season(source, name), rows_by_season(baseline, name)
        assert (
            partitioned.is_partitioned(name)
            and rows_by_season(partitioned, name) == after
        )
        changed_seasons = [
            season_id for season_id in after if after[season_id] != before[season_id]
        ]
        changed_partitions |= {
            (name, NULL_SEASON_PARTITION if season_id is None else str(season_id))
            for season_id in changed_seasons
        }
    assert (
        get_partitions_written_since({}, partitioned_dir) == changed_partitions != set()
    )


def test_overwrite_handles_empty_and_null_partitions_and_compacts_directories(
    spark, odd_dir, output_dir, monkeypatch
):
    monkeypatch.setattr(warehouses, "MAX_FOLDERS_PER_TABLE", 3)
    warehouse = Warehouse(spark, odd_dir, output_dir)

    def overwrite_and_read(partition_values, *records):
        names_df = spark.createDataFrame(list(records), "part bigint, name string")
        warehouse.commit(
            replace={
                "names": PartitionLayout(
                    names_df, "part", partition_values, hidden=True
                )
            }
        )
        return "".join(sorted(name for (name,) in warehouse["names"].collect())), len(
            warehouse.paths("names")
        )

    assert overwrite_and_read(None, (1, "a"), (2, "b"), (None, "c")) == ("abc", 1)
    assert overwrite_and_read([1], (1, "d"), (2, "x")) == ("bcd", 2)
    assert overwrite_and_read([1]) == ("bc", 2)
    assert overwrite_and_read([None], (None, "e")) == ("be", 3)
    assert overwrite_and_read([-3], (-3, "f")) == ("bef", 1)


def test_top_up_packs_seasons_into_few_files_and_updates_write_only_changed_seasons(
    spark, odd, tmp_path, output_dir
):
    base_match = odd["league_matches"][0]
    extra_matches = [
        {**base_match, "match_id": 10**6 + n, "season_id": 10**6 + n, "ext_id": None}
        for n in range(1_001)
    ]
    data_dir = write_tables(
        tmp_path / "input",
        {**odd, "league_matches": [*odd["league_matches"], *extra_matches]},
    )
    season_top_up(spark, data_dir, output_dir)
    assert len(list(Path(output_dir).glob("league_matches/**/*.parquet"))) < 20
    assert_same_rows(
        season_facts(spark, output_dir, "league_matches", 10**6), extra_matches[:1]
    )

    warehouse = Warehouse(spark, data_dir, output_dir)
    matches_df = warehouse["league_matches"]
    corrected_df = matches_df.withColumn(
        "home_score", expr("if(match_id = 1000000, 77, home_score)")
    )
    warehouse.commit(replace=by_season(warehouse, {"league_matches": corrected_df}))
    assert_same_rows(
        spark.read.parquet(warehouse.paths("league_matches")[-1]),
        [{**extra_matches[0], "home_score": 77}],
    )
    assert_same_rows(warehouse["league_matches"], corrected_df)


def test_matchday_refresh_avoids_per_season_directories_above_season_limit(
    spark, odd_dir, output_dir, monkeypatch
):
    monkeypatch.setattr("touchline.plans.by_season.MAX_SEASONS_UNPACKED", 1)
    assert not matchday_refresh(spark, odd_dir, output_dir).isEmpty()
    assert not get_partition_file_mtimes(output_dir)
    assert all(map(Warehouse(spark, output_dir).is_partitioned, FACT_TABLES[:3]))


def test_store_by_season_splits_packed_seasons_into_directories(
    spark, odd_dir, filed_dir, output_dir, monkeypatch
):
    monkeypatch.setattr("touchline.plans.by_season.MAX_SEASONS_UNPACKED", 1)
    warehouse = Warehouse(spark, odd_dir, output_dir)
    warehouse.commit(
        replace=by_season(warehouse, {name: warehouse[name] for name in FACT_TABLES})
    )
    assert not get_partition_file_mtimes(output_dir)
    assert_same_rows(
        store_by_season(spark, odd_dir, output_dir), store_by_season(spark, filed_dir)
    )
    assert get_partitions_written_since({}, output_dir) == get_partitions_written_since(
        {}, filed_dir
    )


def test_partition_discovery_tasks_do_not_exceed_default_parallelism(
    spark, odd_dir, output_dir
):
    sc = spark.sparkContext
    warehouse = Warehouse(spark, odd_dir, output_dir)
    n_partitions = sc.defaultParallelism + 40
    warehouse.commit(
        replace={
            "numbers": PartitionLayout(
                spark.range(n_partitions).selectExpr("id", "id as part"), "part"
            )
        }
    )
    sc.addJobTag("listing")
    try:
        numbers_df = warehouse["numbers"]
    finally:
        sc.removeJobTag("listing")
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    (job_id,) = sc._jsc.sc().statusTracker().getJobIdsForTag("listing")
    (stage_id,) = tracker.getJobInfo(job_id).stageIds
    assert (
        tracker.getStageInfo(stage_id).numTasks <= sc.defaultParallelism
        and numbers_df.count() == n_partitions
    )
