"""Estimate title, top-six and relegation probabilities by Monte Carlo simulation of the remaining fixtures.

A typical season is simulated with NumPy in one task, so only its fixtures are shuffled. A season too large for one task
is simulated with DataFrame operations, using one row per run and team. Both implementations are deterministic.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    col,
    count_if,
    desc,
    explode,
    inline,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from touchline.functions.football import (
    AWAY_WIN,
    DRAW,
    HOME_WIN,
    POINTS_PER_WIN,
    PROBABILITIES,
    match_result,
)
from touchline.operators.joins import prepare_lookup_table, union_all
from touchline.operators.ordering import top_n_per_group
from touchline.plans.league.standings import TEAM_SEASON_KEY, aggregate_season_records
from touchline.session import shuffle_partitions
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Warehouse

# Keeps the standard error of each estimated probability at or below 0.005.
N_SIMULATIONS = 10_000

LAST_TOP_PLACE, LAST_SAFE_PLACE = 6, 17

# Per-task limits: the rows in a season (teams plus remaining fixtures), and the runs held in memory at once.
MAX_ROWS_PER_TASK = 2_000
_SIMULATION_BATCH_SIZE = 2_500

# Each column counts the runs in which a team finishes in the given position or better.
_POSITION_CUTOFFS = {"n_first": 1, "n_top": LAST_TOP_PLACE, "n_safe": LAST_SAFE_PLACE}
_TIE_BREAKS = {
    "goal_diff": "descending",
    "goals_for": "descending",
    "team_id": "ascending",
}


def open_fixtures(matches: DataFrame) -> DataFrame:
    """Return unplayed matches with normalised forecast probabilities, falling back to overall result frequencies."""
    frequencies = matches.agg(
        *[
            avg((match_result() == result).cast("int"))
            for result in (HOME_WIN, DRAW, AWAY_WIN)
        ]
    )
    priors = [
        1 / 3 if frequency is None else frequency for frequency in frequencies.first()
    ]
    forecast_probs = [col(f"forecast.{name}").cast("double") for name in PROBABILITIES]
    has_valid_forecast = (sum(forecast_probs) > 0) & (least(*forecast_probs) >= 0)
    probabilities = [
        when(has_valid_forecast, prob / sum(forecast_probs)).otherwise(prior)
        for prob, prior in zip(forecast_probs, priors)
    ]
    return (
        matches.filter("home_score is null and away_score is null")
        .withColumns(dict(zip(PROBABILITIES, probabilities)))
        .select("season_id", "match_id", "home_team_id", "away_team_id", *PROBABILITIES)
    )


def _explode_sides(
    fixtures: DataFrame, home_points: Column, away_points: Column, *keep: str
) -> DataFrame:
    """Explode each fixture into a home and an away row, each with a `team_id` and its points as `gain`."""
    points_by_side = {"home_team_id": home_points, "away_team_id": away_points}
    sides = [
        struct(col(team_col).alias("team_id"), points.alias("gain"))
        for team_col, points in points_by_side.items()
    ]
    return fixtures.select("season_id", *keep, inline(array(*sides)))


def _standings(matches: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Return the current standings and `expected_points` of all teams in seasons with remaining `fixtures`."""
    expected_match_points = _explode_sides(
        fixtures,
        *(
            POINTS_PER_WIN * col(win_col) + col("p_draw")
            for win_col in ("p_home", "p_away")
        ),
    )
    active_seasons = prepare_lookup_table(fixtures.select("season_id").distinct())
    metrics = ("points", "goal_diff", "goals_for", "gain")
    return (
        union_all(
            [
                aggregate_season_records(
                    matches.join(active_seasons, "season_id", "left_semi")
                ),
                expected_match_points,
            ]
        )
        .groupBy(*TEAM_SEASON_KEY)
        .agg(*[zeroifnull(F.sum(name)).alias(name) for name in metrics])
        .withColumn("expected_points", col("points") + col("gain"))
    )


def _simulate_with_arrow(
    standings: DataFrame, fixtures: DataFrame, runs: int
) -> DataFrame:
    def simulate_season(teams: pa.Table, matches: pa.Table) -> pa.Table:
        teams, matches = (
            teams.sort_by(list(_TIE_BREAKS.items())),
            matches.sort_by("match_id").to_pylist(),
        )
        team_index = {
            team_id: index for index, team_id in enumerate(teams["team_id"].to_pylist())
        }
        rng = np.random.default_rng(matches[0]["season_id"] % 2**64)
        counts = {name: np.zeros(len(teams), np.int64) for name in _POSITION_CUTOFFS}
        for batch_start in range(0, runs, _SIMULATION_BATCH_SIZE):
            points = np.repeat(
                teams["points"].to_numpy()[:, None],
                min(_SIMULATION_BATCH_SIZE, runs - batch_start),
                axis=1,
            )
            for match in matches:
                samples = rng.random(points.shape[1])
                is_home_win = samples < match["p_home"]
                is_away_win = samples >= match["p_home"] + match["p_draw"]
                is_draw = ~(is_home_win | is_away_win)
                points[team_index[match["home_team_id"]]] += (
                    POINTS_PER_WIN * is_home_win + is_draw
                )
                points[team_index[match["away_team_id"]]] += (
                    POINTS_PER_WIN * is_away_win + is_draw
                )
            rankings = np.argsort(-points, axis=0, kind="stable")
            for name, cutoff in _POSITION_CUTOFFS.items():
                counts[name] += np.bincount(
                    rankings[:cutoff].ravel(), minlength=len(teams)
                )
        return pa.table({**{key: teams[key] for key in TEAM_SEASON_KEY}, **counts})

    schema = ", ".join(
        f"{name} bigint" for name in (*TEAM_SEASON_KEY, *_POSITION_CUTOFFS)
    )
    # Both inputs may derive from the same table, so alias their columns to avoid ambiguous references.
    aliased_dfs = (df.toDF(*df.columns) for df in (standings, fixtures))
    n_partitions = shuffle_partitions(fixtures.sparkSession)
    teams, matches = (
        df.repartition(n_partitions, "season_id").groupBy("season_id")
        for df in aliased_dfs
    )
    return teams.cogroup(matches).applyInArrow(simulate_season, schema)


def _simulate_with_dataframes(
    standings: DataFrame, fixtures: DataFrame, runs: int
) -> DataFrame:
    def explode_runs(df: DataFrame, key: str) -> DataFrame:
        repartitioned = df.repartition(
            shuffle_partitions(df.sparkSession), "season_id", key
        )
        return repartitioned.withColumn("run", explode(sequence(lit(1), lit(runs))))

    sample = shiftrightunsigned(xxhash64("match_id", "run"), 11) / float(2**53)
    is_home_win = sample < col("p_home")
    is_away_win = sample >= col("p_home") + col("p_draw")
    draw_points = (~is_home_win & ~is_away_win).cast("int")
    home_points, away_points = (
        POINTS_PER_WIN * is_win.cast("int") + draw_points
        for is_win in (is_home_win, is_away_win)
    )
    simulated_points = _explode_sides(
        explode_runs(fixtures, "match_id"), home_points, away_points, "run"
    ).withColumnRenamed("gain", "points")
    final_standings = (
        union_all([explode_runs(standings, "team_id"), simulated_points])
        .groupBy(*TEAM_SEASON_KEY, "run")
        .agg(
            *[F.sum(name).alias(name) for name in ("points", "goal_diff", "goals_for")]
        )
    )
    tie_breaks = [
        asc(name) if direction == "ascending" else desc(name)
        for name, direction in _TIE_BREAKS.items()
    ]
    safe_teams = top_n_per_group(
        final_standings,
        ["season_id", "run"],
        [desc("points"), *tie_breaks],
        LAST_SAFE_PLACE,
        "place",
    )
    return safe_teams.groupBy(*TEAM_SEASON_KEY).agg(
        *[
            count_if(col("place") <= cutoff).alias(name)
            for name, cutoff in _POSITION_CUTOFFS.items()
        ]
    )


def estimate_finish_odds(matches: DataFrame, runs: int = N_SIMULATIONS) -> DataFrame:
    """Return current points, exact expected final points and finish probabilities for teams in unfinished seasons.

    Match outcomes are sampled independently. Ties on points are broken by current goal difference and goals scored.
    """
    if runs < 1:
        raise ValueError(f"runs must be positive, got {runs}")
    fixtures = materialize(open_fixtures(matches))
    standings = materialize(_standings(matches, fixtures))
    season_sizes = (
        fixtures.select("season_id")
        .union(standings.select("season_id"))
        .groupBy("season_id")
        .count()
    )
    large_seasons = prepare_lookup_table(
        season_sizes.filter(col("count") > MAX_ROWS_PER_TASK)
    )
    counts = _simulate_with_arrow(
        *(
            df.join(large_seasons, "season_id", "left_anti")
            for df in (standings, fixtures)
        ),
        runs,
    )
    if not large_seasons.isEmpty():
        large_season_dfs = (
            df.join(large_seasons, "season_id", "left_semi")
            for df in (standings, fixtures)
        )
        counts = counts.unionByName(_simulate_with_dataframes(*large_season_dfs, runs))
    n_first, n_top, n_safe = map(zeroifnull, _POSITION_CUTOFFS)
    probabilities = {
        "p_champion": n_first / runs,
        "p_top_6": n_top / runs,
        "p_relegation": (runs - n_safe) / runs,
    }
    odds = standings.join(counts, TEAM_SEASON_KEY, "left").withColumns(probabilities)
    return odds.select(*TEAM_SEASON_KEY, "points", "expected_points", *probabilities)


def season_finish_odds(
    spark: SparkSession, data_dir: str, runs: int = N_SIMULATIONS
) -> DataFrame:
    """Estimate each team's title, top-six and relegation probabilities from the remaining fixtures."""
    return estimate_finish_odds(Warehouse(spark, data_dir)["league_matches"], runs)
