"""Tests for the full-size models, evaluated on held-out rows, and for the scoring jobs that use them."""

from collections import Counter, defaultdict
from datetime import datetime
from functools import partial
from itertools import groupby
from statistics import correlation, mean

import pandas as pd
import pytest

from tests.support.tables import (
    assert_same_rows,
    index_by,
    select_fields,
    rows,
    run_sql,
    write_tables,
)
from touchline.cli import build_parser
from touchline.functions.features import MATCH_FEATURES
from touchline.functions.football import PROBABILITIES
from touchline.models import boosting
from touchline.models.boosting import Boosting
from touchline.models.match import MatchModel
from touchline.models.versions import ModelFolder, ModelNotFound
from touchline.plans.forecasts import reports, scoring, training
from touchline.plans.training.extracts import team_season_extract
from touchline.plans.training.features import match_stratified_split
from touchline.session import map_concurrently
from touchline.sources.csv_files import write_csv
from touchline.sources.warehouse import Warehouse

FAST_BOOSTING = Boosting(trees=2, depth=3)


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("models"))


@pytest.fixture(scope="module")
def trained(spark, sample_dir, model_dir):
    jobs = {
        "match": partial(training.match_model_train, model_dir=model_dir),
        "season": partial(training.season_model_train, model_dir=model_dir),
        "point_in_time": training.match_model_point_in_time,
        "from_pages": scoring.pages_to_predicted_tables,
    }
    return dict(
        zip(
            jobs,
            map_concurrently(
                spark, lambda job: rows(job(spark, sample_dir)), jobs.values()
            ),
        )
    )


def assert_valid_probabilities(predictions):
    for row in predictions:
        home, draw, away = (row[name] for name in PROBABILITIES)
        assert min(home, draw, away) >= 0 and home + draw + away == pytest.approx(1)
        assert row["model_outcome"] == (
            "H" if home >= max(draw, away) else "A" if away >= draw else "D"
        )


def assert_ordered_tables(standings, tiebreak_column):
    standings = sorted(
        standings,
        key=lambda row: (row["season_id"], -row["model_points"], row[tiebreak_column]),
    )
    for _, season_rows in groupby(standings, key=lambda row: row["season_id"]):
        positions = [row["table_position"] for row in season_rows]
        assert positions == list(range(1, len(positions) + 1))


def test_match_model_beats_majority_class_baseline_on_test_set(
    spark, model_dir, trained
):
    predictions = trained["match"]
    test_rows = [row for row in predictions if row["is_test"]]
    assert_valid_probabilities(predictions)
    class_counts = Counter(row["result"] for row in test_rows)
    assert class_counts == {
        result: -(-n // 5)
        for result, n in Counter(row["result"] for row in predictions).items()
    }
    accuracy = mean(row["model_outcome"] == row["result"] for row in test_rows)
    assert accuracy > max(class_counts.values()) / len(test_rows) + 0.05

    report = index_by("outcome", reports.match_model_report(spark, model_dir))
    assert report["weighted"]["accuracy"] == pytest.approx(accuracy)
    assert {result: report[result]["support"] for result in "ADH"} == class_counts


def test_saved_split_matches_training_split(spark, sample_dir, trained, output_dir):
    split = sorted(
        rows(match_stratified_split(spark, sample_dir, output_dir)),
        key=lambda row: row["match_id"],
    )
    columns = ["match_id", "result", "is_test"]
    assert_same_rows(
        split,
        [
            {**select_fields(row, columns), "label": "ADH".index(row["result"])}
            for row in trained["match"]
        ],
    )
    assert 0.14 < mean(row["is_test"] for row in split[: len(split) // 2]) < 0.26
    assert Warehouse(spark, output_dir)["match_test_set"].count() == sum(
        row["is_test"] for row in split
    )


def test_season_models_beat_mean_baseline_on_test_set(spark, model_dir, trained):
    test_rows = [row for row in trained["season"] if row["is_test"]]
    assert len(test_rows) == -(-len(trained["season"]) // 5)
    report = index_by("target", reports.season_model_report(spark, model_dir))
    for target, label in [("points", "points"), ("position", "league_position")]:
        baseline = mean(row[label] for row in trained["season"] if not row["is_test"])
        mae = mean(abs(row[label] - row[f"model_{target}"]) for row in test_rows)
        assert mae < mean(abs(row[label] - baseline) for row in test_rows)
        assert (report[target]["mae"], report[target]["n_test"]) == (
            pytest.approx(mae),
            len(test_rows),
        )


def test_best_worst_report_ranks_test_rows_by_absolute_error(spark, model_dir, trained):
    absolute_errors = {
        row["team_season_id"]: abs(row["league_position"] - row["model_position"])
        for row in trained["season"]
        if row["is_test"]
    }
    expected = [
        {"list_name": name, "place": rank, "team_season_id": key}
        for name, sign in [("best", 1), ("worst", -1)]
        for rank, (_, key) in enumerate(
            sorted((sign * error, key) for key, error in absolute_errors.items())[:5], 1
        )
    ]
    assert_same_rows(
        reports.season_best_worst(spark, model_dir).select(*expected[0]), expected
    )


def test_feature_importances_are_normalized_and_ranked(spark, model_dir, trained):
    importances_by_model = defaultdict(list)
    for row in sorted(
        rows(reports.model_feature_importance(spark, model_dir)),
        key=lambda row: row["feature_rank"],
    ):
        assert row["feature"] != "home_advantage"
        importances_by_model[row["model"]].append(row["importance"])
    assert {model: len(values) for model, values in importances_by_model.items()} == {
        "match": 15,
        "points": 10,
        "position": 10,
    }
    assert all(
        values == sorted(values, reverse=True) and 0.5 < sum(values) <= 1
        for values in importances_by_model.values()
    )


def test_predicted_standings_correlate_with_actual_points(
    spark, sample_dir, model_dir, trained
):
    predicted_df = scoring.predicted_league_table(spark, sample_dir, model_dir)
    standings = rows(
        predicted_df.join(
            Warehouse(spark, sample_dir)["team_seasons"], ["season_id", "team_id"]
        )
    )
    assert len(standings) == len(trained["season"])
    assert_ordered_tables(standings, "team_id")
    assert (
        correlation(
            [row["model_points"] for row in standings],
            [row["points"] or 0 for row in standings],
        )
        > 0.8
    )


def test_scoring_uses_stats_from_request(spark, sample_dir, model_dir, trained):
    requests = index_by(
        "request_id",
        Warehouse(spark, sample_dir)["api_requests"]
        .filter("route like 'predict%'")
        .distinct(),
    )
    valid_ids = {
        row["request_id"]
        for row in run_sql("model_request_checks", sample_dir)
        if row["status"] == "ok"
    }
    matches = index_by(
        "request_id", scoring.match_outcome_scoring(spark, sample_dir, model_dir)
    )
    seasons = index_by(
        "request_id", scoring.season_outlook_scoring(spark, sample_dir, model_dir)
    )
    assert matches.keys() | seasons.keys() == valid_ids & requests.keys()
    assert_valid_probabilities(matches.values())
    home_has_more_points = [
        requests[key]["team_stats"]["points"] > requests[key]["away_stats"]["points"]
        for key in matches
    ]
    assert (
        correlation(home_has_more_points, [row["p_home"] for row in matches.values()])
        > 0.2
    )
    has_high_points = [requests[key]["team_stats"]["points"] > 20 for key in seasons]
    assert (
        correlation(has_high_points, [row["model_points"] for row in seasons.values()])
        > 0.5
    )


def test_point_in_time_model_is_evaluated_on_matches_after_cutoff(
    spark, sample_dir, trained
):
    test_matches_df = Warehouse(spark, sample_dir)["league_matches"].filter(
        "match_date >= '2024-07-01' and home_score + away_score is not null"
    )
    assert (
        index_by("match_id", trained["point_in_time"]).keys()
        == index_by("match_id", test_matches_df).keys()
    )
    assert_valid_probabilities(trained["point_in_time"])
    p_home_for_home_wins, p_home_for_away_wins = (
        mean(
            row["p_home"] for row in trained["point_in_time"] if row["result"] == result
        )
        for result in "HA"
    )
    assert p_home_for_home_wins > p_home_for_away_wins


def test_standings_predicted_from_pages_correlate_with_actual_points_ranking(trained):
    standings_pdf = pd.DataFrame(trained["from_pages"]).fillna({"points": 0})
    assert len(standings_pdf) >= 100
    assert (
        correlation(standings_pdf.model_points.rank(), standings_pdf.points.rank())
        > 0.8
    )


def test_pre_match_features_do_not_leak_current_or_future_scores(
    spark, odd, odd_dir, tmp_path
):
    cutoff = datetime(2024, 6, 2, 2, 30)
    swapped_matches = [
        (
            {**row, "home_score": row["away_score"], "away_score": row["home_score"]}
            if row["match_date"] >= cutoff
            else row
        )
        for row in odd["league_matches"]
    ]
    original, modified = (
        rows(
            training.build_pre_match_examples(
                Warehouse(spark, data_dir)["league_matches"]
            ).drop("result")
        )
        for data_dir in (
            odd_dir,
            write_tables(tmp_path / "swapped", {"league_matches": swapped_matches}),
        )
    )
    assert any(row["match_date"] == cutoff for row in original) and index_by(
        "match_id", original
    ) != index_by("match_id", modified)
    assert_same_rows(
        *(
            [row for row in examples if row["match_date"] <= cutoff]
            for examples in (original, modified)
        )
    )


def test_held_out_rows_do_not_leak_into_training(spark, odd, odd_dir, tmp_path):
    first_run = index_by(
        "match_id",
        training.match_model_train(
            spark, odd_dir, str(tmp_path / "first"), FAST_BOOSTING
        ),
    )
    modified_matches = [
        (
            {**row, "home_xg": 77}
            if first_run.get(row["match_id"], {}).get("is_test")
            else row
        )
        for row in odd["league_matches"]
    ]
    data_dir = write_tables(
        tmp_path / "altered", {**odd, "league_matches": modified_matches[::-1]}
    )
    second_run = rows(
        training.match_model_train(
            spark, data_dir, str(tmp_path / "second"), FAST_BOOSTING
        )
    )
    assert_same_rows(
        *(
            [row for row in predictions if not row["is_test"]]
            for predictions in (first_run.values(), second_run)
        )
    )


def test_season_models_train_on_csv_without_ids(spark, odd_dir, tmp_path):
    extract_df = team_season_extract(spark, odd_dir)
    write_csv(extract_df, str(tmp_path / "seasons"))
    predictions_df = training.train_season_model(
        spark, str(tmp_path / "seasons"), str(tmp_path / "model"), FAST_BOOSTING
    )
    assert len(index_by("team_season_id", predictions_df)) == extract_df.count()
    assert reports.season_model_report(spark, str(tmp_path / "model")).count() == 2


def test_training_partitions_are_capped_at_core_count(spark, monkeypatch):
    num_cores = spark.sparkContext.defaultParallelism
    partition_counts = []
    original_fit = MatchModel.estimator_type.fit

    def spy_fit(estimator, df):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_fit(estimator, df)

    monkeypatch.setattr(boosting, "EXAMPLES_PER_PARTITION", 10)
    monkeypatch.setattr(boosting, "shuffle_partitions", lambda _: 4 * num_cores)
    monkeypatch.setattr(MatchModel.estimator_type, "fit", spy_fit)
    columns = (
        "id as match_id",
        "double(id % 3) as lead",
        "substr('ADH', int(id % 3) + 1, 1) as result",
    )
    examples_df = spark.range(100 * num_cores).selectExpr(*columns)
    model = MatchModel.fit(examples_df, FAST_BOOSTING, ["lead"])
    assert partition_counts == [num_cores, num_cores]
    assert model.score(examples_df).filter("model_outcome != result").isEmpty()


def test_missing_features_default_to_zero(spark, small_models):
    model = ModelFolder(spark, MatchModel, small_models).model()
    zeros_df = spark.createDataFrame(
        [(1, *[0.0] * len(MATCH_FEATURES))], ["id", *MATCH_FEATURES]
    )
    assert_same_rows(
        model.score(zeros_df.select("id")), model.score(zeros_df).drop(*MATCH_FEATURES)
    )


def test_scoring_without_saved_model_raises_model_not_found(spark, odd_dir, tmp_path):
    with pytest.raises(ModelNotFound, match="no match model"):
        scoring.match_outcome_scoring(spark, odd_dir, model_dir=str(tmp_path))
    with pytest.raises(ModelNotFound, match="no season model"):
        scoring.season_outlook_scoring(spark, odd_dir, model_dir=str(tmp_path))


def test_cli_requires_model_dir(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["match_pick_game", "--data-dir", "dumps"])
    assert "required: --model-dir" in capsys.readouterr().err


def test_forecast_refresh_updates_only_unplayed_matches(
    spark, odd, odd_dir, small_models, output_dir
):
    first_run, second_run = (
        index_by(
            "match_id",
            scoring.match_forecast_refresh(spark, odd_dir, small_models, output_dir),
        )
        for _ in range(2)
    )
    assert first_run == second_run and any(
        row["refreshed"] for row in first_run.values()
    )
    team_season_keys = {
        (row["season_id"], row["team_id"]) for row in odd["team_seasons"]
    }
    for match in odd["league_matches"]:
        row, columns = first_run.get(match["match_id"]), [
            "predicted_at",
            *PROBABILITIES,
        ]
        if all(
            match[f"{side}_score"] is None
            and (match["season_id"], match[f"{side}_team_id"]) in team_season_keys
            for side in ("home", "away")
        ):
            assert row["refreshed"] and row["predicted_at"] == datetime(2024, 12, 1)
            assert abs(sum(row[name] for name in PROBABILITIES) - 1) <= 0.0002
        elif match["forecast"]:
            assert not row["refreshed"] and select_fields(
                row, columns
            ) == select_fields(match["forecast"], columns)
        else:
            assert row is None


def test_page_pipeline_resumes_with_same_result_after_interruption(
    spark, odd_dir, output_dir, monkeypatch
):
    def interrupt(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(scoring, "predicted_tables", interrupt)
        scoring.pages_to_predicted_tables(spark, odd_dir, output_dir, FAST_BOOSTING)
    with monkeypatch.context() as patched:
        patched.setattr(scoring, "train_season_model", interrupt)
        resumed_rows = rows(
            scoring.pages_to_predicted_tables(spark, odd_dir, output_dir, FAST_BOOSTING)
        )
    assert resumed_rows
    assert_ordered_tables(resumed_rows, "team_ext_id")
    assert_same_rows(
        scoring.pages_to_predicted_tables(spark, odd_dir, boosting=FAST_BOOSTING),
        resumed_rows,
    )
