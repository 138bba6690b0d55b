"""Streaming jobs for the prediction game.

A late pick can change whether each of the user's later picks is accepted, so tracking only the last accepted timestamp
is not enough. Decisions are stored in a table, and each batch re-evaluates the picks it can affect: those by the same
users, from their earliest new pick onward.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, max_by, when

from touchline.functions.time import subtract_one_day, moment
from touchline.operators.cooldown import apply_cooldown
from touchline.operators.joins import prepare_lookup_table, union_all
from touchline.operators.ordering import add_row_number
from touchline.plans.forecasts.training import MATCH_SPEC, get_model_folder
from touchline.plans.game.checks import OK, PICK_MATCH, PICK_ROUTES, validate_requests
from touchline.plans.game.cooldown import (
    COOLDOWN_KEY,
    get_last_prediction_times,
    get_valid_picks,
)
from touchline.plans.game.leaderboard import (
    TOTALS,
    leaderboard_order,
    prediction_totals,
    with_accuracy,
    with_zero_totals,
)
from touchline.plans.game.picks import MATCH_PICK_COLUMNS, score_match_picks
from touchline.sources.schemas import REQUEST_ORDER
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Upsert, Warehouse
from touchline.streaming.runner import Changes, Pace, apply_increments, run_stream

# The request id alone is unique. The other columns enable predicate pushdown on user and time.
VERDICT_KEY = [*COOLDOWN_KEY, *REQUEST_ORDER]


class LiveCooldown:
    """Track cooldown decisions for picks on the given routes in table `<name>`. Invalid picks go to `<name>_refused`."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        routes: Sequence[str],
        keep: Sequence[str] = (),
    ):
        self._warehouse = warehouse
        self._name = name
        self._routes = routes
        self._keep = keep
        self._stored_clocks = materialize(
            get_last_prediction_times(warehouse["user_predictions"])
        )

    def arrivals(self, pace: Pace) -> DataFrame:
        request_stream = self._warehouse.stream(
            "api_requests", pace.max_files_per_batch
        )
        return request_stream.filter(col("route").isin(*self._routes)).drop(
            "payload", "sent_fields"
        )

    def judge(self, batch: DataFrame) -> tuple[DataFrame, Changes]:
        """Return a batch's cooldown decisions, with the prior outcome in `was_accepted`, and the changes to commit."""
        teams = self._warehouse["teams"]
        users = self._warehouse["app_users"]
        validated_requests = materialize(
            validate_requests(batch, self._routes, teams, users, self._keep)
        )
        picks = get_valid_picks(validated_requests).withColumn(
            "was_accepted", lit(False)
        )
        cooldown_starts = self._stored_clocks
        if self._name in self._warehouse:
            picks, cooldown_starts = self._with_history(picks)
        decisions = materialize(apply_cooldown(picks, cooldown_starts, COOLDOWN_KEY))
        return decisions, {
            self._name: Upsert(decisions.drop("was_accepted"), VERDICT_KEY),
            f"{self._name}_refused": Upsert(
                validated_requests.filter(col("status") != OK), ["request_id"]
            ),
        }

    def _with_history(self, picks: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return `picks` plus the stored picks to re-evaluate, and each key's last cooldown start before them."""
        received_at = col("received_at")
        replay_starts = prepare_lookup_table(
            picks.groupBy(*COOLDOWN_KEY).agg(F.min(received_at).alias("since"))
        )
        min_received_at = picks.agg(F.min(received_at).cast("string")).first()[0]
        # A pick accepted more than a day earlier cannot block a new one, so older files are skipped.
        recent_picks = (
            self._warehouse[self._name]
            .filter(received_at > subtract_one_day(moment(min_received_at)))
            .join(replay_starts, COOLDOWN_KEY)
        )
        recent_picks = materialize(recent_picks).withColumnRenamed(
            "accepted", "was_accepted"
        )
        needs_replay = received_at >= col("since")
        prior_accepted_times = recent_picks.filter(
            ~needs_replay & col("was_accepted")
        ).select(*COOLDOWN_KEY, received_at.alias("clock"))
        deduplicated_picks = (
            picks.unionByName(recent_picks.filter(needs_replay).select(*picks.columns))
            .groupBy(*picks.drop("was_accepted").columns)
            .agg(bool_or("was_accepted").alias("was_accepted"))
        )
        cooldown_starts = prior_accepted_times.unionByName(
            self._stored_clocks.join(replay_starts, COOLDOWN_KEY, "left_semi")
        )
        return materialize(deduplicated_picks), cooldown_starts.groupBy(
            *COOLDOWN_KEY
        ).agg(F.max("clock").alias("clock"))


def stream_pick_cooldown(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Apply the 24-hour cooldown to incoming picks and upsert `live_picks`. Return a summary per user and pick type."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    cooldown = LiveCooldown(warehouse, "live_picks", PICK_ROUTES)
    run_stream(
        warehouse,
        "stream_pick_cooldown",
        cooldown.arrivals(pace),
        lambda batch: cooldown.judge(batch)[1],
        pace,
    )
    is_accepted = col("accepted")
    return (
        warehouse["live_picks"]
        .groupBy(*COOLDOWN_KEY)
        .agg(
            count_if(is_accepted).alias("n_accepted"),
            count_if(~is_accepted).alias("n_refused"),
            max_by("request_id", when(is_accepted, col("received_at"))).alias(
                "last_accepted_request_id"
            ),
            F.max("next_available").alias("next_available"),
        )
    )


def stream_match_pick_game(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Apply the cooldown and model scoring to incoming match picks, and upsert user totals in `live_game_leaderboard`.

    A scored pick superseded by a late pick stays in `live_scored_picks` with `stands` false, and its points are deducted.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    model = get_model_folder(MATCH_SPEC, spark, model_dir).model()
    cooldown = LiveCooldown(
        warehouse, "live_match_picks", [PICK_MATCH], MATCH_PICK_COLUMNS
    )
    stored_totals = materialize(prediction_totals(warehouse["user_predictions"]))
    overridden = col("overridden").cast("int")
    points = col("points_earned")
    increment_exprs = {
        "new_picks": lit(1),
        "override_picks": overridden,
        "override_points": overridden * points,
        "new_points": points,
    }
    total_to_increment = {
        "total_predictions": "new_picks",
        "correct_predictions": "new_points",
        "total_points": "new_points",
    }

    def compute_changes(batch: DataFrame) -> Changes:
        decisions, cooldown_changes = cooldown.judge(batch)
        newly_scored = score_match_picks(
            model, decisions.filter("accepted and not was_accepted")
        )
        superseded_picks = decisions.filter("was_accepted and not accepted")
        retracted_scores = warehouse.or_empty(
            "live_scored_picks", like=newly_scored
        ).join(superseded_picks, "request_id", "left_semi")
        score_updates = materialize(
            union_all(
                [
                    newly_scored.withColumn("stands", lit(True)),
                    retracted_scores.withColumn("stands", lit(False)),
                ]
            )
        )

        sign = when(col("stands"), 1).otherwise(-1)
        deltas = score_updates.select(
            "user_id",
            *[(sign * expr).alias(name) for name, expr in increment_exprs.items()],
        )
        live_totals = apply_increments(
            warehouse.or_empty("live_game_leaderboard", like=deltas),
            deltas,
            ["user_id"],
        )
        totals = with_zero_totals(live_totals, stored_totals).withColumns(
            {
                total: col(total) + col(increment)
                for total, increment in total_to_increment.items()
            }
        )
        return {
            **cooldown_changes,
            "live_scored_picks": Upsert(score_updates, ["request_id"]),
            "live_game_leaderboard": Upsert(with_accuracy(totals), ["user_id"]),
        }

    run_stream(
        warehouse,
        "stream_match_pick_game",
        cooldown.arrivals(pace),
        compute_changes,
        pace,
    )
    return warehouse["live_game_leaderboard"].select(
        "user_id", *increment_exprs, "total_predictions", "total_points"
    )


def stream_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert `live_leaderboard` as scored predictions arrive. Ranks are computed at read time."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    users = warehouse["app_users"]

    def compute_changes(batch: DataFrame) -> Changes:
        return {
            "live_leaderboard": Upsert(
                batch.join(users, "user_id").select("user_id", "username", *TOTALS),
                ["user_id"],
            )
        }

    totals = prediction_totals(
        warehouse.stream("user_predictions", pace.max_files_per_batch)
    )
    run_stream(warehouse, "stream_leaderboard", totals, compute_changes, pace)
    return add_row_number(
        warehouse["live_leaderboard"], leaderboard_order(), "board_rank"
    )
