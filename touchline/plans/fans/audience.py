"""Audience size estimates per team."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
)

from touchline.operators.joins import union_all
from touchline.plans.game.checks import PICK_ROUTES
from touchline.sources.warehouse import Warehouse

# 2**14 HyperLogLog registers give a 0.8% standard error and near-exact counts for up to about 1,000 distinct users.
SKETCH_PRECISION = 14


def approx_team_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each team's distinct fan count by channel: 'follow', 'prediction', 'pick' and 'any' (all combined).

    Only bounded-size HyperLogLog sketches are shuffled. 'any' is their union, so it needs no second scan.
    """
    warehouse = Warehouse(spark, data_dir)

    def select_engagements(channel: str, df: DataFrame, team_id: Column) -> DataFrame:
        return df.select(
            team_id.alias("team_id"), lit(channel).alias("channel"), "user_id"
        )

    picks = warehouse["api_requests"].filter(col("route").isin(*PICK_ROUTES))
    engagements = union_all(
        [
            select_engagements("follow", warehouse["user_follows"], col("team_id")),
            select_engagements(
                "prediction", warehouse["user_predictions"], col("predicted_team_id")
            ),
            select_engagements(
                "pick", picks, explode(array("team_id", "away_team_id"))
            ),
        ]
    )
    return (
        engagements.filter("team_id is not null and user_id is not null")
        .groupBy("team_id", "channel")
        .agg(hll_sketch_agg("user_id", SKETCH_PRECISION).alias("sketch"))
        .withColumn("channel", explode(array("channel", lit("any"))))
        .groupBy("team_id", "channel")
        .agg(hll_union_agg("sketch").alias("sketch"))
        # Union each sketch with itself so the estimate uses only its registers and is independent of row order.
        .select(
            "team_id",
            "channel",
            hll_sketch_estimate(hll_union("sketch", "sketch")).alias("approx_fans"),
        )
        .join(warehouse["teams"].select("team_id"), "team_id")
    )
