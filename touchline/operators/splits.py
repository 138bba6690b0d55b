"""Reproducible train/test splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, lit, struct, xxhash64

from touchline.operators.ordering import add_group_row_number

SEED = 42
HELD_OUT_ONE_IN = 5


def add_holdout_flag(
    df: DataFrame, key: str, strata: Sequence[str] = (), seed: int = SEED
) -> DataFrame:
    """Add `is_test`, true for exactly one fifth of each stratum, rounded up.

    Rows are sampled by a seeded hash of `key`, so the split does not depend on row order or file layout.
    """
    strata_df = df.withColumn("_stratum", struct(lit(0), *strata))
    ranked_df = add_group_row_number(
        strata_df, ["_stratum"], [xxhash64(key, lit(seed)), key], "_place", size="_size"
    )
    return ranked_df.select(
        *df.columns,
        (col("_place") <= ceil(col("_size") / HELD_OUT_ONE_IN)).alias("is_test"),
    )
