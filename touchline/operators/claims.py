"""Enforce name uniqueness over an ordered request log, where each outcome depends on earlier claims and releases.

A *claim* requests a set of `names` for an `owner`. It is accepted if no other owner holds any of them at that time,
and they then replace the owner's previous names. A rejected claim has no effect. This covers sign-ups (a new owner
claims a username and an address), renames, and deletions (an empty claim).

Owners that claim the same name are linked in a graph. Its connected components are processed in parallel, each by
replaying its claims in time order. For a hot name, only the earliest claims are replayed. The rest are deferred and
assumed rejected, and that assumption is validated in bulk; any whose names were available become candidates for the
next pass. Each outcome depends only on earlier ones, so a result that passes validation is exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    lag,
    lit,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from touchline.operators.components import connected_components
from touchline.operators.joins import add_membership_flag, join_lookup, union_all
from touchline.operators.ordering import add_running_aggregates, top_n_per_group
from touchline.sources.schemas import REQUEST_ORDER
from touchline.sources.scratch import materialize

# Limit for the first pass; doubles on each subsequent pass.
MAX_REPLAYED_PER_NAME = 200

# Initial ownership rows have a null timestamp, so they sort before all requests.
_ORDER = (*REQUEST_ORDER, "owner")


def find_rejected_claims(
    claims_df: DataFrame, initial_owners_df: DataFrame | None = None
) -> DataFrame:
    """Return the `request_id` of each rejected claim.

    `claims_df` has `request_id`, `received_at`, `owner` and `names`. `initial_owners_df` has each `owner` and the
    `names` it holds before the first claim.
    """
    history_df = claims_df.select(*_ORDER, "names")
    if initial_owners_df is not None:
        history_df = union_all([history_df, initial_owners_df.select("owner", "names")])
    history_df = materialize(_drop_noop_claims(_filter_contested(history_df)))
    deferred_df = history_df.dropna(subset="request_id")
    candidates_df = history_df
    max_per_name = MAX_REPLAYED_PER_NAME
    while True:
        deferred_df = materialize(
            deferred_df.join(
                _earliest_claim_ids(candidates_df, max_per_name),
                "request_id",
                "left_anti",
            )
        )
        deferred_ids_df = deferred_df.select("request_id")
        rejected_df = materialize(
            _replay_claims(
                history_df.join(deferred_ids_df, "request_id", "left_anti")
            ).union(deferred_ids_df)
        )
        if deferred_df.isEmpty():
            return rejected_df
        candidates_df = materialize(
            deferred_df.join(
                _find_conflicts(history_df, rejected_df), "request_id", "left_anti"
            )
        )
        if candidates_df.isEmpty():
            return rejected_df
        max_per_name *= 2


def _explode_names(history_df: DataFrame) -> DataFrame:
    return history_df.withColumn("name", explode("names"))


def _filter_contested(history_df: DataFrame) -> DataFrame:
    """Drop names claimed by only one owner, and owners with no contested names."""
    exploded_df = _explode_names(history_df)
    contested_names_df = materialize(
        exploded_df.groupBy("name")
        .agg((F.min("owner") < F.max("owner")).alias("contested"))
        .filter("contested")
    )
    contested_claims_df = materialize(
        exploded_df.join(contested_names_df, "name", "left_semi").drop("names")
    )
    owner_history_df = history_df.join(
        contested_claims_df.select("owner").distinct(), "owner", "left_semi"
    ).drop("names")
    return (
        union_all([contested_claims_df, owner_history_df])
        .groupBy(*_ORDER)
        .agg(sort_array(collect_set("name")).alias("names"))
    )


def _drop_noop_claims(history_df: DataFrame) -> DataFrame:
    """Deduplicate an owner's consecutive empty claims within each partition, since only the first has an effect.

    Range partitioning spreads a high-volume owner across many partitions.
    """
    partitioned_df = history_df.repartitionByRange("owner", *REQUEST_ORDER).withColumn(
        "slice", spark_partition_id()
    )
    is_empty = size("names") == 0
    prev_is_empty = lag(is_empty, 1, False).over(
        Window.partitionBy("slice", "owner").orderBy(*REQUEST_ORDER)
    )
    return (
        partitioned_df.withColumn("idle", is_empty & prev_is_empty)
        .filter("not idle")
        .drop("slice", "idle")
    )


def _earliest_claim_ids(claims_df: DataFrame, max_per_name: int) -> DataFrame:
    """Return the IDs of claims that rank in the first `max_per_name` for all of their names, including empty claims."""
    earliest_df = (
        top_n_per_group(
            _explode_names(claims_df), ["name"], _ORDER, max_per_name, "place"
        )
        .groupBy("request_id", "names")
        .count()
    )
    eligible_df = earliest_df.filter(col("count") == size("names"))
    return union_all(
        df.select("request_id")
        for df in (eligible_df, claims_df.filter(size("names") == 0))
    )


def _replay_claims(history_df: DataFrame) -> DataFrame:
    """Replay only the given claims, in time order, and return the IDs of those rejected."""
    # Hash collisions are harmless: they only cause two components to share a task.
    owner_hash = xxhash64("owner")
    name_hash = xxhash64(lit(0), "name")
    components_df = connected_components(
        _explode_names(history_df).select(owner_hash, name_hash)
    )
    return (
        join_lookup(
            history_df.withColumn("node", owner_hash),
            components_df,
            ["node"],
            spread_by="request_id",
        )
        .select(coalesce("component", "node").alias("dispute"), *_ORDER, "names")
        .repartition("dispute")
        .sortWithinPartitions("dispute", *_ORDER)
        .mapInArrow(_find_rejections_in_batches, "request_id bigint")
    )


def _find_rejections_in_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    component_id = None
    for batch in batches:
        rejected_mask = []
        for claim in batch.select(
            ["dispute", "request_id", "owner", "names"]
        ).to_pylist():
            if claim["dispute"] != component_id:
                component_id, names_by_owner, holder_counts = (
                    claim["dispute"],
                    {},
                    Counter(),
                )
            owned_names = names_by_owner.get(claim["owner"], ())
            has_conflict = any(
                holder_counts[name] > (name in owned_names) for name in claim["names"]
            )
            rejected_mask.append(has_conflict and claim["request_id"] is not None)
            if not rejected_mask[-1]:
                holder_counts.subtract(owned_names)
                holder_counts.update(claim["names"])
                names_by_owner[claim["owner"]] = claim["names"]
        yield batch.select(["request_id"]).filter(rejected_mask)


def _find_conflicts(history_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return the IDs of claims for a name held by another owner, assuming exactly the claims in `rejected_df` fail."""
    is_accepted = ~col("refused")
    owner_state_df = add_running_aggregates(
        add_membership_flag(history_df, "request_id", rejected_df, "refused"),
        ["owner"],
        REQUEST_ORDER,
        maxima={"before": when(is_accepted, struct(*REQUEST_ORDER, "names"))},
    ).withColumn("own", coalesce("before.names", array()))
    transitions_df = owner_state_df.withColumn(
        "name", explode(array_union("names", "own"))
    ).select(
        *_ORDER,
        "name",
        "refused",
        array_contains("names", col("name")).cast("int").alias("wants"),
        array_contains("own", col("name")).cast("int").alias("has"),
    )
    name_state_df = add_running_aggregates(
        transitions_df,
        ["name"],
        _ORDER,
        sums={"holders": when(is_accepted, col("wants") - col("has"))},
    )
    return (
        name_state_df.filter("wants = 1 and holders > has and request_id is not null")
        .select("request_id")
        .distinct()
    )
