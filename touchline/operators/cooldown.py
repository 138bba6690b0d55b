"""Rate limiting: accept at most one request per key in any 24-hour period.

Only accepted requests reset the cooldown, so each decision depends on the previous one and no window function can
express the rule. Low-volume keys are evaluated sequentially. That does not scale to a bot that sends a third of all
rows, so a hot key's requests are distributed across many tasks, with the same result:

1. Range-partition the requests into time-of-day *bands*. After a request accepted at 09:15:20, the next is the first
   at or after 09:15:20 the following day. It is either in the same band on that day, or the first request of a band
   on some later day.
2. Each band can therefore independently start a candidate *run* at its first request of each day, and extend it over
   consecutive days for as long as it stays in the band.
3. This reduces each key to one start and end per day and band. A single pass over those selects the accepted runs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    get,
    inline,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    unix_date,
    when,
)

from touchline.functions.time import add_one_day
from touchline.operators.joins import prepare_lookup_table
from touchline.sources.schemas import REQUEST_ORDER
from touchline.sources.scratch import materialize

MAX_SEQUENTIAL_REQUESTS = 20_000
TYPICAL_DAYS_PER_LOG = 100


def _last(items: Column) -> Column:
    return element_at(items, -1)


def _append_if(items: Column, item: Column, condition: Column) -> Column:
    return when(condition, concat(items, array(item))).otherwise(items)


def _find_first_at_or_after(requests: Column, timestamp: Column) -> Column:
    """Binary search the sorted `requests` for the first one received at or after `timestamp`."""

    def skip_if_earlier(offset: Column, bit: Column) -> Column:
        next_offset = offset + call_function("shiftleft", lit(1), bit)
        return when(
            get(requests, next_offset - 1).received_at < timestamp, next_offset
        ).otherwise(offset)

    bits = sequence(ceil(log2(size(requests))).cast("int"), lit(0), lit(-1))
    return get(requests, aggregate(bits, lit(0), skip_if_earlier))


def _build_candidate_runs(
    candidates_df: DataFrame, keys: Sequence[str], n_bands: int
) -> DataFrame:
    """Return one row per candidate run: the requests that would be accepted on consecutive days within a band."""
    received_at = col("received_at")
    day = received_at.cast("date")
    bands_df = (
        candidates_df.groupBy(*keys, "received_at")
        .agg(F.min("request_id").alias("request_id"))
        # Range boundaries are sampled, so bands are narrower where requests come in bursts.
        .repartitionByRange(n_bands, *keys, received_at - day.cast("timestamp_ntz"))
        .withColumn("_band", spark_partition_id())
        .repartition(n_bands, *keys, "_band")
        .groupBy(*keys, "_band")
        .agg(
            sort_array(
                collect_list(
                    struct(received_at, "request_id", unix_date(day).alias("day"))
                )
            ).alias("band")
        )
    )
    run_starts = F.filter(
        "band",
        lambda request, index: ~get("band", index - 1).day.eqNullSafe(request.day),
    )

    def extend_run(run: Column, start: Column) -> Column:
        successor = _find_first_at_or_after(
            col("band"), add_one_day(_last(run).received_at)
        )
        return _append_if(
            run,
            successor,
            (start.day == _last(run).day + 1) & (successor.day == start.day),
        )

    runs = transform(
        "starts", lambda start: aggregate("starts", array(start), extend_run)
    )
    return bands_df.withColumn("starts", run_starts).select(
        *keys, explode(runs).alias("run")
    )


def _accepted(candidates_df: DataFrame, keys: Sequence[str], n_bands: int) -> DataFrame:
    runs_df = materialize(
        _build_candidate_runs(candidates_df, keys, n_bands)
    ).withColumn("start", col("run")[0].received_at)
    spans = sort_array(
        collect_list(struct("start", _last(col("run")).received_at.alias("end")))
    )
    accepted_spans = aggregate(
        "spans",
        F.slice("spans", 1, 1),
        lambda acc, span: _append_if(
            acc, span, span.start >= add_one_day(_last(acc).end)
        ),
    )
    accepted_starts_df = (
        runs_df.groupBy(*keys)
        .agg(spans.alias("spans"))
        .select(*keys, explode(accepted_spans.start).alias("start"))
    )
    return runs_df.join(accepted_starts_df, [*keys, "start"], "left_semi").select(
        *keys, inline("run")
    )


def _evaluate_in_bands(
    requests_df: DataFrame, keys: Sequence[str], n_bands: int
) -> DataFrame:
    received_at = col("received_at")
    prev_accepted_at = col("clock")
    accepted_df = _accepted(
        requests_df.filter(
            prev_accepted_at.isNull() | (received_at >= add_one_day(prev_accepted_at))
        ),
        keys,
        n_bands,
    )

    # A request can only be blocked by one accepted on the same day or the previous day.
    is_same_day = col("day") == col("_day")
    daily_accepted_df = materialize(
        accepted_df.withColumn("_day", explode(array("day", col("day") + 1)))
        .groupBy(*keys, "_day")
        .agg(
            F.max(when(is_same_day, col("request_id"))).alias("_accepted_id"),
            F.max(when(is_same_day, received_at)).alias("_today"),
            F.max(when(~is_same_day, received_at)).alias("_yesterday"),
        )
    )
    last_accepted_at = coalesce(
        when(col("_today") <= received_at, col("_today")),
        "_yesterday",
        prev_accepted_at,
    )
    return (
        requests_df.withColumn("_day", unix_date(received_at.cast("date")))
        .join(daily_accepted_df, [*keys, "_day"], "left")
        .select(
            *[column for column in requests_df.columns if column != "clock"],
            col("request_id").eqNullSafe(col("_accepted_id")).alias("accepted"),
            add_one_day(last_accepted_at).alias("next_available"),
        )
    )


def _evaluate_sequentially(
    requests_df: DataFrame, last_accepted_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    def accept_if_eligible(acc: Column, request: Column) -> Column:
        prev_accepted_at = _last(acc).received_at
        entry = struct(*[request[column].alias(column) for column in REQUEST_ORDER])
        return _append_if(
            acc,
            entry,
            prev_accepted_at.isNull()
            | (request.received_at >= add_one_day(prev_accepted_at)),
        )

    payload_cols = requests_df.drop(*keys, *REQUEST_ORDER).columns
    initial_state = array(
        struct(
            col("clock").alias("received_at"),
            lit(None).cast("bigint").alias("request_id"),
        )
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*REQUEST_ORDER)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    last_accepted_at = coalesce(
        F.max(when(col("accepted"), col("received_at"))).over(running_window), "clock"
    )
    return (
        requests_df.groupBy(*keys)
        .agg(
            sort_array(collect_list(struct(*REQUEST_ORDER, *payload_cols))).alias(
                "requests"
            )
        )
        .join(last_accepted_df, list(keys), "left")
        .withColumn(
            "taken", aggregate("requests", initial_state, accept_if_eligible).request_id
        )
        .select(*keys, "clock", "taken", inline("requests"))
        .withColumn(
            "accepted", array_contains("taken", col("request_id")).eqNullSafe(True)
        )
        .select(
            *requests_df.columns,
            "accepted",
            add_one_day(last_accepted_at).alias("next_available"),
        )
    )


def apply_cooldown(
    requests_df: DataFrame,
    last_accepted_df: DataFrame,
    keys: Sequence[str],
    max_sequential_requests: int = MAX_SEQUENTIAL_REQUESTS,
) -> DataFrame:
    """Add `accepted` and `next_available` to requests, evaluated in order of `received_at`, then `request_id`.

    `requests_df` has one row per request and is scanned several times. `last_accepted_df` has at most one row per key,
    whose `clock` is the time of its last previously accepted request. A request exactly 24 hours later is accepted.
    """
    hot_keys_df = materialize(
        requests_df.groupBy(*keys)
        .count()
        .filter(col("count") > max_sequential_requests)
    )
    n_hot_requests = hot_keys_df.agg(F.sum("count")).first()[0]
    if not n_hot_requests:
        return _evaluate_sequentially(requests_df, last_accepted_df, keys)
    # With this many bands, both requests per band and runs per key grow only as the square root of the row count.
    n_bands = math.ceil(math.sqrt(n_hot_requests / TYPICAL_DAYS_PER_LOG))
    hot_keys_df = prepare_lookup_table(
        hot_keys_df.drop("count").join(last_accepted_df, list(keys), "left")
    )
    sequential_df = _evaluate_sequentially(
        requests_df.join(hot_keys_df, list(keys), "left_anti"), last_accepted_df, keys
    )
    return sequential_df.unionByName(
        _evaluate_in_bands(requests_df.join(hot_keys_df, list(keys)), keys, n_bands)
    )
