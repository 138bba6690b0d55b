"""Point lookups of teams, players and matches without scanning their tables.

`entity_index` holds all three, range-partitioned by entity type and ID. Parquet statistics prune pages for ID lookups,
and Bloom filters prune files for lookups by external ID, which is unsorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline.operators.joins import make_id_filter
from touchline.plans.league.directory import (
    resolve_lookups,
    build_entity_entries,
    get_lookup_requests,
)
from touchline.plans.requests import RequestLedger
from touchline.plans.stages import StageTracker, fingerprint_tables
from touchline.sources.layouts import RangeLayout, is_among
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Warehouse

INDEX_TABLE = "entity_index"


def get_or_build_index(warehouse: Warehouse) -> DataFrame:
    """Return the entity index, building it first if it is missing or its source tables' files have changed."""
    tracker = StageTracker(
        warehouse,
        INDEX_TABLE,
        fingerprint_tables(warehouse, "teams", "players", "league_matches"),
    )
    if tracker.due("build"):
        index = RangeLayout(
            build_entity_entries(warehouse),
            order=["entity", "entity_id"],
            looked_up=["entity_id", "ext_id"],
        )
        tracker.finish("build", replace={INDEX_TABLE: index})
    return warehouse[INDEX_TABLE]


def indexed_entity_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve unprocessed lookup requests against the index and return the results of all runs so far.

    The results match `entity_lookup`, but a run with few new requests reads only a few Parquet pages of the index.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    ledger = RequestLedger(warehouse, "entity_lookup")
    requests = materialize(get_lookup_requests(ledger.unseen()))
    results = materialize(
        resolve_lookups(
            requests,
            make_id_filter(requests.select("entity_id"))(get_or_build_index(warehouse)),
        )
    )
    ledger.commit(results.filter("found"), results.filter("not found"))
    return ledger.seen()


def entities_by_id(
    spark: SparkSession, data_dir: str, entity: str, ids: str
) -> DataFrame:
    """Look up teams, players or matches by comma-separated IDs. `data_dir` must contain the index."""
    id_filter = is_among("entity_id", list(map(int, ids.split(","))))
    return Warehouse(spark, data_dir)[INDEX_TABLE].filter(
        (col("entity") == entity) & id_filter
    )


def entities_by_site_id(spark: SparkSession, data_dir: str, ext_ids: str) -> DataFrame:
    """Look up entities of any type by comma-separated external IDs. `data_dir` must contain the index."""
    return Warehouse(spark, data_dir)[INDEX_TABLE].filter(
        col("ext_id").isin(ext_ids.split(","))
    )
