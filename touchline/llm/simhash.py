"""Near-duplicate document detection with SimHash.

The text is scanned once, after which only ids and fingerprints are shuffled. Documents with identical fingerprints are
collapsed before the similarity search, so a large group of duplicates costs no more than a single document.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, every

from touchline.llm.frames import make_batch_udf, quoted_column_names, text_or_empty
from touchline.llm.pivots import find_near_duplicate_edges
from touchline.operators.components import connected_components
from touchline.operators.joins import join_lookup, unique_column_name
from touchline.operators.ordering import top_n_per_group
from touchline.sources.scratch import materialize_compact

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_VOTE_BATCH_SIZE = 2**16 - 1


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash, setting each bit that is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only A-Z are lowercased. A text with fewer than `shingle_words` words forms
    a single shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _VOTE_BATCH_SIZE), ">u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster documents by the SimHash of their full `text`, returning `doc_id`, `fingerprint` and `component_id` per row.

    Documents are connected if their fingerprints are within Hamming distance `max_distance`, and `component_id` is the
    smallest `doc_id` in the connected component. Null and empty texts have fingerprint 0 and are clustered normally.
    A row with a null id adds no edges, but is assigned the component of other rows with the same fingerprint.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    fingerprint_expr = make_batch_udf(docs, lambda: fingerprint_batch, "bigint")(
        text_or_empty().cast("binary")
    )
    doc_fingerprints = materialize_compact(
        docs.select(col("doc_id").cast("bigint"), fingerprint_expr.alias("fingerprint"))
    )
    fingerprint_groups = materialize_compact(
        doc_fingerprints.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("id"), count("*").alias("n"))
        .dropna()
    )
    components = connected_components(
        find_near_duplicate_edges(fingerprint_groups, max_distance)
    )
    component_lookup = (
        fingerprint_groups.join(
            components.withColumnRenamed("node", "id"), "id", "left"
        )
        .filter("n > 1 or component is not null")
        .select("fingerprint", coalesce("component", "id").alias("component"))
    )
    return join_lookup(
        doc_fingerprints, component_lookup, ["fingerprint"], spread_by="doc_id"
    ).select(
        "doc_id", "fingerprint", coalesce("component", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the document with the smallest `doc_id` in each `cluster_by_simhash` cluster, unchanged.

    Rows that share an id count as one document, and the row whose text sorts first is kept. Rows with a null id are
    always kept.
    """
    keep_col = unique_column_name(docs, "_stays")
    rank_col = unique_column_name(docs, "_place")
    duplicate_ids = materialize_compact(
        cluster_by_simhash(docs, shingle_words, max_distance)
        .dropna()
        .groupBy("doc_id")
        .agg(
            count("*").alias("n"),
            every(col("doc_id") == col("component_id")).alias(keep_col),
        )
        .filter((col("n") > 1) | ~col(keep_col))
        .drop("n")
    )
    flagged_docs = join_lookup(docs, duplicate_ids, ["doc_id"], spread_by="doc_id")
    deduped = flagged_docs.filter(col(keep_col).isNull())
    if not duplicate_ids.filter(keep_col).isEmpty():
        deduped = deduped.union(
            top_n_per_group(
                flagged_docs.filter(keep_col), ["doc_id"], ["text"], 1, rank_col
            ).drop(rank_col)
        )
    return deduped.select(*quoted_column_names(docs))
