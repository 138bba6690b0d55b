"""A Bloom filter cascade for exact set membership over a known universe of keys (Larisch et al., 2017).

The first filter holds the member keys. The second holds the first filter's false positives within the universe, the
third holds the members that pass the second, and so on until a filter has no false positives. A key is a member if it
passes an odd number of filters before being rejected. Each filter is built in Spark, and only its bit array is
collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, lit, struct, transform, xxhash64

from touchline.llm.frames import make_batch_udf
from touchline.llm.numerics import splitmix64
from touchline.sources.scratch import materialize

# Each probe halves the false positive rate. Each level costs a few Spark jobs, so use more probes than a
# minimum-size cascade would.
MIN_PROBES = 6


def _digest(key: Column) -> Column:
    return struct(xxhash64(key).alias("high"), xxhash64(lit(1), key).alias("low"))


@dataclass(frozen=True)
class BloomFilter:
    """A single cascade level, built over 128-bit key digests."""

    level: int
    probes: int
    words: np.ndarray

    def bits(self, digests: pa.StructArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the word indices and bit masks of the digests for each probe."""
        high, low = (half.to_numpy().view(np.uint64) for half in digests.flatten())
        for probe in range(self.probes):
            bit_index = splitmix64(
                high ^ splitmix64(low + (self.level << 32) + probe)
            ) % (64 * len(self.words))
            yield (bit_index >> 6).view(np.int64), np.uint64(1) << (bit_index & 63)

    def passes(self, digests: pa.StructArray) -> np.ndarray:
        return np.logical_and.reduce(
            [self.words[word] & mask > 0 for word, mask in self.bits(digests)]
        )


def _build_bloom_filter(
    digests: DataFrame, n_digests: int, level: int, probes: int
) -> BloomFilter:
    n_words = math.ceil(n_digests * probes / math.log(2) / 64)

    def compute_bit_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        empty_filter = BloomFilter(level, probes, np.zeros(n_words, np.uint64))
        for batch in batches:
            for word, mask in empty_filter.bits(batch["digest"]):
                yield pa.record_batch({"word": word, "mask": mask.view(np.int64)})

    bit_masks = digests.mapInArrow(compute_bit_masks, "word bigint, mask bigint")
    merged = bit_masks.groupBy("word").agg(bit_or("mask").alias("mask")).toArrow()
    words = np.zeros(n_words, np.uint64)
    words[merged["word"].to_numpy()] = merged["mask"].to_numpy().view(np.uint64)
    return BloomFilter(level, probes, words)


def _apply_bloom_filter(digests: DataFrame, bloom: BloomFilter) -> DataFrame:
    def might_contain(batch: pa.StructArray) -> pa.Array:
        return pa.array(bloom.passes(batch))

    return digests.filter(
        make_batch_udf(digests, lambda: might_contain, "boolean")("digest")
    )


def build_cascade(member_keys: DataFrame, universe: DataFrame) -> list[BloomFilter]:
    """Build a cascade that distinguishes the `key` values in `member_keys` from the rest of `universe`.

    Keys may be duplicated but must not be null. The first filter is sized to produce about as many false positives
    as there are members. The cascade takes a few bytes per member and grows only logarithmically with the size of
    the universe. Only the universe keys that pass the first filter are shuffled.
    """
    members = materialize(
        member_keys.select(_digest(col("key")).alias("digest")).distinct()
    )
    n_members = members.count()
    if not n_members:
        return []
    probes = max(math.ceil(math.log2(1 + universe.count() / n_members)), MIN_PROBES)
    cascade = [_build_bloom_filter(members, n_members, 0, probes)]
    candidates = _apply_bloom_filter(
        universe.select(_digest(col("key")).alias("digest")), cascade[0]
    )
    false_positives = materialize(
        materialize(candidates.distinct()).join(members, "digest", "left_anti")
    )
    while n_false_positives := false_positives.count():
        cascade.append(
            _build_bloom_filter(
                false_positives, n_false_positives, len(cascade), MIN_PROBES
            )
        )
        members, false_positives = false_positives, materialize(
            _apply_bloom_filter(members, cascade[-1])
        )
    return cascade


def any_listed(df: DataFrame, cascade: Sequence[BloomFilter], keys: Column) -> Column:
    """Check whether `keys`, an array column of `df`, contains a member. All keys must be in the cascade's universe."""

    def contains_member(digest_lists: pa.ListArray) -> pa.Array:
        digests = digest_lists.flatten()
        row_indices = pc.list_parent_indices(digest_lists).to_numpy()
        is_member = np.zeros(len(digests), bool)
        candidates = np.arange(len(digests))
        for bloom in cascade:
            candidates = candidates[bloom.passes(digests.take(candidates))]
            is_member[candidates] ^= True
        return pa.array(
            np.bincount(row_indices[is_member], minlength=len(digest_lists)) > 0
        )

    return make_batch_udf(df, lambda: contains_member, "boolean")(
        transform(keys, _digest)
    )
