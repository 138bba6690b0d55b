"""Benchmark decontamination: fuzzy matching of benchmark items in documents by word-level edit distance.

Texts are tokenized into words, ignoring case and punctuation. An item-length sliding window starts at every word of a
document. Windows and items are hashed to `cgk` LSH keys, with enough repetitions to reach the target recall, and key
collisions are verified by exact edit distance. Windows that provably cannot match any item are pruned before embedding.

The embedding's distortion is quadratic in the edit distance, so long items are indexed in segments. If an item is
within the threshold, so is at least one of its segments. Segments only generate candidate positions; the distance is
always computed over the full passage.

The benchmark index is shipped in the task closure, so the search needs no shuffle. A benchmark larger than
`MAX_BYTES_PER_PASS` is split. The corpus is then scanned once per part, and only the hits are materialized and joined.
"""

from __future__ import annotations

import math
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    forall,
    inline,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)

from touchline.llm import cgk
from touchline.llm.frames import make_batch_udf, quoted_column_names, text_or_empty
from touchline.llm.numerics import expand_ranges, pack_trigrams
from touchline.operators.joins import join_lookup, union_all, unique_column_name
from touchline.sources.scratch import materialize_compact

MAX_BYTES_PER_PASS = 8 << 20

MAX_WINDOW_WORDS = 64

_HITS_SCHEMA = "array<struct<item_id: bigint, edits: int, is_short: boolean>>"
_WALK_BATCH_SIZE = 20_000
_ASCII_SEPARATORS = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class MatchingConfig:
    """Thresholds for detecting benchmark leaks.

    A match may differ from a passage in up to `max_edit_share` of its words. Exact copies are always found; matches at
    the maximum distance are found with probability `recall`. Lines of at least `min_line_words` words are also matched
    individually, since a question may leak without its answer. Items shorter than `min_item_words` can occur by
    chance, so they must match exactly and are reported separately from leaks.
    """

    max_edit_share: float = 0.2
    recall: float = 0.95
    min_item_words: int = 5
    min_line_words: int = 13

    def __post_init__(self):
        if not (
            0 <= self.max_edit_share < 0.5
            and 0 < self.recall <= 1
            and self.min_item_words > 0
        ):
            raise ValueError(
                "max_edit_share must be in [0, 0.5), recall in (0, 1] and min_item_words positive"
            )

    def max_edits(self, length: int) -> int:
        return int(length * self.max_edit_share + 1e-9)

    def repetitions(self, length: int) -> range:
        """Return the LSH repetitions for the worst case: the shortest passage with the same edit budget."""
        edits = self.max_edits(length)
        min_length = next(n for n in range(length + 1) if self.max_edits(n) == edits)
        return range(cgk.repetitions_for(min_length, edits, self.recall))


def split_words(texts: Sequence[str]) -> pa.ListArray:
    """Tokenize texts into case-folded alphanumeric words. In scripts without spaces, each character is a word."""
    folded = [
        unicodedata.normalize("NFKC", text)
        .casefold()
        .encode()
        .translate(_ASCII_SEPARATORS)
        for text in texts
    ]
    unspaced_or_punctuation = (
        r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\x00-\x7f\pL\pN\pM]"
    )
    spaced = pc.replace_substring_regex(
        pa.array(folded, pa.large_string()), unspaced_or_punctuation, r" \1 "
    )
    trimmed = pc.ascii_trim_whitespace(spaced)
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


def _passages(
    items: Sequence[tuple[int, str]], config: MatchingConfig
) -> dict[tuple[str, ...], set[int]]:
    """Map each tokenized passage (a full item or a long line) to the ids of the items that contain it."""
    parts = [(item_id, text, 1) for item_id, text in items]
    parts += [
        (item_id, line, config.min_line_words)
        for item_id, text in items
        for line in text.split("\n")
    ]
    passages = defaultdict(set)
    for (item_id, _, min_words), words in zip(
        parts, split_words([text for _, text, _ in parts]).to_pylist()
    ):
        if words and len(words) >= min_words:
            passages[tuple(words)].add(item_id)
    return passages


class _LengthBucket:
    """LSH index of equal-length segments. `origins` holds each segment's passage index and offset in that passage."""

    def __init__(
        self,
        segments: np.ndarray,
        origins: Sequence[tuple[int, int]],
        config: MatchingConfig,
    ):
        self.pieces, self.origins = segments, origins
        self.length = segments.shape[1]
        self.max_edits = config.max_edits(self.length)
        self._repetitions = config.repetitions(self.length)
        keys = np.concatenate(
            [
                cgk.lsh_keys(batch, self._repetitions)
                for batch in self._in_parts(segments)
            ]
        ).ravel()
        order = np.argsort(keys)
        self._keys, self._piece_of_key = keys[order], (
            order // len(self._repetitions)
        ).astype(np.int32)

    def _in_parts(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        batch_size = math.ceil(_WALK_BATCH_SIZE / len(self._repetitions))
        return (
            rows[start : start + batch_size]
            for start in range(0, len(rows), batch_size)
        )

    def possible_starts(
        self, trigram_positions: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Return the start offsets of windows that pass the count filter, given the positions of matching trigrams.

        One edit changes at most three trigrams and one word of a segment, which bounds how many a window may lack.
        """
        min_trigrams = self.length - 2 - 3 * self.max_edits
        if min_trigrams <= 0:
            oov_cumsum = np.r_[0, np.cumsum(word_ids == 0)]
            return np.flatnonzero(
                oov_cumsum[self.length :] - oov_cumsum[: -self.length] <= self.max_edits
            )
        last = trigram_positions[min_trigrams - 1 :]
        first = trigram_positions[: len(last)]
        before_first = np.r_[-1, trigram_positions][: len(last)]
        return expand_ranges(
            np.maximum(last + 3 - self.length, before_first + 1), first + 1
        )[1]

    def candidates(
        self, word_ids: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the (window start, segment index) pairs that share an LSH key, ordered by start."""
        for batch in self._in_parts(starts):
            keys = cgk.lsh_keys(
                word_ids[batch[:, None] + np.arange(self.length)], self._repetitions
            ).ravel()
            key_idx, entries = expand_ranges(
                *(np.searchsorted(self._keys, keys, side) for side in ("left", "right"))
            )
            pairs = (
                batch[key_idx // len(self._repetitions)] * len(self.pieces)
                + self._piece_of_key[entries]
            )
            yield from (
                divmod(pair, len(self.pieces)) for pair in np.unique(pairs).tolist()
            )


class BenchmarkIndex:
    """Search index over benchmark items. Word ids start at 1; out-of-vocabulary (OOV) words map to 0."""

    def __init__(self, items: Sequence[tuple[int, str]], config: MatchingConfig):
        vocab = {}
        segments_by_length = defaultdict(dict)
        passages = _passages(items, config)
        self._matching = config
        self._item_ids = list(passages.values())
        self._passages = [
            [vocab.setdefault(word, len(vocab) + 1) for word in words]
            for words in passages
        ]
        for passage_idx, word_ids in enumerate(self._passages):
            n_segments = math.ceil(len(word_ids) / MAX_WINDOW_WORDS)
            for start, end in pairwise(
                len(word_ids) * i // n_segments for i in range(n_segments + 1)
            ):
                segments_by_length[end - start][passage_idx, start] = word_ids[
                    start:end
                ]
        self._vocabulary = pa.array(["", *vocab], pa.large_string())
        self._classes = [
            _LengthBucket(
                np.array(list(segments.values()), np.int32), list(segments), config
            )
            for segments in segments_by_length.values()
        ]
        trigrams_by_bucket = [
            pack_trigrams(bucket.pieces.T).ravel() for bucket in self._classes
        ]
        self._trigrams = np.unique(
            np.concatenate([*trigrams_by_bucket, [np.iinfo(np.int64).max]])
        )
        self._classes_of_trigram = np.zeros(len(self._trigrams), np.uint64)
        for bucket_idx, trigrams in enumerate(trigrams_by_bucket):
            self._classes_of_trigram[
                np.searchsorted(self._trigrams, trigrams)
            ] |= np.uint64(1 << bucket_idx)

    def _numbered(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of word ids, padded so no window spans two texts, and each text's start and end."""
        tokens = split_words(texts.to_pylist())
        offsets = tokens.offsets.to_numpy()
        padding = MAX_WINDOW_WORDS * np.arange(1, len(texts) + 1)
        starts = offsets[:-1] + padding
        ends = offsets[1:] + padding
        word_ids = np.zeros(offsets[-1] + MAX_WINDOW_WORDS * (len(texts) + 1), np.int32)
        word_ids[expand_ranges(starts, ends)[1]] = (
            pc.index_in(tokens.values, self._vocabulary).fill_null(0).to_numpy()
        )
        return word_ids, starts, ends

    def _known_trigrams(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of indexed trigrams and, for each, a bitmask of the length buckets that contain it."""
        positions = np.flatnonzero(
            (word_ids[:-2] > 0) & (word_ids[1:-1] > 0) & (word_ids[2:] > 0)
        )
        trigrams = pack_trigrams(word_ids)[positions]
        entries = np.searchsorted(self._trigrams, trigrams)
        is_indexed = self._trigrams[entries] == trigrams
        return positions[is_indexed], self._classes_of_trigram[entries[is_indexed]]

    def _proposals(
        self, word_ids: np.ndarray, text_ends: np.ndarray
    ) -> dict[tuple[int, int], list[tuple[int, int]]]:
        """Return candidate (start, end) spans from LSH collisions, keyed by (text index, passage index)."""
        positions, bucket_masks = self._known_trigrams(word_ids)
        candidate_spans = defaultdict(list)
        for bucket_idx, bucket in enumerate(self._classes):
            starts = bucket.possible_starts(
                positions[(bucket_masks >> bucket_idx) & 1 > 0], word_ids
            )
            for start, segment_idx in bucket.candidates(word_ids, starts):
                passage_idx, offset = bucket.origins[segment_idx]
                length = len(self._passages[passage_idx])
                margin = self._matching.max_edits(length) + bucket.length
                row = int(text_ends.searchsorted(start, "right"))
                candidate_spans[row, passage_idx].append(
                    (start - offset - margin, start - offset + length + margin)
                )
        return candidate_spans

    def hits(self, texts: pa.Array) -> pa.Array:
        """Return each text's matches as (item_id, edits, is_short), using the item's closest passage."""
        word_ids, starts, ends = self._numbered(texts)
        min_edits = [{} for _ in range(len(texts))]
        for (row, passage_idx), spans in self._proposals(word_ids, ends).items():
            passage = self._passages[passage_idx]
            is_short = len(passage) < self._matching.min_item_words
            edits = min(
                cgk.substring_edit_distance(
                    passage,
                    word_ids[max(start, starts[row]) : min(end, ends[row])].tolist(),
                )
                for start, end in _merge_overlapping_spans(spans)
            )
            if edits <= (0 if is_short else self._matching.max_edits(len(passage))):
                for item_id in self._item_ids[passage_idx]:
                    min_edits[row][item_id, is_short] = min(
                        edits, min_edits[row].get((item_id, is_short), edits)
                    )
        hit_type = pa.struct(
            {"item_id": pa.int64(), "edits": pa.int32(), "is_short": pa.bool_()}
        )
        results = [
            [(item_id, edits, is_short) for (item_id, is_short), edits in hits.items()]
            for hits in min_edits
        ]
        return pa.array(results, pa.list_(hit_type))


def _merge_overlapping_spans(spans: Sequence[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping spans so that each region is verified once."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _split_benchmark(benchmark: DataFrame) -> list[DataFrame]:
    """Hash-partition the distinct items into parts of about `MAX_BYTES_PER_PASS` each."""
    items = (
        benchmark.select(col("item_id").cast("bigint"), "text")
        .dropna(subset="text")
        .distinct()
    )
    n_parts = math.ceil(
        (items.agg(F.sum(octet_length("text"))).first()[0] or 0) / MAX_BYTES_PER_PASS
    )
    return [
        items.filter(pmod(xxhash64("item_id", "text"), lit(n_parts)) == part)
        for part in range(n_parts)
    ]


def _find_hits(
    docs: DataFrame, benchmark_part: DataFrame, config: MatchingConfig
) -> Column:
    """Return a column of the hits in `text` for one part of the benchmark."""
    index = BenchmarkIndex(
        sorted(benchmark_part.collect(), key=lambda item: item.text), config
    )
    return make_batch_udf(docs, lambda: index.hits, _HITS_SCHEMA)(text_or_empty())


def _search_in_passes(
    docs: DataFrame, parts: Sequence[DataFrame], config: MatchingConfig, name: str
) -> DataFrame:
    """Add the hits with one scan per part. The join key is the text's digest, since ids may be null or duplicated."""
    digest_col = unique_column_name(docs, f"_digest_{name}")
    hits_col = unique_column_name(docs, f"_found_{name}")
    docs = docs.withColumn(digest_col, unhex(sha2(text_or_empty(), 256)))
    hits = union_all(
        materialize_compact(
            docs.select(
                col(digest_col), inline(_find_hits(docs, part, config))
            ).distinct()
        )
        for part in parts
    )
    closest = hits.groupBy(digest_col, "item_id", "is_short").agg(
        F.min("edits").alias("edits")
    )
    by_text = closest.groupBy(digest_col).agg(
        collect_list(struct("item_id", "edits", "is_short")).alias(hits_col)
    )
    return (
        join_lookup(
            docs, by_text, [digest_col], spread_by="doc_id", list_column=hits_col
        )
        .select(*quoted_column_names(docs), hits_col)
        .withColumn(name, coalesce(hits_col, array().cast(_HITS_SCHEMA)))
        .drop(digest_col, hits_col)
    )


def _with_hits(
    docs: DataFrame, benchmark: DataFrame, config: MatchingConfig, name: str
) -> DataFrame:
    parts = _split_benchmark(benchmark)
    if len(parts) > 1:
        return _search_in_passes(docs, parts, config, name)
    return docs.withColumn(
        name,
        _find_hits(docs, parts[0], config) if parts else array().cast(_HITS_SCHEMA),
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchingConfig = MatchingConfig(),
    name: str = "leaks",
) -> DataFrame:
    """Add column `name` with the `item_id` and `edits` of each benchmark item found anywhere in `text`, sorted by id.

    Also add `short_items`, the ids of matched items that are too short to count as leaks.

    `docs` needs `doc_id` and `text`; `benchmark` needs `item_id` and `text`. Items with identical text are all
    reported. An id with several texts is reported once, with its minimum edit distance, and a null id is reported as
    null. Null or empty texts never match on either side, and an empty benchmark produces empty arrays.
    """
    hits_col = unique_column_name(docs, f"_hits_{name}")
    leaks = F.filter(hits_col, lambda hit: ~hit.is_short)
    short_hits = F.filter(hits_col, lambda hit: hit.is_short)
    outputs = {
        name: transform(leaks, lambda hit: hit.dropFields("is_short")),
        "short_items": short_hits.item_id,
    }
    with_hits = _with_hits(docs, benchmark, config, hits_col)
    return with_hits.withColumns(
        {column: sort_array(values) for column, values in outputs.items()}
    ).drop(hits_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Drop the rows in which `find_leaks` finds a leak. With `min_item_words=1`, every match counts as a leak."""
    hits_col = unique_column_name(docs, "_hits")
    return (
        _with_hits(docs, benchmark, config, hits_col)
        .filter(forall(hits_col, lambda h: h.is_short))
        .drop(hits_col)
    )
