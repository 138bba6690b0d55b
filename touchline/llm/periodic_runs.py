"""Detect and collapse consecutive repetition in text, as found in spam and looping model output.

A *run* is a maximal span of words that repeats its smallest period at least twice. Under one of the two opposite
lexicographic orders, some period of every run is the longest Lyndon word starting at its position (Bannai et al.,
"The 'Runs' Theorem", 2017). That leaves two candidates per word. Each is extended to the right using the suffix tree of
the document, and to the left using the suffix tree of the reversed document.

Texts are processed row by row, without a shuffle. Every run contains a repeated n-gram of at least half its length, so
suffix tree construction is skipped for texts that provably have no such repeat.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from touchline.llm.frames import make_batch_udf, text_or_empty, with_struct_fields
from touchline.llm.numerics import splitmix64
from touchline.llm.suffix_tree import SuffixTree

MIN_RUN_WORDS = 12

_RUN_TYPE = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
_RESULT_SCHEMA = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def _find_lyndon_ends(suffix_ranks: Sequence[int]) -> list[int]:
    """Return the end of the longest Lyndon word at each position: the next smaller suffix, or the suffix count if none."""
    n_suffixes = len(suffix_ranks)
    ends = [n_suffixes] * n_suffixes
    for start in reversed(range(n_suffixes)):
        end, start_rank = start + 1, suffix_ranks[start]
        while end < n_suffixes and suffix_ranks[end] > start_rank:
            end = ends[end]
        ends[start] = end
    return ends


def find_periodic_runs(
    word_ids: Sequence[int], min_words: int = MIN_RUN_WORDS
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for every run of at least `min_words` words, sorted by start and then period."""
    n_words = len(word_ids)
    forward_tree = SuffixTree(word_ids)
    backward_tree = SuffixTree(word_ids[::-1])
    lyndon_ends = np.array(
        [_find_lyndon_ends((sign * forward_tree.order).tolist()) for sign in (1, -1)]
    )
    starts = np.nonzero(lyndon_ends <= n_words)[1]
    ends = lyndon_ends[lyndon_ends <= n_words]
    right = forward_tree.common_extensions(starts, ends)
    left = backward_tree.common_extensions(n_words - starts, n_words - ends)
    periods = ends - starts
    lengths = left + periods + right
    runs = np.column_stack([starts - left, periods, lengths])[
        lengths >= np.maximum(2 * periods, min_words)
    ]
    return [
        (start, length, period)
        for start, period, length in sorted(set(map(tuple, runs.tolist())))
    ]


def _find_texts_with_repeats(
    word_ids: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return the indices of texts with a repeated word n-gram. Hash collisions can only cause false positives."""
    text_bits = len(offsets).bit_length()
    n_ngrams = max(len(word_ids) - ngram_size + 1, 0)
    word_hashes = splitmix64(np.arange(word_ids.max(initial=0) + 1))[word_ids]
    ngram_hashes = np.zeros(n_ngrams, np.uint64)
    for position, factor in enumerate(splitmix64(-1 - np.arange(ngram_size)) | 1):
        ngram_hashes += word_hashes[position : position + n_ngrams] * factor
    text_idx = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets))
    keys = np.sort(
        (ngram_hashes << text_bits | text_idx[:n_ngrams])[
            text_idx[:n_ngrams] == text_idx[ngram_size - 1 :]
        ]
    )
    return np.unique(keys[1:][keys[1:] == keys[:-1]] & ((1 << text_bits) - 1))


def _find_runs_in_batch(texts: pa.Array, min_words: int) -> pa.Array:
    trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    offsets = word_lists.offsets.to_numpy()
    word_ids = word_lists.values.dictionary_encode().indices.to_numpy()
    runs = [[] for _ in range(len(texts))]
    keep_mask = np.ones(len(word_ids), bool)
    for text_idx in _find_texts_with_repeats(
        word_ids, offsets, (min_words + 1) // 2
    ).tolist():
        text_slice = slice(offsets[text_idx], offsets[text_idx + 1])
        runs[text_idx] = find_periodic_runs(word_ids[text_slice].tolist(), min_words)
        for start, length, period in runs[text_idx]:
            keep_mask[text_slice][start + period : start + length] = False
    collapsed_offsets = np.r_[0, np.cumsum(keep_mask)][offsets].astype(np.int32)
    collapsed = pc.binary_join(
        pa.ListArray.from_arrays(
            collapsed_offsets, word_lists.values.filter(keep_mask)
        ),
        " ",
    )
    return pa.StructArray.from_arrays(
        [pa.array(runs, pa.list_(_RUN_TYPE)), collapsed], ["runs", "collapsed"]
    )


def find_runs(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Add the `runs` of at least `min_words` words found anywhere in `text`, and the `collapsed` text.

    Words are split on ASCII whitespace. Each run has a 0-based `start` word index, a `length` and a `period`. Runs may
    overlap or nest, and are sorted by start and then period. `collapsed` drops the words of each run after its first
    period and joins the rest with spaces. Null or blank text has no runs and collapses to the empty string.

    Duplicate rows get identical results, and empty input gives empty output. Existing `runs` and `collapsed` columns
    are overwritten; all other columns are preserved.
    """
    if min_words < 2:
        raise ValueError(f"a run has at least 2 words, got {min_words}")
    runs_udf = make_batch_udf(
        docs,
        lambda: lambda texts: _find_runs_in_batch(texts, min_words),
        _RESULT_SCHEMA,
    )
    return with_struct_fields(docs, runs_udf(text_or_empty()))
