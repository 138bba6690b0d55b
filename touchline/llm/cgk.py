"""Locality-sensitive hashing (LSH) and edit distance for finding near-duplicate word sequences.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each step emits the
current word, and a random bit derived from the step and the word decides whether to advance. Two walks misaligned by
an edit quickly resynchronise, so a small edit distance maps to a small Hamming distance. Each LSH key hashes a sample
of the embedding's positions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import cache

import numpy as np

from touchline.llm.numerics import splitmix64

SAMPLES_PER_KEY = 3

# A walk averages two steps per word, so more closely spaced samples would often hit the same word.
_STEPS_BETWEEN_SAMPLES = 4
_TRIALS = 100
_REPETITIONS_PER_TRIAL = 8
_PADDING = -1


def _random_table(repetitions: range, n_columns: int, purpose: int) -> np.ndarray:
    """Generate a deterministic table of pseudorandom numbers with one row per repetition."""
    return splitmix64(
        (np.array(repetitions)[:, None] << 32) + (purpose << 24) + np.arange(n_columns)
    )


def embed(sequences: np.ndarray, repetitions: range, n_steps: int) -> np.ndarray:
    """Compute the CGK embeddings as an array of word hashes indexed by (step, sequence, repetition)."""
    n_rows, length = sequences.shape
    padded = np.full((n_rows, max(length, n_steps)), _PADDING)
    padded[:, :length] = sequences
    word_hashes = splitmix64(padded).astype(np.uint32).ravel()
    multipliers = _random_table(repetitions, n_steps, purpose=0).astype(np.uint32).T | 1
    positions = np.repeat(
        np.arange(n_rows)[:, None] * padded.shape[1], len(repetitions), axis=1
    )
    embeddings = np.empty((n_steps, *positions.shape), np.uint32)
    for step in range(n_steps):
        embeddings[step] = word_hashes.take(positions)
        positions += (embeddings[step] * multipliers[step]) >> 31
    return embeddings


def lsh_keys(sequences: np.ndarray, repetitions: range) -> np.ndarray:
    """Compute an LSH key for each row of `sequences` and each repetition."""
    # Skip the end of the walk, where it may have reached the padding and all sequences look alike.
    n_steps = sequences.shape[1] * 7 // 4
    spacing = min(_STEPS_BETWEEN_SAMPLES, n_steps // (SAMPLES_PER_KEY + 1)) * np.arange(
        SAMPLES_PER_KEY
    )
    draws = _random_table(repetitions, SAMPLES_PER_KEY, purpose=1)
    sampled_steps = (
        np.sort(draws % int(n_steps - spacing[-1])).astype(np.int64) + spacing
    )
    embeddings = embed(sequences, repetitions, n_steps)
    keys = draws[:, :1]
    for steps in sampled_steps.T:
        keys = splitmix64(keys + embeddings[steps, :, np.arange(len(repetitions))])
    return keys.T


def _generate_edited_copies(
    words: Sequence[int], edits: int, rng: np.random.Generator
) -> Iterator[list[int]]:
    """Yield copies of `words` with `edits` insertions, deletions or substitutions. New words have ID 0.

    Edits are either clustered near the middle or evenly spaced. A single edit type is the worst case, because mixed
    edits shift words in opposite directions and largely cancel out.
    """
    clustered = np.arange(edits) + int(
        (len(words) - edits + 1) * rng.uniform(0.25, 0.75)
    )
    evenly_spaced = ((np.arange(edits) + rng.random()) * len(words) / edits).astype(int)
    for positions in (set(clustered.tolist()), set(evenly_spaced.tolist())):
        for n_new, n_kept in ((1, 1), (0, 0), (1, 0)):
            segments = (
                [0] * n_new + [word] * n_kept if i in positions else [word]
                for i, word in enumerate(words)
            )
            yield [word for segment in segments for word in segment]


@cache
def repetitions_for(length: int, edits: int, recall: float) -> int:
    """Estimate the LSH repetitions needed to reach `recall` under the worst simulated pattern of `edits` edits.

    The allowed miss rate is halved to account for the small number of trials. Only the first and last window of each
    edited copy are checked for a collision with the original.
    """
    if not edits:
        return 1
    rng = np.random.default_rng(length)
    padding = [0] * edits
    trials = [
        (pattern, [original, (edited + padding)[:length], (padding + edited)[-length:]])
        for original in rng.integers(1, 1 << 30, (_TRIALS, length)).tolist()
        for pattern, edited in enumerate(_generate_edited_copies(original, edits, rng))
    ]
    patterns, sequences = map(np.array, zip(*trials))
    n_repetitions = 0
    while np.bincount(patterns).max(initial=0) > (1 - recall) / 2 * _TRIALS:
        batch = range(
            n_repetitions, n_repetitions + _REPETITIONS_PER_TRIAL + n_repetitions // 4
        )
        keys = lsh_keys(sequences.reshape(-1, length), batch).reshape(
            len(sequences), -1, len(batch)
        )
        missed = (keys[:, :1] != keys[:, 1:]).all(axis=(1, 2))
        patterns = patterns[missed]
        sequences = sequences[missed]
        n_repetitions = batch.stop
    return n_repetitions


def substring_edit_distance(pattern: Sequence[int], text: Iterable[int]) -> int:
    """Return the minimum edit distance between `pattern` and any substring of `text`.

    Uses Myers's bit-parallel algorithm (1999). The bit vectors `vp`/`vn` and `hp`/`hn` mark positive/negative vertical
    and horizontal deltas, and `d0` marks zero diagonal deltas.
    """
    match_masks: dict[int, int] = {}
    for i, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << i
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vp, vn = full_mask, 0
    min_distance = distance = len(pattern)
    for word in text:
        xv = match_masks.get(word, 0) | vn
        d0 = (((xv & vp) + vp) ^ vp) | xv
        hp, hn = vn | ~(d0 | vp), d0 & vp
        distance += (hp >> last_row & 1) - (hn >> last_row & 1)
        min_distance = min(min_distance, distance)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = d0 & hp << 1 & full_mask
    return min_distance
