"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Every letter has a random vector of +1 and -1. A trigram *binds* its letters' vectors by multiplying them, each rotated
by its position. A text's profile *bundles* its trigrams by summing them, and a language's prototype bundles its texts'
profiles. The predicted language is the one whose prototype has the highest cosine similarity to the text's profile.

Training shuffles one vector per task and language. Prediction runs per row.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.frames import (
    make_batch_udf,
    limit_arrow_batch_size,
    text_or_empty,
    with_struct_fields,
)
from touchline.llm.numerics import SYMBOL_BITS, splitmix64, pack_trigrams

DIMENSIONS = 4096
UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

_TEXT_BATCH_SIZE = 128
_TRIGRAM_BATCH_SIZE = 512

WeightedTrigrams = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """Language labels in alphabetical order, each with a unit-norm prototype vector."""

    languages: Sequence[str]
    prototypes: np.ndarray


def weighted_trigrams(text: str) -> WeightedTrigrams:
    """Return the distinct lowercase character trigrams and their weights. Runs of non-letters collapse to one space.

    Weights are square roots of relative frequencies, so all texts have equal weight and no repeated word dominates.
    """
    code_points = np.frombuffer(
        unicodedata.normalize("NFC", f" {text} ").lower().encode("utf-32-le"), "<u4"
    )
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    symbols = np.where(is_letter, code_points, ord(" "))[
        is_letter | np.r_[True, is_letter[:-1]]
    ]
    trigrams, counts = np.unique(pack_trigrams(symbols), return_counts=True)
    return trigrams, np.sqrt(counts / counts.sum())


def trigram_vectors(trigrams: np.ndarray) -> np.ndarray:
    """Return one vector per trigram. Letter vectors are bit-packed hashes of the code point, so binding is XOR."""
    n_words = DIMENSIONS // 64
    bound_bits = np.zeros((len(trigrams), n_words), np.uint64)
    for position in range(3):
        letters, inverse = np.unique(
            (trigrams >> position * SYMBOL_BITS) % (1 << SYMBOL_BITS),
            return_inverse=True,
        )
        bound_bits ^= np.roll(
            splitmix64(letters[:, None] * n_words + np.arange(n_words)),
            position,
            axis=1,
        )[inverse]
    return (
        1 - 2 * np.unpackbits(bound_bits.view(np.uint8), axis=1).view(np.int8)
    ).astype(np.float32)


def _bundle_texts(
    texts: Sequence[WeightedTrigrams], bundle_ids: np.ndarray
) -> np.ndarray:
    """Sum the texts' weighted trigram vectors, grouped by `bundle_ids`. Each distinct trigram is encoded only once."""
    trigrams, weights = map(np.concatenate, zip(*texts))
    row_idx = np.repeat(bundle_ids, [len(text_trigrams) for text_trigrams, _ in texts])
    order = np.argsort(trigrams)
    trigrams = trigrams[order]
    weights = weights[order]
    row_idx = row_idx[order]
    is_first = np.diff(trigrams, prepend=-1) != 0
    unique_trigrams = trigrams[is_first]
    col_idx = np.cumsum(is_first) - 1
    bundles = np.zeros((bundle_ids.max() + 1, DIMENSIONS), np.float32)
    for start in range(0, len(unique_trigrams), _TRIGRAM_BATCH_SIZE):
        vectors = trigram_vectors(unique_trigrams[start : start + _TRIGRAM_BATCH_SIZE])
        batch_slice = slice(*np.searchsorted(col_idx, [start, start + len(vectors)]))
        flat_idx = row_idx[batch_slice] * len(vectors) + col_idx[batch_slice] - start
        weight_sums = np.bincount(
            flat_idx, weights[batch_slice], len(bundles) * len(vectors)
        )
        bundles += weight_sums.astype(np.float32).reshape(len(bundles), -1) @ vectors
    return bundles


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)


def _bundle_by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = defaultdict(lambda: np.zeros(DIMENSIONS))
    for batch in filter(len, batches):
        languages = batch["lang"].dictionary_encode()
        texts = list(map(weighted_trigrams, batch["text"].to_pylist()))
        for language, bundle in zip(
            languages.dictionary.to_pylist(),
            _bundle_texts(texts, languages.indices.to_numpy()),
        ):
            sums[language] += bundle
    for language, total in sums.items():
        if total.any():
            yield pa.record_batch(
                {
                    "lang": [language] * DIMENSIONS,
                    "dimension": np.arange(DIMENSIONS),
                    "value": total,
                }
            )


def fit_languages(docs: DataFrame, max_languages: int = MAX_LANGUAGES) -> LanguageModel:
    """Fit one prototype per `lang`, using all rows with a non-null `lang` and at least one letter in `text`.

    Prototypes (16 KB each) are shipped with every task, so more than `max_languages` languages raises a ValueError.
    """
    labelled_docs = docs.select("lang", "text").dropna()
    if docs.select("lang").dropna().distinct().count() > max_languages:
        raise ValueError(f"lang has more than {max_languages} different values")
    sums = (
        limit_arrow_batch_size(labelled_docs)
        .mapInArrow(_bundle_by_language, "lang string, dimension bigint, value double")
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by([("lang", "ascending"), ("dimension", "ascending")])
    )
    prototypes = _l2_normalize(sums["value"].to_numpy().reshape(-1, DIMENSIONS))
    return LanguageModel(
        sums["lang"].unique().to_pylist(), prototypes.astype(np.float32)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the predicted language of the full `text`, and `score`, its cosine similarity clipped to [0, 1].

    Ties are broken alphabetically. The result is `UNDETERMINED` with score 0 if the text is null or has no letters, or
    if the model has no languages.
    """

    def classify_texts(texts: list[str]) -> Iterator[tuple[str, float]]:
        profiles = _l2_normalize(
            _bundle_texts(list(map(weighted_trigrams, texts)), np.arange(len(texts)))
        )
        for profile, similarities in zip(profiles, profiles @ model.prototypes.T):
            if model.languages and profile.any():
                yield model.languages[similarities.argmax()], min(
                    max(float(similarities.max()), 0.0), 1.0
                )
            else:
                yield UNDETERMINED, 0.0

    def predict(texts: pa.Array) -> pa.Array:
        batches = (
            texts[start : start + _TEXT_BATCH_SIZE]
            for start in range(0, len(texts), _TEXT_BATCH_SIZE)
        )
        predictions = [
            prediction
            for batch in batches
            for prediction in classify_texts(batch.to_pylist())
        ]
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    predict_udf = make_batch_udf(
        docs, lambda: predict, "lang_pred string, score double"
    )
    return with_struct_fields(docs, predict_udf(text_or_empty()))
