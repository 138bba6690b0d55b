"""A quality classifier based on whether a text compresses better with a dictionary trained on good or on bad text.

The labelled sample is split into two folds, and one Zstandard dictionary is trained per fold and label. A text's
*saving* is the number of bytes the good dictionary saves over the bad one. A logistic function maps the saving per byte
to the probability of label 1. It is fitted on out-of-fold savings, computed with the other fold's dictionaries.

Scoring works row by row, without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    exp,
    explode,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    when,
    xxhash64,
)

from touchline.llm.frames import make_batch_udf, sample_by_id, text_or_empty
from touchline.sources.scratch import materialize_compact

MAX_TRAINING_ROWS = 20_000
THRESHOLD = 0.3

DICTIONARY_BYTES = 32 << 10
LINES_PER_DICTIONARY = 4_000
# Texts are compressed in blocks, since a long text would otherwise act as its own dictionary.
BLOCK_BYTES = 1024
# Weight of the prior that smooths margins towards the median, so that a text is not rejected on just a few words.
PRIOR_BYTES = 64

_COMPRESSION_LEVEL = 3
_FOLDS = _LABELS = (0, 1)

Dictionaries = Sequence[Sequence[bytes]]


@dataclass(frozen=True)
class QualityModel:
    """Compression dictionaries by fold and label, the median saving per byte, and the Platt scaling coefficients."""

    dictionaries: Dictionaries
    typical_margin: float
    slope: float
    intercept: float


def _train_dictionary(lines: list[bytes]) -> bytes:
    try:
        # Use short segments so that the dictionary captures common phrases rather than a few whole sentences.
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, lines, k=32, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data: fall back to using the raw text as the dictionary.
        return b"\n".join(lines)


def _train_dictionaries(sample: DataFrame, max_lines: int) -> Dictionaries:
    """Train one dictionary per fold and label, sampling lines about equally from all documents.

    Lines are deduplicated, and those that occur under both labels are dropped.
    """
    lines = sample.withColumn(
        "lines", regexp_extract_all("text", lit(rf"[^\n]{{1,{BLOCK_BYTES}}}"), 0)
    )
    single_label_lines = materialize_compact(
        lines.select(
            "half",
            "label",
            F.size("lines").alias("n_lines"),
            explode("lines").alias("line"),
        )
        .groupBy("line")
        .agg(
            *[F.min(name).alias(name) for name in ("half", "label", "n_lines")],
            F.max("label").alias("top_label"),
        )
        .filter("label = top_label")
    )
    sampling_key = pmod(xxhash64("line"), lit(1 << 30)) * col("n_lines")

    def train(fold: int, label: int) -> bytes:
        training_lines = single_label_lines.filter(
            (col("half") == fold) & (col("label") == label)
        )
        return _train_dictionary(
            [
                row.line.encode()
                for row in training_lines.orderBy(sampling_key, "line").take(max_lines)
            ]
        )

    return [[train(fold, label) for label in _LABELS] for fold in _FOLDS]


def _compression_savings(docs: DataFrame, dictionaries: Dictionaries) -> Column:
    """Return an array column with the compression saving of `text` under each fold's dictionaries."""

    def make_compressor(dictionary: bytes) -> Callable[[bytes], bytes]:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        return zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, zstd_dict, write_content_size=False, write_dict_id=False
        ).compress

    def make_batch_fn() -> Callable[[pa.Array], pa.Array]:
        compressor_pairs = [list(map(make_compressor, pair)) for pair in dictionaries]

        def compute_savings(text: bytes) -> list[int]:
            n_blocks = math.ceil(len(text) / BLOCK_BYTES)
            blocks = [
                text[len(text) * n // n_blocks : len(text) * (n + 1) // n_blocks]
                for n in range(n_blocks)
            ]
            return [
                sum(map(len, map(bad, blocks))) - sum(map(len, map(good, blocks)))
                for bad, good in compressor_pairs
            ]

        return lambda texts: pa.array(
            list(map(compute_savings, texts.to_pylist())), pa.list_(pa.int64())
        )

    return make_batch_udf(docs, make_batch_fn, "array<bigint>")(
        text_or_empty().cast("binary")
    )


def _smoothed_margin(
    saving: Column | np.ndarray, size: Column | np.ndarray, prior_margin: float
) -> Column | np.ndarray:
    return (saving + PRIOR_BYTES * prior_margin) / (size + PRIOR_BYTES)


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept by Platt scaling. Label smoothing keeps them finite when the classes are separable."""
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    features = np.column_stack([margins, np.ones(len(margins))])

    def loss(weights: np.ndarray) -> float:
        return np.sum(
            np.logaddexp(0, features @ weights) - targets * (features @ weights)
        )

    weights = np.zeros(2)
    for _ in range(50):
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (targets - probabilities))
        weights = min((weights + step / 4**exponent for exponent in range(6)), key=loss)
    return float(weights[0]), float(weights[1])


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_lines: int = LINES_PER_DICTIONARY,
) -> QualityModel:
    """Fit a model on the `text` of at most `max_rows` documents whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    Each dictionary is trained on at most `max_lines` of their lines. Platt scaling is fitted on the full texts.

    Other labels and empty texts are ignored, duplicates count once, and a document with both labels is treated as bad.
    With no training examples, the model scores every non-empty text 0.5.
    """
    valid_labels = labels.filter(col("quality").isin(*_LABELS)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = sample_by_id(
        valid_labels.groupBy("doc_id").agg(F.min("quality").alias("label")),
        "doc_id",
        max_rows,
    )
    sample = materialize_compact(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .filter(col("text") != "")
        .select(
            "text", "label", pmod(xxhash64("text"), lit(2)).cast("int").alias("half")
        )
        .distinct(),
        rows_per_file=2_000,
    )
    dictionaries = _train_dictionaries(sample, max_lines)
    out_of_fold_saving = _compression_savings(docs, dictionaries)[1 - col("half")]
    calibration_rows = sorted(
        sample.select(out_of_fold_saving, octet_length("text"), "label").collect()
    )
    savings, sizes, classes = np.array(calibration_rows, float).reshape(-1, 3).T
    median_margin = float(np.median(savings / sizes)) if calibration_rows else 0.0
    return QualityModel(
        dictionaries,
        median_margin,
        *_fit_platt_scaling(_smoothed_margin(savings, sizes, median_margin), classes),
    )


def _score(docs: DataFrame, model: QualityModel) -> Column:
    saving = aggregate(
        _compression_savings(docs, model.dictionaries), lit(0.0), lambda acc, x: acc + x
    ) / len(_FOLDS)
    size = octet_length(text_or_empty())
    logit = (
        model.slope * _smoothed_margin(saving, size, model.typical_margin)
        + model.intercept
    )
    return when(size > 0, 1 / (1 + exp(-logit))).otherwise(0.0)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a `score` from 0 to 1 for the full `text`, and a `predicted` label: 1 if `score >= threshold`, else 0.

    Null or empty text scores 0. Identical texts get the same score.
    """
    scored = docs.withColumn("score", _score(docs, model))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows for which `score_quality` predicts 1, leaving their columns unchanged."""
    return docs.filter(_score(docs, model) >= threshold)
