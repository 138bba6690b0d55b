"""Finding secrets in text, with built-in functions only.

Three fixed patterns find the well-known shapes. Beyond these, every long token is put to two Markov models over
characters, one of random strings and one of ordinary identifiers, and is reported if the first explains it clearly
better. Scanning is a projection, without a shuffle, and takes n log n time even if a text is full of secrets.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    col,
    concat,
    explode,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from touchline.functions.arrays import bind, cumulative_sums
from touchline.llm.frames import text_or_empty

PATTERN_KINDS = ("assign", "access", "hex")
RANDOM = "random"
KINDS = (*PATTERN_KINDS, RANDOM)

# A value given to a password-like name, a cloud access key id, a long hexadecimal number, and a token's letters.
_ASSIGNMENT_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = "[0-9a-f]{24,}"
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
MIN_ASSIGNED_LENGTH = 6
MIN_TOKEN_LENGTH = 16

# Nats per character by which the random model must win.
THRESHOLD = 0.5

# Part of each probability comes from the transitions between these classes, so an unseen word is still ordinary.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "/_-",
    "+=",
)
_CLASS_WEIGHT = 0.25
_ASCII_SIZE = 128


@dataclass(frozen=True)
class SecretModel:
    """The log-likelihood ratio, random over ordinary, of each step from one ASCII character to the next."""

    log_ratios: Sequence[float]


def _encode_bigrams(token: Column) -> Column:
    """Each two neighbouring characters of an ASCII token as one number."""

    def pairs(codes: Column) -> Column:
        return transform(
            F.slice(codes, 2, size(codes)),
            lambda code, before: codes[before] * _ASCII_SIZE + code,
        )

    return bind(
        transform(split(token, ""), lambda character: F.ascii(character)), pairs
    )


def _transition_probabilities(counts: Mapping[int, int]) -> dict[int, float]:
    """The smoothed probability of each step, given its first character."""
    class_of = {
        ord(character): members
        for members in _CHARACTER_CLASSES
        for character in members
    }
    leaving, between_classes = Counter(), Counter()
    for step, count in counts.items():
        first, second = divmod(step, _ASCII_SIZE)
        leaving.update({first: count, class_of[first]: count})
        between_classes[class_of[first], class_of[second]] += count

    def probability(first: int, second: int) -> float:
        source, target = class_of[first], class_of[second]
        by_class = (
            (between_classes[source, target] + 1)
            / (leaving[source] + len(_CHARACTER_CLASSES))
            / len(target)
        )
        by_character = (counts.get(first * _ASCII_SIZE + second, 0) + by_class) / (
            leaving[first] + 1
        )
        return _CLASS_WEIGHT * by_class + (1 - _CLASS_WEIGHT) * by_character

    return {
        first * _ASCII_SIZE + second: probability(first, second)
        for first in class_of
        for second in class_of
    }


def fit_secret_model(samples: DataFrame) -> SecretModel:
    """Count both models' steps over all rows of `samples`, which has a `token` and the boolean label `is_random`.

    Rows with a null are ignored. Without samples the two models are equal, and only the patterns find anything.
    """
    runs = regexp_extract_all("token", lit("[A-Za-z0-9+/_=-]{2,}"), 0)
    counts = (
        samples.select("is_random", explode(runs).alias("run"))
        .select("is_random", explode(_encode_bigrams(col("run"))).alias("step"))
        .groupBy("is_random", "step")
        .count()
        .collect()
    )
    random, ordinary = (
        _transition_probabilities(
            {step: count for label, step, count in counts if label is wanted}
        )
        for wanted in (True, False)
    )
    return SecretModel(
        [
            math.log(random.get(step, 1) / ordinary.get(step, 1))
            for step in range(_ASCII_SIZE**2)
        ]
    )


def score_randomness(token: Column, model: SecretModel) -> Column:
    """The mean log-likelihood ratio over the steps of an ASCII token; null if it has fewer than two characters."""
    # One string literal, which the optimizer folds into an array.
    table = split(
        lit(",".join(f"{ratio:.4g}" for ratio in model.log_ratios)), ","
    ).cast("array<double>")
    total = aggregate(
        _encode_bigrams(token), lit(0.0), lambda so_far, step: so_far + get(table, step)
    )
    return when(F.length(token) > 1, total / (F.length(token) - 1))


def _find_spans(
    text: Column, kind: str, pattern: str, secret_length: Callable[[Column], Column]
) -> Column:
    """The spans of one kind. `secret_length` says how much of the end of a match is secret, or null if nothing is."""

    def located(matches: Column, lengths: Column) -> Column:
        # No function gives the offsets of all matches, but they follow from what lies in between.
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = cumulative_sums(
            zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.length(match))
        )
        return zip_with(ends, lengths, span)

    def span(end: Column, length: Column) -> Column:
        return struct(
            (end - length).alias("start"),
            lit(KINDS.index(kind)).alias("kind_no"),
            end.alias("end"),
        )

    def of_matches(matches: Column) -> Column:
        return bind(
            transform(matches, lambda match: secret_length(match)),
            lambda lengths: when(
                array_max(lengths).isNotNull(), located(matches, lengths)
            ).otherwise(array()),
        )

    spans = bind(regexp_extract_all(text, lit(pattern), 0), of_matches)
    return F.filter(spans, lambda found: found.start.isNotNull())


def find_secrets(
    docs: DataFrame,
    model: SecretModel,
    threshold: float = THRESHOLD,
    min_token_length: int = MIN_TOKEN_LENGTH,
    whole_assignments: bool = False,
) -> DataFrame:
    """Add `secrets`: the `kind`, `start` and `end` of each secret in the whole `text`, by start and then as in `KINDS`.

    Offsets count code points from 0, and the end is exclusive. Spans of one kind never overlap; those of different
    kinds may. The span of an assignment is its value, or with `whole_assignments` all from its name on. A null or empty
    text has an empty list. The models judge the tokens of at least `min_token_length` characters; the lower that is,
    the more words look random by chance.
    """

    def assigned_length(match: Column) -> Column:
        length = F.length(regexp_extract(match, _ASSIGNMENT_PATTERN, 1))
        return when(
            length >= MIN_ASSIGNED_LENGTH,
            F.length(match) if whole_assignments else length,
        )

    def length_if_random(token: Column) -> Column:
        return when(
            token.rlike("[A-Za-z]") & (score_randomness(token, model) >= threshold),
            F.length(token),
        )

    def named(span: Column) -> Column:
        kind = lit(list(KINDS))[span.kind_no]
        return struct(
            kind.alias("kind"), span.start.alias("start"), span.end.alias("end")
        )

    spans = concat(
        _find_spans(text_or_empty(), "assign", _ASSIGNMENT_PATTERN, assigned_length),
        _find_spans(text_or_empty(), "access", _ACCESS_KEY_PATTERN, F.length),
        _find_spans(text_or_empty(), "hex", _HEX_PATTERN, F.length),
        _find_spans(
            text_or_empty(),
            RANDOM,
            f"{_TOKEN_CHARACTER}{{{min_token_length},}}={{0,2}}",
            length_if_random,
        ),
    )
    return docs.withColumn("secrets", transform(sort_array(spans), named))
