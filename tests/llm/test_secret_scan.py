"""All passwords, keys and tokens in this module are synthetic test data."""

import hashlib
import math
import random
import re
from itertools import pairwise
from statistics import mean
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pytest

from tests.llm.frames import (
    assert_conflicting_columns_preserved,
    column,
    make_documents_df,
    plan,
    with_conflicting_columns,
)
from touchline.llm.frames import read_table
from touchline.llm.secret_samples import generate_labelled_tokens
from touchline.llm.secret_scan import find_secrets, fit_secret_model

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]

IDENTIFIERS = """
    getUserAccountBalanceById AbstractSingletonProxyFactoryBean MAXIMUM_RETRY_ATTEMPTS internationalization
    src/main/resources/templates convert_utf8_to_utf16 XMLHttpRequestUpload quarterly-report-2024-final
    Donaudampfschifffahrt -------------------- 12345678901234567890 backgroundWorkerQueue2
""".split()


def by_patterns(text, whole_matches=False):
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_secret_model(
        generate_labelled_tokens(read_table(spark, sample_dir, "documents"))
    )


def test_pattern_spans_match_python_regex_reference(spark, model):
    fragments = [
        *(
            "token",
            "Password",
            "API_KEY",
            "apikey",
            "ſecret",
            "to\u212aen",
            "=",
            " = ",
            ":",
            '"',
            "'",
            " ",
            "\n",
            "😀é",
        ),
        *("abcde", "abcdef", "AKIA", "X" * 15, "Y", "0123456789ab", "0123456789a"),
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    texts += ["token=token: abcdefgh", "secret=" + "f" * 24]
    actual = column(find_secrets(make_documents_df(spark, texts), model), "secrets")
    assert [
        [span for span in spans if span.kind != "random"] for spans in actual
    ] == list(map(by_patterns, texts))
    assert {span.kind for spans in actual for span in spans} >= {
        "assign",
        "access",
        "hex",
    }


def test_model_detects_unseen_random_strings_and_ignores_identifiers(spark, model):
    rng = random.Random(2)
    alphabets = [
        ascii_letters,
        ascii_letters + "+/",
        ascii_lowercase,
        ascii_uppercase,
        "ABCDEF",
    ]
    keys = [
        "".join(rng.choices(alphabet + digits, k=rng.randint(20, 44)))
        for alphabet in alphabets * 60
    ]
    actual = column(
        find_secrets(
            make_documents_df(spark, [f"é {token}." for token in keys + IDENTIFIERS]),
            model,
        ),
        "secrets",
    )
    assert sum(
        ("random", 2, 2 + len(key)) in spans for key, spans in zip(keys, actual)
    ) >= 0.95 * len(keys)
    assert [
        name for name, spans in zip(IDENTIFIERS, actual[len(keys) :]) if spans
    ] == []


def test_handles_edge_case_rows_and_text_with_many_secrets(spark, model):
    long_text = "é token=abcdefg " * 30_000 + "z" * 300_000
    docs = with_conflicting_columns(
        make_documents_df(spark, [None, "", long_text]), "secrets"
    )
    result = find_secrets(docs.union(docs), model)
    rows = sorted(result.collect(), key=lambda row: row.doc_id)
    assert [row.secrets for row in rows] == [[]] * 4 + [by_patterns(long_text)] * 2
    assert_conflicting_columns_preserved(rows)
    assert not re.search("Exchange|EvalPython|InArrow|InPandas", plan(result))


def test_training_handles_invalid_samples_and_empty_input(spark):
    docs = make_documents_df(spark, ["x7Qp2LmZ9vRt4KdW8bNc token=abcdef", None])
    empty_model = fit_secret_model(generate_labelled_tokens(docs.limit(0)))
    assert column(find_secrets(docs, empty_model), "secrets") == [
        [("assign", 27, 33)],
        [],
    ]
    assert find_secrets(docs.limit(0), empty_model).collect() == []
    invalid_samples = [(None, True), ("abc", None), ("", False), ("日本語", True)]
    assert (
        fit_secret_model(
            spark.createDataFrame(invalid_samples, "token string, is_random boolean")
        )
        == empty_model
    )
    assert generate_labelled_tokens(docs.union(docs)).dropna().count() == 2 * 2 * 12


def test_random_spans_match_reference_bigram_models(spark):
    rng = random.Random(1)
    char_classes = [ascii_lowercase, ascii_uppercase, digits, "/_-", "+="]
    random_tokens = [
        "".join(rng.choices(ascii_letters + digits + "+/", k=rng.randint(8, 30)))
        for _ in range(840)
    ]

    def likelihood(first, second, examples):
        bigrams = [bigram for example in examples for bigram in pairwise(example)]
        source_class, target_class = (
            next(members for members in char_classes if char in members)
            for char in (first, second)
        )
        class_successors, char_successors = (
            [dst for src, dst in bigrams if src in source_chars]
            for source_chars in (source_class, first)
        )
        class_prob = (
            (sum(dst in target_class for dst in class_successors) + 1)
            / (len(class_successors) + 5)
            / len(target_class)
        )
        return 0.25 * class_prob + 0.75 * (
            char_successors.count(second) + class_prob
        ) / (len(char_successors) + 1)

    def is_random(token):
        ratios = [
            likelihood(*bigram, random_tokens[:800])
            / likelihood(*bigram, IDENTIFIERS[:8])
            for bigram in pairwise(token)
        ]
        return re.search("[A-Za-z]", token) and mean(map(math.log, ratios)) >= 0.5

    samples = [(token, True) for token in random_tokens[:800]] + [
        (token, False) for token in IDENTIFIERS[:8]
    ]
    fitted_model = fit_secret_model(
        spark.createDataFrame(samples, "token string, is_random boolean")
    )
    text = " é ".join(random_tokens[800:] + IDENTIFIERS)
    expected = [
        ("random", *match.span())
        for match in re.finditer(r"\S{12,}", text)
        if is_random(match[0])
    ]
    assert 10 < len(expected) < 40
    assert column(
        find_secrets(
            make_documents_df(spark, [text]), fitted_model, min_token_length=12
        ),
        "secrets",
    ) == [expected]
