import re
import zlib
from collections import Counter
from statistics import mean

import numpy as np
import pytest

from tests.llm.frames import (
    assert_conflicting_columns_preserved,
    column,
    make_documents_df,
    with_conflicting_columns,
)
from touchline.llm.language import (
    fit_languages,
    identify_languages,
    trigram_vectors,
    weighted_trigrams,
)
from touchline.llm.numerics import splitmix64

TRAINING_ROWS = [
    (
        "en",
        "The weather was fine, and the children played in the garden with their friends.",
    ),
    ("en", "Which of these things would you rather have?"),
    (
        "de",
        "Das Wetter war schön, und die Kinder spielten mit ihren Freunden im Garten.",
    ),
    ("ru", "Погода была хорошая, и дети играли в саду со своими друзьями."),
]


def fit_model(spark, rows):
    return fit_languages(
        with_conflicting_columns(
            spark.createDataFrame(rows, "lang string, text string"), "value"
        )
    )


def compute_profile(text):
    trigrams, weights = weighted_trigrams(text)
    return weights @ trigram_vectors(trigrams)


def reference_profile(text):
    """Compute the profile one trigram at a time by rotating and multiplying bipolar (+1/-1) letter vectors."""

    def encode_letter(letter):
        return 1.0 - 2 * np.unpackbits(
            splitmix64(64 * ord(letter) + np.arange(64)).view(np.uint8)
        )

    letters = " ".join(["", *re.findall(r"[^\W\d_]+", text.lower()), ""])
    trigrams = Counter(zip(letters, letters[1:], letters[2:]))
    return sum(
        np.roll(encode_letter(a), 128)
        * np.roll(encode_letter(b), 64)
        * encode_letter(c)
        * (n / trigrams.total()) ** 0.5
        for (a, b, c), n in trigrams.items()
    )


def cosine_similarity(left, right):
    return left @ right / np.linalg.norm(left) / np.linalg.norm(right)


def test_binding_is_sensitive_to_letter_order():
    assert abs(cosine_similarity(compute_profile("abc"), compute_profile("cba"))) < 0.1
    assert cosine_similarity(
        compute_profile("abc"), compute_profile("12 ABC!")
    ) == pytest.approx(1)


def test_scores_equal_cosine_similarity_to_bundled_prototypes(spark):
    model = fit_model(
        spark, [*TRAINING_ROWS, (None, "unlabelled"), ("xx", None), ("yy", "123")]
    )
    assert model.languages == ["de", "en", "ru"]
    texts = ["the other children", "die Kinder und das Wetter", "дети играли"]
    rows = sorted(
        identify_languages(make_documents_df(spark, texts).coalesce(1), model).collect()
    )
    assert [row.lang_pred for row in rows] == ["en", "de", "ru"]
    for row in rows:
        prototype = sum(
            reference_profile(text)
            for lang, text in TRAINING_ROWS
            if lang == row.lang_pred
        )
        assert row.score == pytest.approx(
            cosine_similarity(reference_profile(row.text), prototype), abs=1e-5
        )


def test_handles_edge_case_rows(spark):
    mostly_german = TRAINING_ROWS[0][1] * 200 + TRAINING_ROWS[2][1] * 20_000
    docs = with_conflicting_columns(
        make_documents_df(spark, [None, "", "12 ?! ²Ⅷ", "q", mostly_german]),
        "lang_pred",
        "score",
    )
    rows = sorted(
        identify_languages(docs.union(docs), fit_model(spark, TRAINING_ROWS)).collect(),
        key=lambda row: row.doc_id,
    )
    assert [(row.lang_pred, row.score) for row in rows[:6]] == [("und", 0)] * 6
    assert rows[6].lang_pred == rows[7].lang_pred != "und"
    assert rows[8].lang_pred == rows[9].lang_pred == "de"
    assert_conflicting_columns_preserved(rows)


def test_handles_ties_and_empty_inputs(spark):
    docs = make_documents_df(spark, ["same"])
    assert column(
        identify_languages(docs, fit_model(spark, [("b", "same"), ("a", "same")])),
        "lang_pred",
    ) == ["a"]
    empty_model = fit_model(spark, [])
    assert column(identify_languages(docs, empty_model), "lang_pred") == ["und"]
    assert identify_languages(docs.limit(0), empty_model).collect() == []


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        fit_languages(
            spark.createDataFrame(TRAINING_ROWS, "lang string, text string"),
            max_languages=2,
        )
