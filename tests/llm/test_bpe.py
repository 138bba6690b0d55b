import hashlib
import itertools
import json
import os
import random
import struct
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.frames import (
    assert_conflicting_columns_preserved,
    column,
    make_documents_df,
    plan,
    with_conflicting_columns,
)
from touchline.llm import bpe
from touchline.llm.vocabulary import Vocabulary

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"

EDGE_CASE_TEXTS = [
    "",
    " \n\t\u00a0\u2003",
    "It's ÉTÉ, they'll say: 1234.56!",
    "e\u0301 ΟΔΟΣ İstanbul ǅ ß \x00\x1c\x1f\x85 日本語 👩‍👩‍👧",
    "<|startoftext|>a<|endoftext|><|endoftext|> <|ENDOFTEXT|> </w> x</w>",
    "a" * 1001 + " " + "ab" * 500 + " " + "!" * 777,
]


def tokenizer_file(name):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@pytest.fixture(scope="module", params=[WORD_LEVEL, BYTE_LEVEL])
def tokenizers(request):
    vocabulary = Vocabulary(tokenizer_file(request.param))
    return (
        vocabulary,
        bpe.Encoder(vocabulary),
        Tokenizer.from_file(tokenizer_file(request.param)),
    )


def test_encode_and_decode_match_huggingface(spark, tokenizers, prose):
    vocabulary, _, hf_tokenizer = tokenizers
    texts = [*EDGE_CASE_TEXTS, None, prose(100_000), prose(20_000).replace(" ", "")]
    expected = [
        hf_tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    rows = sorted(
        bpe.decode(
            bpe.encode(make_documents_df(spark, texts).coalesce(2), vocabulary),
            vocabulary,
        ).collect()
    )
    assert [row.ids for row in rows] == expected
    assert [row.decoded for row in rows] == [
        hf_tokenizer.decode(ids, skip_special_tokens=False) for ids in expected
    ]


@given(
    st.text(
        st.characters(max_codepoint=0x52F)
        | st.sampled_from(" '\nstaeinΣ\u0301日😀\u2028"),
        max_size=60,
    )
)
@settings(max_examples=500, deadline=None, database=None, derandomize=True)
def test_encoder_matches_huggingface_on_arbitrary_text(tokenizers, text):
    _, encoder, hf_tokenizer = tokenizers
    assert (
        encoder.ids(text).tolist()
        == hf_tokenizer.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("seed", range(5))
def test_random_merges_with_ties_and_unreachable_tokens(tmp_path, seed):
    config = json.loads(Path(tokenizer_file(BYTE_LEVEL)).read_text())
    rng = random.Random(seed)
    token_to_id = {
        token: token_id
        for token, token_id in config["model"]["vocab"].items()
        if token_id < 256
    }
    tokens, merges = ["a", "b"], []
    while len(merges) < 25:
        pair = rng.choices(tokens, k=2)
        if len(merged := "".join(pair)) < 7 and merged not in token_to_id:
            token_to_id[merged] = len(token_to_id)
            tokens.append(merged)
            merges.append(pair)
    path = tmp_path / "tokenizer.json"
    config["model"].update(vocab=token_to_id, merges=merges)
    path.write_text(json.dumps({**config, "added_tokens": []}))
    encoder = bpe.Encoder(Vocabulary(str(path)))
    hf_tokenizer = Tokenizer.from_file(str(path))
    for word in map("".join, itertools.product("ab", repeat=10)):
        assert encoder.ids(word).tolist() == hf_tokenizer.encode(word).ids


def test_byte_level_round_trip_handles_edge_case_rows(spark):
    vocabulary = Vocabulary(tokenizer_file(BYTE_LEVEL))
    docs = spark.createDataFrame(
        [(None, text) for text in EDGE_CASE_TEXTS * 2], "doc_id bigint, text string"
    ).coalesce(1)
    result_df = bpe.decode(
        bpe.encode(with_conflicting_columns(docs, "ids", "decoded"), vocabulary),
        vocabulary,
    )
    rows = result_df.collect()
    assert [row.decoded for row in rows] == EDGE_CASE_TEXTS * 2
    assert_conflicting_columns_preserved(rows)
    assert "Exchange" not in plan(result_df)
    assert (
        bpe.decode(
            bpe.encode(make_documents_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_decode_skips_null_and_unknown_ids(spark):
    rows = [(0, None), (1, []), (2, [320, None, -1, 10**6, 321])]
    encoded_df = spark.createDataFrame(rows, "doc_id int, ids array<int>")
    decoded_df = bpe.decode(
        encoded_df.coalesce(1), Vocabulary(tokenizer_file(WORD_LEVEL))
    )
    assert column(decoded_df, "decoded") == ["", "", "a</w> b</w>"]


def test_rejects_unsupported_tokenizer(tmp_path):
    config = json.loads(Path(tokenizer_file(BYTE_LEVEL)).read_text())
    (tmp_path / "tokenizer.json").write_text(
        json.dumps({**config, "normalizer": {"type": "StripAccents"}})
    )
    with pytest.raises(ValueError, match="StripAccents"):
        Vocabulary(str(tmp_path / "tokenizer.json"))


def test_round_trip_handles_edge_case_rows(spark):
    path = str(Path(os.environ["TOKENIZER_DIR"]) / WORD_LEVEL)
    hf_tokenizer = Tokenizer.from_file(path)
    vocabulary = Vocabulary(path)
    hf_tokenizer.no_truncation()
    hf_tokenizer.no_padding()
    texts = [
        None,
        "",
        "Said twice.",
        "Said twice.",
        "A very long text, 12 times over. " * 20_000,
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts), "packed_ids", "decoded"
    ).coalesce(1)
    rows = bpe.round_trip(docs, vocabulary).collect()
    for text, row in zip(texts, rows, strict=True):
        ids = hf_tokenizer.encode(text or "", add_special_tokens=False).ids
        assert (row.packed_ids, row.decoded) == (
            struct.pack(f"<{len(ids)}I", *ids),
            hf_tokenizer.decode(ids, False),
        )
    assert_conflicting_columns_preserved(rows)
    assert bpe.round_trip(docs.limit(0), vocabulary).collect() == []
