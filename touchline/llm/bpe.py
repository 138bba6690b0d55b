"""BPE encoding and decoding. Encoding uses dynamic programming over prefixes.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible. Among the tokens
that are suffixes of a given prefix, exactly one is therefore compatible with the preceding token. An Aho-Corasick
automaton enumerates these suffixes, the compatible one is stored for each prefix, and the IDs are recovered by
backtracking. No merges are applied, and running time is linear in the word length.

Both encoding and decoding run row by row, without a shuffle.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from touchline.llm.frames import make_batch_udf, text_or_empty, with_struct_fields
from touchline.llm.vocabulary import Vocabulary

# Per-task cache limits, about 70 MB in total.
_WORD_CACHE_SIZE = 300_000
_PAIR_CACHE_SIZE = 100_000
_MAX_CACHED_WORD_LENGTH = 32


class Encoder(dict):
    """A BPE encoder that also acts as a cache, mapping each word to its token IDs as packed 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(vocabulary.compatible)
        self._suffixes = ahocorasick.Automaton()
        for token, token_text in vocabulary.spellings.items():
            self._suffixes.add_word(token_text, (token, len(token_text)))
        self._suffixes.make_automaton()
        special_tokens = sorted(vocabulary.special, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
        )

    def _word_ids(self, word: str) -> list[int]:
        last_tokens = []
        token_lengths = []
        is_compatible = self._compatible
        prefix_end = -1
        for end, (token, length) in self._suffixes.iter(self._vocabulary.spell(word)):
            if end > prefix_end and (
                length > end or is_compatible(last_tokens[end - length], token)
            ):
                last_tokens.append(token)
                token_lengths.append(length)
                prefix_end = end
        ids = []
        while prefix_end >= 0:
            ids.append(last_tokens[prefix_end])
            prefix_end -= token_lengths[prefix_end]
        return ids[::-1]

    def __missing__(self, word: str) -> bytes:
        packed = array("i", self._word_ids(word)).tobytes()
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = packed
        return packed

    def ids(self, text: str) -> np.ndarray:
        ids = array("i")
        for i, part in enumerate(self._special.split(text)):
            if i % 2:
                ids.append(self._vocabulary.special[part])
            else:
                ids.frombytes(
                    b"".join(map(self.__getitem__, self._vocabulary.words(part)))
                )
        return np.frombuffer(ids, np.int32)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an `ids` column with the token IDs of the full `text`. Null or empty text produces an empty array.

    Special tokens already in the text are recognised, but none are added.
    """

    def make_batch_fn() -> Callable[[pa.Array], pa.Array]:
        encoder = Encoder(vocabulary)
        return lambda texts: pa.array(
            list(map(encoder.ids, texts.to_pylist())), pa.list_(pa.int32())
        )

    return docs.withColumn(
        "ids", make_batch_udf(docs, make_batch_fn, "array<int>")(text_or_empty())
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `ids` into a `decoded` column, including special tokens.

    Null and unknown IDs are skipped, and a null or empty array decodes to "". If the tokenizer file specifies no
    decoder, the raw token strings are joined with spaces.
    """

    def decode_batch(batch: pa.Array) -> pa.Array:
        id_lists = (
            ids.values.drop_null().to_numpy().tolist() if ids.is_valid else ()
            for ids in batch
        )
        return pa.array(list(map(vocabulary.text_of, id_lists)), pa.string())

    return encoded.withColumn(
        "decoded", make_batch_udf(encoded, lambda: decode_batch, "string")("ids")
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in a single Python worker, adding `packed_ids` (32-bit little-endian) and `decoded`."""

    def make_batch_fn() -> Callable[[pa.Array], pa.Array]:
        encoder = Encoder(vocabulary)
        result_type = pa.struct({"packed_ids": pa.binary(), "decoded": pa.string()})

        def encode_and_decode(text: str) -> tuple[bytes, str]:
            ids = encoder.ids(text)
            return ids.astype("<u4").tobytes(), vocabulary.text_of(ids.tolist())

        return lambda texts: pa.array(
            list(map(encode_and_decode, texts.to_pylist())), result_type
        )

    return with_struct_fields(
        docs,
        make_batch_udf(docs, make_batch_fn, "packed_ids binary, decoded string")(
            text_or_empty()
        ),
    )
