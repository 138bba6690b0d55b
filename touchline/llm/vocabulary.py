"""A byte-level BPE vocabulary, as stored in the JSON files of the `tokenizers` library."""

from __future__ import annotations

import json
import math
import unicodedata
from collections.abc import Iterable
from pathlib import Path

import regex

# Default split pattern of the ByteLevel pre-tokenizer, used when the file does not define one.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_NORMALIZERS = {"NFC", "NFD", "NFKC", "NFKD", "Lowercase", "Replace"}
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def _byte_characters() -> list[str]:
    """Return the byte-to-Unicode table: visible Latin-1 characters map to themselves, the rest to U+0100 onwards."""
    invisible_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return [
        chr(0x100 + invisible_bytes.index(byte) if byte in invisible_bytes else byte)
        for byte in range(256)
    ]


def _component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _word_pattern(pre_tokenizer: dict | None) -> str:
    match _component_steps(pre_tokenizer, "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "behavior": "Removed",
                "invert": True,
                "pattern": {"Regex": pattern},
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {pre_tokenizer}")


def _check_supported(config: dict) -> None:
    unsupported = [
        *({config["model"]["type"]} - {"BPE"}),
        *(
            {
                step["type"]
                for step in _component_steps(config["normalizer"], "normalizers")
            }
            - _NORMALIZERS
        ),
        *filter(config["model"].get, _UNSUPPORTED_MODEL_OPTIONS),
        *{
            option
            for token in config["added_tokens"]
            for option in _UNSUPPORTED_TOKEN_OPTIONS
            if token[option]
        },
    ]
    if unsupported:
        raise ValueError(f"unsupported tokenizer features: {', '.join(unsupported)}")


class Vocabulary:
    """Tokens, merges and pre-tokenization rules loaded from a tokenizer file.

    Files that use unsupported features are rejected to avoid silently producing a different encoding.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(config)
        token_to_id = config["model"]["vocab"]
        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._normalizers = _component_steps(config["normalizer"], "normalizers")
        self._word = regex.compile(_word_pattern(config["pre_tokenizer"]))
        self._word_end = config["model"].get("end_of_word_suffix") or ""
        self._read_merges(token_to_id, config["model"]["merges"])
        self._read_decoder({**token_to_id, **self.special}, config["decoder"])

    def _read_merges(self, token_to_id: dict[str, int], merges: list) -> None:
        """Populate `spellings` for the tokens reachable by BPE, recording each one's merge rank and source pair."""
        self.spellings = {
            token_to_id[char]: chr(byte) for byte, char in enumerate(_byte_characters())
        }
        if self._word_end:
            for byte, char in enumerate(_byte_characters()):
                self.spellings[token_to_id[char + self._word_end]] = chr(0x100 + byte)
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self._ranks = {
            (token_to_id[left], token_to_id[right]): rank
            for rank, (left, right) in enumerate(pairs)
        }
        self._origins = dict.fromkeys(self.spellings, (-1, None, None))
        known_ids = set(self.spellings)
        for rank, (first, second) in enumerate(pairs):
            left, right, merged = (
                token_to_id[first],
                token_to_id[second],
                token_to_id[first + second],
            )
            if not {left, right} <= known_ids:
                raise ValueError(
                    f"merge {rank} uses a token that no earlier merge produces"
                )
            known_ids.add(merged)
            if (
                left in self.spellings
                and right in self.spellings
                and self.compatible(left, right, until=rank)
            ):
                self.spellings[merged] = self.spellings[left] + self.spellings[right]
                self._origins[merged] = (rank, left, right)

    def _read_decoder(self, token_to_id: dict[str, int], decoder: dict | None) -> None:
        """Build the id-to-bytes decoding table and set the token separator."""
        if decoder and decoder["type"] != "ByteLevel":
            raise ValueError(f"unsupported decoder: {decoder['type']}")
        char_to_byte = {char: byte for byte, char in enumerate(_byte_characters())}
        self._separator = b"" if decoder else b" "
        self._decoded = {
            token_id: (
                bytes(map(char_to_byte.get, token))
                if decoder and set(token) <= char_to_byte.keys()
                else token.encode()
            )
            for token, token_id in token_to_id.items()
        }

    def text_of(self, ids: Iterable[int]) -> str:
        """Decode token ids to text, replacing invalid UTF-8 with U+FFFD and skipping unknown ids."""
        return self._separator.join(filter(None, map(self._decoded.get, ids))).decode(
            errors="replace"
        )

    def words(self, text: str) -> list[str]:
        """Normalize and pre-tokenize text into words. Merges never cross word boundaries."""
        for step in self._normalizers:
            if step["type"] == "Lowercase":
                # `tokenizers` lowercases each character independently, whereas Python special-cases word-final sigma.
                text = text.replace("Σ", "σ").lower()
            elif step["type"] == "Replace":
                pattern = step["pattern"].get("Regex") or regex.escape(
                    step["pattern"]["String"]
                )
                text = regex.sub(
                    pattern,
                    step["content"].replace("\\", "\\\\"),
                    text,
                    concurrent=False,
                )
            else:
                text = unicodedata.normalize(step["type"], text)
        return self._word.findall(text, concurrent=False)

    def spell(self, word: str) -> str:
        """Encode a word as one character per UTF-8 byte, adding 256 to the last if an end-of-word suffix is used."""
        symbols = word.encode().decode("latin-1")
        return (
            symbols[:-1] + chr(0x100 + ord(symbols[-1])) if self._word_end else symbols
        )

    def compatible(self, left: int, right: int, until: float = math.inf) -> bool:
        """Check whether merges with rank below `until` encode the concatenation of two tokens as that same pair.

        The tokens' merges are undone in reverse order. No pair exposed at the token boundary may have a merge that
        would apply before the one just undone. Merges of equal rank apply left to right.
        """
        while self._ranks.get((left, right), math.inf) >= until:
            (left_rank, _, left_tail), (right_rank, right_head, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                left, until = left_tail, left_rank
            elif right_rank >= 0:
                right, until = right_head, right_rank + 1
            else:
                return True
        return False
