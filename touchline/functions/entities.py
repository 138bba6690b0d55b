"""HTML's character references, decoded with built-in functions."""

from __future__ import annotations

import html
import sys
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    instr,
    length,
    lit,
    lpad,
    regexp_extract,
    split,
    substr,
    substring,
    substring_index,
    transform,
    unhex,
    when,
)

from touchline.functions.arrays import bind

# A few old names may lack their semicolon, though not where they look like a parameter of a url.
_CHAR_REFERENCE_PATTERN = (
    r"\A&(#[0-9]++;?|#[xX][0-9a-fA-F]++;?|[a-zA-Z][a-zA-Z0-9]*+(?:;|(?!=)))"
)

# All names with their characters, as one text to search in, which is far cheaper to plan than a map of 2,231 entries.
_NAME, _VALUE = "\x01", "\x02"
_NAMED_ENTITY_LOOKUP = "".join(
    f"{_NAME}{name}{_VALUE}{html5[name]}" for name in sorted(html5, key=html5.get)
)
_MAX_VALUE_LENGTH = max(map(len, html5.values()))

# Browsers read these numbers as Windows-1252.
_CP1252_CODES = range(0x80, 0xA0)
_CP1252_CHARACTERS = "".join(html.unescape(f"&#{code};") for code in _CP1252_CODES)


def _decode_named_entity(name: Column) -> Column:
    def value(place: Column) -> Column:
        following = substring(
            lit(_NAMED_ENTITY_LOOKUP), place + length(name) + 2, _MAX_VALUE_LENGTH
        )
        return when(place > 0, substring_index(following, _NAME, 1))

    return bind(
        instr(lit(_NAMED_ENTITY_LOOKUP), concat(lit(_NAME), name, lit(_VALUE))), value
    )


def _numbered(reference: Column) -> Column:
    def character(code: Column) -> Column:
        exists = code.between(1, sys.maxunicode) & ~code.between(0xD800, 0xDFFF)
        windows_character = substring(
            lit(_CP1252_CHARACTERS), code - _CP1252_CODES.start + 1, 1
        )
        return (
            when(code.between(_CP1252_CODES[0], _CP1252_CODES[-1]), windows_character)
            .when(exists, decode(unhex(lpad(F.hex(code), 8, "0")), "UTF-32"))
            .otherwise("\N{REPLACEMENT CHARACTER}")
        )

    digits = regexp_extract(reference, r"#[xX]?0*([0-9a-fA-F]{1,7});?\z", 1)
    return bind(
        when(reference.rlike("[xX]"), conv(digits, 16, 10))
        .otherwise(digits)
        .try_cast("int"),
        character,
    )


def decode_entities(text: Column) -> Column:
    """Replace each numeric or named reference by its character.

    An unknown name stays as it is written, and a number that stands for no character gives U+FFFD.
    """

    def decoded(piece: Column) -> Column:
        def replaced(reference: Column) -> Column:
            value = when(reference.startswith("#"), _numbered(reference)).when(
                reference != "", _decode_named_entity(reference)
            )
            return coalesce(concat(value, substr(piece, length(reference) + 2)), piece)

        return bind(regexp_extract(piece, _CHAR_REFERENCE_PATTERN, 1), replaced)

    return array_join(transform(split(text, "(?=&)"), decoded), "")
