"""Generate synthetic training data for the secret scanner's models, for corpora with no labelled secrets.

Ordinary identifiers are built from the corpus vocabulary, so that the models cover its languages. Random strings are
hashes encoded in the alphabets commonly used for secret keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    concat,
    concat_ws,
    explode,
    get,
    initcap,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    repeat,
    reverse,
    sequence,
    sha1,
    size,
    substring,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from touchline.llm.frames import sample_by_id, text_or_empty

MAX_TRAINING_DOCS = 2_000
SAMPLES_PER_DOC = 12

# Words that are common in source code but may be rare in a prose corpus.
_CODE_WORDS = """
    abstract account add api application array async backup buffer build by cache callback check class client column
    config connection context controller count create data database default delete display document element error event
    exception execute factory file filter find format function get group handler http id image index input item java
    json key length list load lock manager map max message method module name network number object option output
    package parse path policy project property query queue request response result schema service set size source
    status stream string system table task test thread timeout type update user util value version view window work
""".split()


def _random_choice(choices: Column, *seed: Column | str) -> Column:
    return get(choices, pmod(F.hash(*seed), size(choices)))


def _random_identifier(words: Column, seed: Column) -> Column:
    """Generate a three-word identifier in a common naming style, or a placeholder such as "key_xxxxxxxxxxxx"."""
    parts = [
        _random_choice(
            when(F.hash(seed, lit(-position)) % 2 == 0, words).otherwise(
                lit(_CODE_WORDS)
            ),
            seed,
            lit(position),
        )
        for position in (1, 2, 3)
    ]
    number = pmod(seed, lit(3000)).cast("string")
    styles = [
        concat(*parts),
        upper(concat(*parts)),
        concat(parts[0], *map(initcap, parts[1:])),
        concat(*map(initcap, parts), substring(number, 1, 2)),
        concat_ws("_", *parts),
        upper(concat_ws("_", *parts)),
        concat_ws("-", *parts, number, reverse(number)),
        concat_ws("/", parts[0], number, *parts[1:]),
        concat_ws("_", parts[0], repeat(substring(_random_string(seed), 1, 1), 12)),
    ]
    return _random_choice(array(*styles), seed)


def _random_string(seed: Column) -> Column:
    digest = sha1(seed.cast("string"))
    base64 = F.base64(unhex(digest))
    url_safe = translate(base64, "+/=", "-_")
    base62 = translate(base64, "+/=", "")
    encodings = [
        digest,
        upper(digest),
        base64,
        url_safe,
        base62,
        lower(base62),
        upper(base62),
    ]
    return _random_choice(array(*encodings), seed)


def generate_labelled_tokens(
    docs: DataFrame, max_docs: int = MAX_TRAINING_DOCS
) -> DataFrame:
    """Generate `SAMPLES_PER_DOC` (`token`, `is_random`) rows per label for each of at most `max_docs` documents."""
    words = regexp_extract_all(lower(text_or_empty()), lit(r"(?U)\b[a-z]{2,15}\b"), 0)
    seed = xxhash64("doc_id", "sample_no")
    return (
        sample_by_id(docs.select("doc_id", "text"), "doc_id", max_docs)
        .select(
            "doc_id",
            array_append(words, _random_choice(lit(_CODE_WORDS), "doc_id")).alias(
                "words"
            ),
        )
        .withColumn("sample_no", explode(sequence(lit(1), lit(SAMPLES_PER_DOC))))
        .select(
            _random_identifier(col("words"), seed).alias("ordinary"),
            _random_string(seed).alias("random"),
        )
        .selectExpr("stack(2, ordinary, false, random, true) as (token, is_random)")
    )
