"""URL filtering with a small set of allow/block rules that take precedence over a block list of any size.

The block list is compiled into a Bloom filter cascade over all page lookup keys. Verdicts are therefore exact without
joining or shuffling the pages, and host skew is not a problem. A list with more than `MAX_KEYS_PER_CASCADE` keys is
split into several cascades that are applied in sequence. Pages are materialized between cascades, so pass only the
columns you need.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    translate,
    trim,
    when,
)

from touchline.functions.arrays import bind
from touchline.llm.bloom import any_listed, build_cascade
from touchline.llm.frames import text_or_empty, with_struct_fields
from touchline.sources.scratch import materialize

ALLOW = "allow"
BLOCK = "block"

# Keeps the filters under 25 MB, even for a universe of a trillion keys.
MAX_KEYS_PER_CASCADE = 5_000_000

MIN_PAGE_CHARS = 500
MIN_THIN_PAGES = 3

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_HOST_STRIP_PATTERN = r"(?s)\A.*@|\.?(?::[0-9]*)?\z"
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1|\z)[^>]*+>?|<[^>]*+>?"


class Rule(NamedTuple):
    """Allow or block rule matching a lowercase host, including its subdomains, and a `path` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def precedence(self) -> tuple[int, int, bool]:
        return len(self.host + self.path), len(self.host), self.verdict == BLOCK


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return a struct with the `rule` and `verdict` of the highest-precedence match, or null if no rule matches."""
    dotted_host = concat(lit("."), "host")
    rule_matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=Rule.precedence, reverse=True)
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<rule: string, verdict: string>")
    )


def _with_host_and_path(pages: DataFrame) -> DataFrame:
    host, path = (
        regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return pages.withColumns({"host": _ascii_lower(host), "path": path})


def _domain() -> Column:
    return regexp_replace("host", _HOST_STRIP_PATTERN, "")


def _page_lookup_keys(label_counts: Sequence[int]) -> Column:
    """Return a page's block list lookup keys: its domain plus path, and one domain suffix per label count."""

    def build_keys(domain: Column) -> Column:
        return array(
            concat(domain, "path"),
            *[substring_index(domain, ".", -count) for count in label_counts],
        )

    return array_distinct(bind(_domain(), build_keys))


def _block_list_keys(block_list: DataFrame) -> DataFrame:
    domain, path = (
        regexp_extract(trim("entry"), "(?s)([^/]*)(.*)", group) for group in (1, 2)
    )
    return (
        block_list.select(concat(_ascii_lower(domain), path).alias("key"))
        .filter(col("key") != "")
        .distinct()
    )


def classify_urls(
    pages: DataFrame, block_list: DataFrame, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Classify pages by `url`, adding `host`, `path`, the matching `rule` (or null), a `listed` flag and `verdict`.

    Each `entry` in `block_list` is either a domain, which includes its subdomains, or a domain plus an exact path.
    Null and empty entries are ignored. Listed pages are blocked and all others allowed, unless a rule overrides this.
    The longest rule takes precedence, with ties going to the longer host and then to the block rule. A URL that is
    null or lacks "://" gets an empty host and path, and is allowed.
    """
    pages = _with_host_and_path(pages).withColumn("listed", lit(False))
    blocked_keys = materialize(_block_list_keys(block_list))
    n_labels = size(split(substring_index("key", "/", 1), r"\."))
    n_keys, label_counts = blocked_keys.agg(F.count("*"), collect_set(n_labels)).first()
    page_keys = _page_lookup_keys(sorted(label_counts))
    universe = pages.select(explode(page_keys).alias("key"))
    n_shards = math.ceil(n_keys / MAX_KEYS_PER_CASCADE)
    for shard in range(n_shards):
        cascade = build_cascade(
            blocked_keys.filter(pmod(F.hash("key"), lit(n_shards)) == shard), universe
        )
        pages = materialize(pages) if shard else pages
        pages = pages.withColumn(
            "listed", col("listed") | any_listed(pages, cascade, page_keys)
        )
    list_verdict = when(col("listed"), BLOCK).otherwise(ALLOW)
    return with_struct_fields(pages, _match_longest_rule(rules)).withColumn(
        "verdict", coalesce("verdict", list_verdict)
    )


def build_thin_content_block_list(
    pages: DataFrame, min_chars: int = MIN_PAGE_CHARS
) -> DataFrame:
    """Build a block list of thin-content pages and domains from the `url` and `html` of all pages in a crawl.

    A page is listed if it has fewer than `min_chars` characters after stripping markup. A domain is listed if it has at
    least `MIN_THIN_PAGES` thin pages and at least twice the overall thin-page rate. Null `html` counts as thin. Pages
    without a host are ignored, and pages without a path only count towards their domain.
    """
    is_thin = (
        length(regexp_replace(text_or_empty("html"), _MARKUP_PATTERN, "")) < min_chars
    )
    parsed_pages = _with_host_and_path(pages).select(
        _domain().alias("domain"), "path", is_thin.cast("int").alias("thin")
    )
    valid_pages = materialize(parsed_pages.filter("domain != ''"))
    overall_thin_rate = valid_pages.agg(avg("thin")).first()[0] or 0
    is_thin_domain = (F.sum("thin") >= MIN_THIN_PAGES) & (
        avg("thin") >= 2 * overall_thin_rate
    )
    domains = (
        valid_pages.groupBy("domain")
        .agg(is_thin_domain.alias("stands_out"))
        .filter("stands_out")
        .select("domain")
    )
    return domains.union(
        valid_pages.filter("thin = 1 and path != ''").select(concat("domain", "path"))
    ).toDF("entry")
