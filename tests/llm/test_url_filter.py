import re
from statistics import mean

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col

from tests.llm.frames import (
    assert_conflicting_columns_preserved,
    column,
    plan,
    with_conflicting_columns,
)
from touchline.llm import bloom, url_filter
from touchline.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    classify_urls,
    build_thin_content_block_list,
)


def make_pages_df(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")


def entries(spark, *values):
    return spark.createDataFrame([(entry,) for entry in values], "entry string")


def test_bloom_cascade_eliminates_first_filter_false_positives(spark):
    universe = spark.range(200_000).select("id", col("id").cast("string").alias("key"))
    listed_keys = spark.range(0, 300_000, 13).select(
        col("id").cast("string").alias("key")
    )
    cascade = bloom.build_cascade(listed_keys, universe.union(universe))

    def count_misclassified(filters):
        return universe.filter(
            bloom.any_listed(universe, filters, array("key")) != (col("id") % 13 == 0)
        ).count()

    assert (
        len(cascade) >= 3
        and count_misclassified(cascade[:1]) > 0
        and count_misclassified(cascade) == 0
    )
    assert sum(level.words.nbytes for level in cascade) < 2 * listed_keys.count()


@pytest.mark.parametrize("keys_per_cascade", [100, 2])
def test_applies_rules_and_block_list_with_single_or_multiple_cascades(
    spark, monkeypatch, keys_per_cascade
):
    monkeypatch.setattr(url_filter, "MAX_KEYS_PER_CASCADE", keys_per_cascade)
    rules = [
        Rule(ALLOW, "org"),
        Rule(BLOCK, "example.org", "/es/"),
        Rule(ALLOW, "tie.test"),
        Rule(BLOCK, "tie.test"),
    ]
    deep_host = "a." * 50_000 + "bad.test"
    expected = {
        "https://WWW.Example.ORG/es/1?x=/y#z": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/ES/1": ("example.org", "/ES/1", "org/", ALLOW),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "http://bad.example.org/": ("bad.example.org", "/", "org/", ALLOW),
        "http://bad.example.org?/": ("bad.example.org", "", None, BLOCK),
        "http://tie.test/": ("tie.test", "/", "tie.test/", BLOCK),
        "http://me@M.bad.test.:80/a": ("me@m.bad.test.:80", "/a", None, BLOCK),
        "http://notbad.test/?to=http://bad.test/": ("notbad.test", "/", None, ALLOW),
        "http://fine.test/Page#top": ("fine.test", "/Page", None, BLOCK),
        "http://fine.test/page": ("fine.test", "/page", None, ALLOW),
        "x://É.Test/a\nb": ("É.test", "/a\nb", None, ALLOW),
        f"http://{deep_host}/": (deep_host, "/", None, BLOCK),
        **dict.fromkeys(["bad.test/", "", None], ("", "", None, ALLOW)),
    }
    pages = with_conflicting_columns(
        make_pages_df(spark, [*expected, *expected]),
        "host",
        "path",
        "rule",
        "verdict",
        "listed",
    )
    block_list = entries(
        spark, "BAD.test", "bad.test", "bad.example.org", " fine.test/Page", "", None
    )
    result = classify_urls(pages, block_list, rules)
    rows = result.collect()
    assert len(rows) == 2 * len(expected)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected
    assert_conflicting_columns_preserved(rows)
    assert not re.search("Join|Exchange", plan(result))


def test_handles_empty_inputs(spark):
    assert column(
        classify_urls(make_pages_df(spark, ["http://a.test/"]), entries(spark)),
        "verdict",
        "page_id",
    ) == [ALLOW]
    assert (
        classify_urls(make_pages_df(spark, []), entries(spark, "a.test")).collect()
        == []
    )


def test_block_list_includes_thin_content_pages_and_domains(spark):
    content_html = f"<p>{'word ' * 200}</p>"
    script_heavy_html = f"<script>{'x' * 900}</script><p>Hello"
    rows = [
        *[(f"http://fine.test/{n}", content_html) for n in range(12)],
        ("http://fine.test/thin", script_heavy_html),
    ]
    rows += [
        ("http://fine.test", ""),
        (None, None),
        *[("http://Farm.test:80/a", None)] * 3,
    ]
    crawl = with_conflicting_columns(
        spark.createDataFrame(rows, "url string, html string"), "host", "domain", "thin"
    )
    assert {row.entry for row in build_thin_content_block_list(crawl).collect()} == {
        "fine.test/thin",
        "farm.test/a",
        "farm.test",
    }
    assert build_thin_content_block_list(crawl.limit(0)).collect() == []
