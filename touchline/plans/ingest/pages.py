"""Select the latest fetch of each page, extract page links, and identify missing pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    posexplode,
    stack,
    struct,
    transform,
    when,
    zeroifnull,
)

from touchline.functions import markup, site
from touchline.functions.entities import decode_entities
from touchline.operators.ordering import top_n_per_group
from touchline.sources.warehouse import Warehouse

STANDINGS = "standings"
SQUAD = "squad"
FIXTURES = "fixtures"
MATCH = "match"

PAGE_COLUMNS = ("page_id", "url", "page_kind", "season_id", "fetched_at")
FETCH_ORDER = ("fetched_at", "page_id")

SCOREBOX_PATTERN = markup.start_tag_pattern(
    "div", "class", r"(?<![\w-])scorebox(?![\w-])"
)


def was_fetched() -> Column:
    """Return whether a fetch attempt succeeded (HTTP 200 with non-null HTML)."""
    return (col("http_status") == 200) & col("html").isNotNull()


def get_latest_fetches(rows: DataFrame, key: str) -> DataFrame:
    """Return the latest row for each `key`, ordered by `FETCH_ORDER`."""
    return top_n_per_group(
        rows, [key], [desc(column) for column in FETCH_ORDER], 1, "_age"
    ).drop("_age")


def get_current_pages(
    site_pages: DataFrame, kinds: Sequence[str] | None = None
) -> DataFrame:
    """Return each URL's latest successful fetch, optionally filtered to `kinds`, with comments and scripts stripped."""
    kind_filter = col("page_kind").isin(*kinds) if kinds else lit(True)
    # Deduplicate across all page kinds, but null out the HTML of other kinds to keep it out of the shuffle.
    fetched = site_pages.filter(was_fetched()).select(
        *PAGE_COLUMNS, when(kind_filter, col("html")).alias("html")
    )
    latest_pages = get_latest_fetches(fetched, "url").filter(kind_filter)
    parallelism = site_pages.sparkSession.sparkContext.defaultParallelism
    if len(site_pages.inputFiles()) < parallelism:
        # HTML compresses so well that Spark would otherwise parse a small set of files in only one or two tasks.
        latest_pages = latest_pages.repartition(parallelism, "page_id")
    return latest_pages.withColumn("html", markup.visible(col("html")))


def extract_links(pages: DataFrame) -> DataFrame:
    """Extract squad, player and match report links, numbered from 1 within each page."""

    def parse_anchor(anchor: Column) -> Column:
        href = decode_entities(markup.first_href(anchor))
        return struct(href.alias("href"), markup.text(anchor).alias("text"))

    anchors = transform(markup.flat_elements(col("html"), "a"), parse_anchor)
    entity_links = F.filter(
        anchors, lambda anchor: site.classify_link(anchor.href, anchor.text).isNotNull()
    )
    href = col("link.href")
    text = col("link.text")
    return pages.select(
        "page_id", "page_kind", "url", posexplode(entity_links).alias("place", "link")
    ).select(
        "page_id",
        "page_kind",
        (col("place") + 1).alias("link_no"),
        site.classify_link(href, text).alias("link_kind"),
        text.alias("link_text"),
        site.absolute_url(href, col("url")).alias("link_url"),
        site.external_id(href).alias("ext_id"),
    )


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team, player and match report links of all current pages, with absolute URL and external ID."""
    return extract_links(
        get_current_pages(Warehouse(spark, data_dir)["site_pages"])
    ).drop("page_kind")


def missing_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the list of pages required by the configured seasons that have not been fetched successfully.

    A season requires its standings and fixtures pages, plus the squad and match pages they respectively link to.
    A URL must be refetched if its current page has neither a table nor a score box (e.g. an interstitial page).
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    site_pages = warehouse["site_pages"]
    seed_url = col("standings_url")
    seed_pages = (
        warehouse["seasons"]
        .filter(seed_url.isNotNull())
        .select(
            stack(
                lit(2),
                seed_url,
                lit(STANDINGS),
                site.fixtures_url(seed_url),
                lit(FIXTURES),
            )
        )
        .toDF("url", "page_kind")
    )
    expected_link_kind = when(col("page_kind") == STANDINGS, SQUAD).otherwise(MATCH)
    linked_pages = (
        extract_links(get_current_pages(site_pages, [STANDINGS, FIXTURES]))
        .filter((col("link_kind") == expected_link_kind) & col("ext_id").isNotNull())
        .select(col("link_url").alias("url"), col("link_kind").alias("page_kind"))
    )
    has_data = markup.visible(col("html")).rlike(
        rf"<(?i:table)[\s/>]|{SCOREBOX_PATTERN}"
    )
    successful_fetch = when(
        was_fetched(), struct(*FETCH_ORDER, has_data.alias("has_data"))
    )
    attempts = (
        site_pages.select(
            "url", *FETCH_ORDER, "http_status", successful_fetch.alias("page")
        )
        .groupBy("url")
        .agg(
            count("*").alias("n_attempts"),
            F.max("page").has_data.alias("fetched"),
            F.max(struct(*FETCH_ORDER, "http_status")).alias("last"),
        )
    )
    missing = (
        seed_pages.unionByName(linked_pages)
        .distinct()
        .join(attempts, "url", "left")
        .filter(~col("fetched").eqNullSafe(True))
        .select(
            "url",
            "page_kind",
            zeroifnull("n_attempts").alias("n_attempts"),
            col("last.http_status").alias("last_status"),
            col("last.fetched_at").alias("last_attempt_at"),
        )
    )
    warehouse.commit(replace={"missing_pages": missing})
    return warehouse["missing_pages"]
