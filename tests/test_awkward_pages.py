"""Tests for valid HTML pages that are deeply nested, long or omit end tags. All names and markup are synthetic."""

import time
from datetime import datetime

from tests.support.tables import rows, write_tables
from touchline.plans.ingest.pages import missing_pages, page_links
from touchline.plans.ingest.table_pages import page_table_cells


def page(page_id, kind, html, url=None, status=200):
    url = url or f"https://stats.test/en/matches/{page_id:08x}/x"
    fetch_metadata = {
        "page_id": page_id,
        "fetched_at": datetime(2025, 1, page_id),
        "http_status": status,
    }
    return {**fetch_metadata, "url": url, "page_kind": kind, "html": html}


def player_link(player_id):
    return f'<a href="/en/players/{player_id:08x}/x">Al</a>'


def match_html(n_notes=1, table_prefix=""):
    def render_lineup(team_name, first_id):
        player_rows = "".join(
            f"<tr><td>{player_link(player_id)}"
            for player_id in range(first_id, first_id + 11)
        )
        return f"<div><h2>{team_name}</h2>{table_prefix}<table><tbody>{player_rows}</table></div>"

    goal_notes = "".join(f"<small>Al {minute}'</small>" for minute in range(n_notes))
    return f'<div class="scorebox">{player_link(1)}{goal_notes}</div>{render_lineup("Reds", 1)}{render_lineup("Blues", 12)}'


def write_match_pages(data_dir, html_pages):
    match_ids = range(1, len(html_pages) + 1)
    team_ids = {"home_team_id": 1, "away_team_id": 2}
    tables = {
        "teams": [
            {"team_id": 1, "team_name": "Reds"},
            {"team_id": 2, "team_name": "Blues"},
        ],
        "players": [
            {"player_id": n, "ext_id": f"{n:08x}", "team_id": 1 + (n > 11)}
            for n in range(1, 23)
        ],
        "league_matches": [
            {"match_id": n, "ext_id": f"{n:08x}", **team_ids} for n in match_ids
        ],
        "site_pages": [
            page(match_id, "match", html)
            for match_id, html in zip(match_ids, html_pages)
        ],
    }
    return write_tables(data_dir, tables)


def test_decodes_html_entities_in_cells_and_links_despite_invalid_entities(
    spark, tmp_path
):
    encoded = "Modri&cacute; &amp; Kova&ccaron;i&#263; &#x110000; &nosuch;"
    link = (
        f'<a href="/en/squads/0a1b2c3d/Modri&cacute;?a=1&amp;b=2&copy=3">{encoded}</a>'
    )
    html = f"<table id=standings><thead><tr><th>Squad<tbody><tr><td>{link}</table>"
    data_dir = write_tables(tmp_path, {"site_pages": [page(1, "standings", html)]})
    decoded = "Modrić & Kovačić \N{REPLACEMENT CHARACTER} &nosuch;"
    assert [cell["cell_text"] for cell in rows(page_table_cells(spark, data_dir))] == [
        decoded
    ]
    assert page_links(spark, data_dir).select("link_text", "link_url").collect() == [
        (decoded, "https://stats.test/en/squads/0a1b2c3d/Modrić?a=1&b=2&copy=3")
    ]


def test_interstitial_page_is_reported_as_missing(spark, tmp_path):
    table = "<TABLE></TABLE>"
    interstitial = (
        "<p>Wait</p><!-- <table> --><script>'<table>'</script><div class=scorebox-not>"
    )
    fetches = [
        ("a", table, 200),
        ("a", interstitial, 200),
        ("b", table, 200),
        ("b", None, 503),
        ("c", table, 404),
    ]
    fetches += [("d", interstitial, 200), ("d", '<div class="wide scorebox">', 200)]
    tables = {
        "seasons": [
            {"season_id": n, "standings_url": url}
            for n, url in enumerate([*"abcde", None])
        ],
        "site_pages": [
            page(n, "standings", html, url, status)
            for n, (url, html, status) in enumerate(fetches, 1)
        ],
    }
    missing_df = (
        missing_pages(spark, write_tables(tmp_path, tables))
        .filter("page_kind = 'standings'")
        .drop("page_kind")
    )
    assert sorted(tuple(row.values()) for row in rows(missing_df)) == [
        ("a", 2, 200, datetime(2025, 1, 2)),
        ("c", 1, 404, datetime(2025, 1, 5)),
        ("e", 0, None, None),
    ]
