"""Tests for column expressions against hand-calculated values. All names and markup are synthetic."""

from datetime import date
from decimal import Decimal
from html import unescape
from html.entities import html5

import pytest
from pyspark.sql.functions import array, col, lit, transform

from tests.support.tables import rows
from touchline.functions import features, football, markup, site
from touchline.functions.entities import decode_entities
from touchline.functions.time import moment


@pytest.fixture
def check(spark):
    def assert_cases(function, cases, input_types="string"):
        """Check `function` against `cases`, which maps an argument or tuple of arguments to the expected value."""
        input_rows = [case if isinstance(case, tuple) else (case,) for case in cases]
        schema = ", ".join(
            f"c{index} {data_type}"
            for index, data_type in enumerate(input_types.split())
        )
        df = spark.createDataFrame(input_rows, schema)
        results = rows(df.select(function(*map(col, df.columns)).alias("result")))
        assert dict(zip(cases, (row["result"] for row in results))) == cases

    return assert_cases


SITE_CASES = {
    site.external_id: {
        "/en/x/0a1b2c3d/N": "0a1b2c3d",
        "/0A1B2C3D/": None,
        "/0a1b2c3d4/": None,
        "/0a1b2c3d": None,
        None: None,
    },
    site.fallback_team_id: {"Élan Town FC": "team_élan_town_fc"},
    site.position_name: {
        "GK": "Goalkeeper",
        "df,MF": "Defender",
        "FW,MF": "Forward",
        "F": "Midfielder",
        None: "Midfielder",
    },
    site.nationality_code: {
        "eng ENG": "ENG",
        "fr FRA": None,
        "Wales": "WAL",
        "ENG": "ENG",
        None: None,
    },
    site.whole_number: {
        "+7": 7,
        "-3": -3,
        "9*": None,
        "1.0": None,
        "1234567890": None,
        "٣": None,
    },
    site.truncated_number: {"8.9": 8, "007": 7, "-1": None, "tbc": None},
    site.calendar_date: {
        "2024-02-29": date(2024, 2, 29),
        "2023-02-29": None,
        "2024-2-9": None,
        "2024": None,
    },
    site.expected_goals: {
        "1.255": Decimal("1.26"),
        "99.99": Decimal("99.99"),
        "99.991": None,
        "-1": None,
        "1e1": None,
    },
    site.score_halves: {
        "2–1": ["2", "1"],
        "2-1": ["2", "1"],
        "-1–2": ["-1", "2"],
        "1–1 (4–3)": None,
        "Off": None,
    },
    site.goal_minutes: {
        "Al 12'": [12],
        "Al 45+2'": [],
        "Al 12', 30'": [12],
        "Al 5′, Bo 90' Cy 7'": [5, 90, 7],
        "12'": [],
    },
    site.first_minute: {"Al 45+2'": 45, "Al 1234567890' 3": None, "Al": None},
    site.goal_kind: {
        "Al (Own Goal, pen)": "Own Goal",
        "Jo Penny 3'": "Penalty Goal",
        "Al": "Goal",
        None: "Goal",
    },
    markup.text: {
        " <b>A</b>&nbsp;\n B ": "A B",
        "<a title='1 > 0'>x</a> < y": "x < y",
        "&amp;lt; &lt;b&gt; &apos;&#39;&#x2032;&eacute;": "&lt; <b> ''′é",
        "<td> </td>": None,
    },
    markup.visible: {"a<!-- <script> -->b<SCRIPT x><!-- </script >c<!-- open": "abc"},
    markup.first_href: {
        """<abbr href="no"><a name=top><A data-href="no" title="a href='no'" HREF = 'it"s'>""": 'it"s',
        "<a href=/bare class=x>": "/bare",
        "<a>": None,
    },
}


@pytest.mark.parametrize("function", SITE_CASES, ids=lambda function: function.__name__)
def test_text_functions(check, function):
    check(function, SITE_CASES[function])


def test_birth_date_is_derived_from_age_at_fetch_time(check):
    cases = {
        "23-145": date(2001, 1, 1),
        "23.9": date(2001, 1, 1),
        "1000": None,
        "-5": None,
        "unknown": None,
    }
    check(
        lambda age: site.birth_date_from_age(age, moment("2024-12-31 23:59:59")), cases
    )


def test_builds_absolute_and_fixtures_urls(check):
    page_url = "https://stats.test:81/en/League-Stats"
    check(
        site.absolute_url,
        {
            ("/a", page_url): "https://stats.test:81/a",
            ("http://x/a", page_url): "http://x/a",
        },
        "string string",
    )
    check(
        site.fixtures_url,
        {page_url: "https://stats.test:81/en/schedule/League-Scores-and-Fixtures"},
    )


def test_named_and_numeric_entities_decode_like_html_unescape(check):
    named = " ".join(f"&{name}" for name in html5)
    numeric = "&#65 &#x1F600; &#150; &#0; &#xD800; &#x110000; &#99999999999; &#000000000066; &#xFFFFFFFFF; &; &#; & x"
    check(
        decode_entities,
        {
            named: unescape(named),
            numeric: unescape(numeric),
            "?a&copy=1&no;": "?a&copy=1&no;",
        },
    )


def test_extracts_deeply_nested_elements(check):
    nested_html = "<div>" * 5000 + "x" + "</div>" * 5000
    cases = {
        f"<div id=a>{nested_html}y</div><div>z</div>": "xy",
        "<DIV>never closed": "never closed",
        "</div>none": None,
    }
    check(lambda html: markup.text(markup.first_element(html, "div")), cases)
    cases = {
        f"</div>{nested_html}y<div>z<div>never closed": ["x", "znever closed"],
        "none": [],
    }
    check(
        lambda html: transform(markup.outermost_elements(html, "div"), markup.text),
        cases,
    )


def test_parent_lookup_handles_siblings_void_elements_and_omitted_end_tags(check):
    cases = {
        "<p>a<b>b</b><br><x/><y z='1'/><i>c</i>d</p><p>e<u><i>f</i></u></p>": [
            "abcd",
            "f",
        ],
        "a<i>b</i>": ["ab"],
        "<div>a<ul><li>b<li>c</ul><select><option>d<option>e</select><i>f</i></div>g": [
            "abcdef"
        ],
        "<ul><li>a<li>b<ol><li>c</li></ol><i>d</i><p>e<li>f</ul><dl><dt>g<dd><i>h</i></dl>": [
            "bcde",
            "h",
        ],
        "<div><p>a<i>b</i><p>c<hr><i>d</i></div>e<table><tr><td>f<td>g<i>h</i><tr><td>j</table>": [
            "ab",
            "abcd",
            "gh",
        ],
    }
    check(
        lambda html: markup.elements_with_parents(
            html, "i", markup.text, markup.text
        ).parent,
        cases,
    )


def test_cell_parsing_handles_omitted_end_tags_and_nested_tables(check):
    nested_table = "<table><tr><td>b<td><table><tr><td>c</table><td>d</table>"
    cases = {
        f"<table><tr><th>a<td>{nested_table}</td><td></td></table>": ["a", "bcd", None]
    }
    check(
        lambda table: transform(
            markup.flat_elements(markup.flatten_nested_tables(table), "t[hd]"),
            markup.text,
        ),
        cases,
    )


def test_long_text_is_not_truncated(check):
    check(
        lambda note: site.goal_minutes(markup.text(note)),
        {"<b>la</b> " * 100_000 + ", Al 9'": [9]},
    )


def test_outcome_ties_favour_home_then_away(spark):
    probabilities = [(0.4, 0.4, 0.2), (0.4, 0.2, 0.4), (0.2, 0.4, 0.4), (0.3, 0.4, 0.3)]
    df = spark.createDataFrame(probabilities, list(football.PROBABILITIES))
    assert [row[0] for row in df.select(football.most_likely_outcome()).collect()] == [
        "H",
        "H",
        "A",
        "D",
    ]


def test_mismatch_override_requires_points_gap_above_ten(spark):
    points = [(20, 10), (21, 10), (-(2**31), 2**31 - 1)]
    df = spark.createDataFrame(points, "home int, away int").withColumns(
        dict.fromkeys(football.PROBABILITIES, lit(0.3))
    )
    result_df = df.withColumns(
        football.mismatch_override(col("home"), col("away"))
    ).drop("home", "away")
    assert list(map(tuple, result_df.collect())) == [
        (0.3, 0.3, 0.3, False),
        (0.85, 0.1, 0.05, True),
        (0.05, 0.1, 0.85, True),
    ]


def test_season_pick_tolerance_boundaries(check):
    cases = {
        (42, 3, 40.0, 4.0): True,
        (43, 3, 40.0, 4.0): False,
        (40, 3, 40.0, 4.01): False,
        (0, 4, 0.0, 4.0): False,
    }
    check(football.season_pick_is_close, cases, "int int double double")


def test_accuracy_rounds_half_up(check):
    check(
        football.accuracy_percentage,
        {(1, 32): 3.13, (2, 3): 66.67, (23, 160): 14.38, (0, 0): 0.0},
        "bigint bigint",
    )


def test_missing_xg_zeroes_one_side_in_training_and_both_in_serving(check):
    training_cases = {(1.5, None): [1.5, 1.5, 0.0], (1.5, 0.5): [1.0, 1.5, 0.5]}
    serving_cases = {
        (1.5, None): [0.0] * 3,
        (1.5, float("inf")): [0.0] * 3,
        (1.5, 0.5): [1.0, 1.5, 0.5],
    }
    check(
        lambda *xg: array(*features.training_xg_features(*xg)),
        training_cases,
        "double double",
    )
    check(
        lambda *xg: array(*features.serving_xg_features(*xg)),
        serving_cases,
        "double double",
    )
