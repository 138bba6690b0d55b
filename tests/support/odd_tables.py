"""Synthetic tables that maximize collisions and edge cases. All names, addresses and pages are fictional.

Values are drawn from small pools to produce duplicate names, tied timestamps and requests that target the same rows.
Foreign keys extend slightly past the stored ID range, so some are orphaned and some refer to rows the requests create.
"""

import html
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

INT_MAX = 2**31 - 1
START_TIME = datetime(2024, 12, 28)

TEAM_NAMES = [
    "Alder",
    "alder",
    "Birch & Co",
    "Čedar Town",
    "Dale's End",
    'Elm "B"',
    "Fir, North",
    "Glen ",
    "Θόρης",
]
TEXTS = [
    None,
    "",
    " padded ",
    "two\nlines",
    "cr\r\nlf",
    'a "quote", a comma',
    "back\\slash",
    "#1",
    "😀" * 100,
    "x" * 101,
]
POSITIONS = [
    "Goalkeeper",
    "Defender",
    "Midfielder",
    "Forward",
    "Forward",
    "forward",
    None,
]
EVENT_TYPES = [
    "Goal",
    "Goal",
    "Goal",
    "Assist",
    "Yellow Card",
    "Red Card",
    "goal",
    "Red Card ",
    None,
]
PREDICTION_TYPES = [
    "match_outcome",
    "season_performance",
    "season_winner",
    "top_scorer",
    "top_assists",
    "golden_boot",
    "?",
]
ROUTE_WEIGHTS = {
    **dict.fromkeys(["pick_match", "pick_season"], 14),
    **dict.fromkeys(["register", "update_team", "follow_team", "follow_player"], 8),
    **dict.fromkeys(
        ["update_player", "update_match", "unfollow_team", "unfollow_player"], 5
    ),
    **dict.fromkeys(
        ["create_team", "create_player", "create_match", "check_team", "check_player"],
        4,
    ),
    **dict.fromkeys(["predict_match", "predict_season"], 3),
    **dict.fromkeys(
        ["get_team", "get_player", "get_match", "delete_player", "delete_match"], 1
    ),
    "delete_team": 0.5,
}
SEASONS = 6
TEAMS = len(TEAM_NAMES)
PLAYERS = 24
MATCHES = 160
USERS = 12


def make_external_id(prefix, number):
    return f"{prefix}{number:07x}"


class RandomDataGenerator(random.Random):
    def mostly(self, default, *edge_cases):
        """Return `default` 90% of the time, otherwise one of `edge_cases` (None if none are given)."""
        return self.choice(edge_cases or [None]) if self.random() < 0.1 else default

    def id(self, max_id):
        """Return a random ID that is 1 about a third of the time and occasionally just above `max_id`."""
        return 1 if self.random() < 0.3 else self.randint(1, max_id + 2)

    def day(self):
        return datetime(2024, 3, 10, 2, 30) + timedelta(days=7 * self.randrange(24))

    def season(self, season_id):
        return {
            "season_id": season_id,
            "season_year": ["2023-24", "2024", "2024", "2022-23", "2023-24", "2024-25"][
                season_id - 1
            ],
            "start_date": [date(2023, 8, 1), date(2024, 3, 17), None][season_id % 3],
            "end_date": [date(2024, 12, 1), date(2024, 5, 26), date(2024, 11, 30)][
                season_id % 3
            ],
            "league_id": [1, 1, 1, None, 2, 2][season_id - 1],
            "league_name": self.choice(["First League", "first league", None]),
            "country": self.choice(TEXTS),
            "tier": 1,
            "standings_url": (
                None
                if season_id == 3
                else f"https://stats.test/en/comps/{season_id}/League-Stats"
            ),
        }

    def team(self, team_id):
        member = {
            "full_name": "Sam Coach",
            "dob": None,
            "nationality": None,
            "job_title": "Coach",
        }
        return {
            "team_id": team_id,
            "team_name": TEAM_NAMES[team_id - 1],
            "founded_year": self.mostly(1900),
            "stadium_name": self.choice(TEXTS),
            "city": self.choice(TEXTS),
            "logo_url": None,
            "ext_id": {7: None, 8: make_external_id("a", 3)}.get(
                team_id, make_external_id("a", team_id)
            ),
            "staff": self.choice([None, [], [member, None, member]]),
        }

    def player_values(self):
        return {
            "full_name": self.mostly(
                self.choice(["Jo Penny", "Al Ørn", "Kit Lee"]), "n" * 151, ""
            ),
            "dob": self.mostly(date(2000, 2, 29)),
            "nationality": self.mostly("VEL", None, "v" * 51),
            "player_position": self.choice(POSITIONS),
            "height_cm": self.mostly(180, None, 0, 249, 250),
            "weight_kg": self.mostly(75, None, 199, 200),
            "shirt_number": self.mostly(self.randint(1, 99), None, 0, 100),
        }

    def player(self, player_id):
        return {
            "player_id": player_id,
            **self.player_values(),
            "team_id": self.mostly(self.id(TEAMS)),
            "ext_id": self.mostly(
                make_external_id("b", player_id), None, make_external_id("b", 2)
            ),
            "nicknames": self.choice([None, [], ["Zed", None, "zed", "Zed", "Ägg"]]),
        }

    def figures(self, stat_names):
        stats = {name: self.randint(0, 30) for name in stat_names}
        for name in self.mostly([], [self.choice(stat_names)], stat_names):
            stats[name] = self.choice([None, -1, INT_MAX, INT_MAX])
        return self.mostly(stats, stats, {**stats, "wins": 0, "draws": 0, "losses": -1})

    def table_row(self, row_index):
        stat_names = [
            "points",
            "wins",
            "draws",
            "losses",
            "goals_for",
            "goals_against",
            "goal_diff",
        ]
        season_index, team_index = divmod(row_index, TEAMS + 1)
        ids = {
            "team_season_id": row_index + 1,
            "team_id": team_index + 1,
            "season_id": season_index + 1,
        }
        return {
            **ids,
            **self.figures(stat_names),
            "league_position": self.mostly(self.choice([1, 1, 6, 7, 17, 18])),
        }

    def match_values(self):
        return {
            "match_date": self.day(),
            "home_score": self.mostly(self.randint(0, 3), None, None, -1, INT_MAX),
            "away_score": self.mostly(self.randint(0, 2), None, INT_MAX),
            "venue": self.choice(TEXTS),
            "attendance": self.mostly(900, None, -1),
        }

    def match(self, match_id):
        probabilities = {
            name: self.mostly(Decimal(self.choice(["0.3", "0.4", "1.2"])))
            for name in ("p_home", "p_draw", "p_away")
        }
        forecast = {
            "predicted_at": self.mostly(self.day()),
            "score_home": self.mostly(1),
            "score_away": 1,
            **probabilities,
        }
        return {
            "match_id": match_id,
            "season_id": self.id(SEASONS - 1),
            "home_team_id": self.id(TEAMS - 1),
            "away_team_id": self.id(TEAMS - 1),
            **self.match_values(),
            **self.mostly({}, {"home_score": None, "away_score": None}),
            "home_xg": self.mostly(Decimal("1.25")),
            "away_xg": self.mostly(Decimal("0.40")),
            "referee": None,
            "ext_id": self.mostly(
                make_external_id("c", match_id), None, make_external_id("c", 5)
            ),
            "forecast": self.choice([None, forecast, forecast]),
        }

    def lineup(self, lineup_id):
        return {
            "lineup_id": lineup_id,
            "match_id": self.id(MATCHES),
            "player_id": self.id(PLAYERS),
            "team_id": self.id(TEAMS),
            "is_starter": self.choice([True, False, None]),
            "position_in_match": self.choice(POSITIONS),
            "minutes_played": self.mostly(self.randint(0, 90)),
        }

    def event(self, event_id):
        return {
            "match_id": self.id(MATCHES),
            "event_id": event_id,
            "event_minute": self.mostly(self.choice([12, 45, 90])),
            "event_type": self.choice(EVENT_TYPES),
            "xg": self.choice([None, Decimal("0.125"), Decimal("0.760")]),
            "xa": self.mostly(Decimal("0.050")),
            "player_id": self.mostly(self.id(PLAYERS)),
            "team_id": self.mostly(self.id(TEAMS)),
        }

    def user(self, user_id):
        return {
            "user_id": user_id,
            "username": self.mostly(f"fan{user_id}", f"{user_id}"),
            "email": self.mostly(
                f"fan{user_id}@mail.test", "fan1@mail.test", "a@b@c.test"
            ),
            "full_name": self.choice(TEXTS),
            "is_admin": user_id == 1 or self.choice([True, True, True, False, None]),
            "is_active": user_id == 1
            or self.choice([True, True, True, True, False, None]),
            "profile_picture_url": None,
            "created_at": self.day(),
            "last_login": self.choice([None, self.day()]),
        }

    def follows(self):
        keys = [
            (self.id(USERS), self.id(TEAMS), self.mostly(None, 1)) for _ in range(30)
        ]
        keys += [
            (self.id(USERS), None, self.mostly(self.id(PLAYERS))) for _ in range(30)
        ]
        return [
            {
                "user_id": user,
                "team_id": team,
                "player_id": player,
                "followed_at": self.choice([None, self.day()]),
            }
            for user, team, player in dict.fromkeys(keys)
        ]

    def prediction(self, prediction_id):
        near_start_time = START_TIME + timedelta(hours=self.randint(-30, 30))
        return {
            "prediction_id": prediction_id,
            "user_id": self.mostly(self.id(USERS - 4), USERS + 1),
            "season_id": self.id(SEASONS),
            "prediction_type": self.choice(PREDICTION_TYPES),
            "predicted_team_id": self.mostly(self.id(TEAMS)),
            "predicted_player_id": self.mostly(self.id(PLAYERS)),
            "predicted_value": self.mostly(7),
            "created_at": self.mostly(self.day(), None, near_start_time),
            "is_correct": self.choice([True, False, None, None]),
            "points_earned": self.mostly(self.randint(0, 1), None, None, INT_MAX),
        }

    def payload(self):
        return {
            "username": self.mostly(f"fan{self.randint(8, 40)}", None, "ab", "Fan1"),
            "email": self.mostly(
                f"fan{self.randint(8, 40)}@mail.test",
                None,
                "a@b",
                "a@b.c\n",
                "e" * 95 + "@m.test",
            ),
            "password_length": self.mostly(6, None, 5),
            "team_name": self.mostly(
                self.choice([*TEAM_NAMES, *"PQRSTUVW", ""]), None, "t" * 101
            ),
            "founded_year": self.mostly(self.randint(1870, 1990)),
            "stadium_name": self.choice(TEXTS),
            "city": self.mostly("Town"),
            "logo_url": self.mostly("l" * 255, None, "l" * 256),
            **self.player_values(),
            **self.match_values(),
            **self.mostly({}, {"full_name": None}, {"match_date": None}),
            "home_xg": self.mostly(
                self.choice([1.005, 2.675]),
                None,
                99.994,
                99.995,
                float("nan"),
                float("-inf"),
            ),
            "away_xg": self.mostly(-0.125),
        }

    def request(self, request_id):
        def make_team_stats():
            xg = self.mostly(1.5, None, float("nan"), float("inf"))
            return self.choice(
                [
                    {
                        **self.figures(
                            ["points", "wins", "draws", "losses", "gf", "ga", "gd"]
                        ),
                        "xg": xg,
                    }
                ]
                * 30
                + [None]
            )

        payload = self.payload()
        sent_fields = [
            field
            for field in [*payload, "team_id", None]
            if self.random() < (0.7 if field == "team_name" else 0.3)
        ]
        return {
            "request_id": request_id,
            "received_at": START_TIME
            + timedelta(
                hours=3 * self.randrange(56), microseconds=self.choice([0, 0, 1, -1])
            ),
            "route": self.choices(list(ROUTE_WEIGHTS), list(ROUTE_WEIGHTS.values()))[0],
            "user_id": self.mostly(self.id(USERS), None, USERS + 3),
            "team_id": self.mostly(self.id(TEAMS), None, TEAMS + 3),
            "away_team_id": self.mostly(self.id(TEAMS - 2)),
            "player_id": self.mostly(self.id(PLAYERS)),
            "match_id": self.mostly(self.id(MATCHES), None, MATCHES + 1),
            "season_id": self.mostly(self.id(SEASONS - 1)),
            "predicted_outcome": self.mostly(self.choice("HDA"), None, "h"),
            "predicted_points": self.mostly(self.randint(0, 30)),
            "predicted_position": self.mostly(self.randint(1, 18)),
            "team_stats": make_team_stats(),
            "away_stats": make_team_stats(),
            "payload": payload if request_id % 40 else None,
            "sent_fields": self.mostly(sent_fields),
        }

    def link(self, section, ext_id, text):
        return self.mostly(
            f'<a href="/en/{section}/{ext_id}/x">{text}</a>',
            text,
            f'<a href="/en/{section}/">{text}</a>',
        )

    def team_link(self, team_id=None):
        team_id = team_id or self.randint(1, TEAMS + 2)
        name = self.mostly(
            [*TEAM_NAMES, "Holly", "Ivy"][team_id - 1], "Holly", "ALDER", ""
        )
        return "<img src=x>&nbsp;" + self.link(
            "squads", make_external_id("a", team_id), html.escape(name)
        )

    def player_link(self):
        return self.link(
            "players",
            make_external_id("b", self.randint(1, PLAYERS + 4)),
            self.choice(["Jo Penny", "Al Ørn"]),
        )

    def table(self, table_id, header, body):
        def render_row(cells):
            return "<tr>" + "".join(f"<td>{cell}</td>" for cell in cells) + "</tr>\n"

        body_html = "".join(
            render_row(self.mostly(cells, header, [""], cells[:3], [*cells, "extra"]))
            for cells in body
        )
        header_html = self.mostly(
            f"<thead>{render_row(['', 'Overall'])}{render_row(header)}</thead>", ""
        )
        return f'<table class="grid" id="{table_id}">{header_html}<tbody>{body_html}</tbody></table>'

    def standings_html(self):
        header = [
            self.choice(["Rk", "Pos"]),
            self.mostly("Squad", "Team"),
            "W",
            "D",
            "L",
            "GF",
            "GA",
            "GD",
            "Pts",
        ]
        body = [
            [
                self.mostly(team, "", "3="),
                self.team_link(team),
                3,
                "",
                1,
                9,
                8,
                "+1",
                self.mostly(team, "9*", "1" * 10),
            ]
            for team in self.sample(range(1, TEAMS + 3), 9)
        ]
        return self.table("key", ["Sign"], [["*"]]) + self.table(
            self.choice(["All_Standings", "results"]), header, body
        )

    def squad_html(self):
        value_pools = [
            ["7", "8.0", "tbc", ""],
            ["vel VEL", "ha HAL", "VEL", "Ørland"],
            ["GK", "fw,MF", "X", ""],
            ["23-145", "1000", "?"],
        ]
        body = [[self.player_link(), *map(self.choice, value_pools)] for _ in range(8)]
        return self.table(
            "stats_standard_9",
            ["Player", self.choice(["#", "Num", "Kit"]), "Nation", "Pos", "Age"],
            body,
        )

    def fixtures_html(self):
        def make_fixture_row():
            match_date = self.mostly(
                str(self.day().date()), "2024-02-30", "2024-3-1", ""
            )
            score = self.mostly(
                self.choice(["2–1", "0-0", " 1 &ndash; 3\n"]),
                "",
                "Off",
                "1–1 (4–3)",
                "(4) 1–1 (3)",
            )
            xg = [
                self.mostly("1.255", "", "?", "99.99", "99.994", "-1.0")
                for _ in range(2)
            ]
            report_link = self.link(
                "matches",
                make_external_id("c", self.mostly(self.randint(1, 30), 999)),
                "Match <b>report</b>",
            )
            return [
                match_date,
                self.team_link(self.id(4)),
                xg[0],
                score,
                xg[1],
                self.team_link(),
                self.mostly("Park", ""),
                report_link,
            ]

        header = ["Date", "Home", "xG", "Score", "xG", "Away", "Venue", ""]
        return self.table(
            self.choice(["sched_1", "games"]),
            header,
            [make_fixture_row() for _ in range(14)],
        )

    def match_html(self):
        def render_goal_note():
            minutes = self.choice(
                [
                    "12'",
                    "45&prime; (pen)",
                    "90+2'",
                    "12', 30'",
                    "5′, Al Ørn 90&#39;",
                    "(Own Goal)",
                ]
            )
            return self.choice(
                [
                    "<div><small>{0} {1}</small></div>",
                    "<p>{0}<br><small>Al {1}</small></p>",
                ]
            ).format(self.player_link(), minutes)

        def render_lineup():
            heading = html.escape(" v ".join(self.sample(TEAM_NAMES, 4)).upper())
            player_rows = "".join(
                f"<tr><td>{self.player_link()}</td></tr>"
                for _ in range(self.choice([4, 5, 14]))
            )
            return f"<section><h2>{heading}</h2> <table><tbody>{player_rows}</tbody></table></section>"

        goal_notes = "".join(render_goal_note() for _ in range(8))
        decoy = f'<div class="scorebox_meta">{render_goal_note()}</div>'
        return f'{decoy}<div class="wide scorebox"><div>{goal_notes}</div></div>{render_lineup()}{render_lineup()}{render_lineup()}{render_goal_note()}'

    def page(self, page_id):
        kind = self.choice(
            ["standings", "fixtures", "squad", "squad", "match", "match"]
        )
        season_id = self.id(SEASONS - 1)
        path = {
            "standings": f"comps/{season_id}/League-Stats",
            "fixtures": f"comps/{season_id}/schedule/League-Scores-and-Fixtures",
            "squad": f"squads/{self.mostly(make_external_id('a', self.id(TEAMS)), 'none')}/{season_id}",
            "match": f"matches/{self.mostly(make_external_id('c', self.randint(1, 30)), 'none')}/{self.choice('xy')}",
        }[kind]
        hidden_markup = f"<!-- {self.squad_html()} --><script>var row = '{self.player_link()}';</script>"
        markup = f"<html><body>{hidden_markup}{getattr(self, f'{kind}_html')()}</body></html>"
        return {
            "page_id": page_id,
            "url": f"https://stats.test/en/{path}",
            "page_kind": kind,
            "season_id": self.mostly(season_id),
            "fetched_at": START_TIME + timedelta(days=self.randrange(6)),
            "http_status": self.mostly(200, None, 503),
            "html": self.mostly(
                markup, None, "<p>Please wait</p>", markup.replace('"', "'")
            ),
        }


def generate_edge_case_tables(seed):
    generator = RandomDataGenerator(seed)

    def generate_rows(row_factory, count):
        return [row_factory(row_id) for row_id in range(1, count + 1)]

    requests = generate_rows(generator.request, 1500)
    tables = {
        "seasons": generate_rows(generator.season, SEASONS),
        "teams": generate_rows(generator.team, TEAMS),
        "players": generate_rows(generator.player, PLAYERS),
        "team_seasons": [
            generator.table_row(i)
            for i in range((SEASONS + 1) * (TEAMS + 1))
            if i % 7 != 6
        ],
        "league_matches": generate_rows(generator.match, MATCHES),
        "match_lineups": generate_rows(generator.lineup, 200),
        "match_events": generate_rows(generator.event, 400),
        "app_users": generate_rows(generator.user, USERS),
        "user_follows": generator.follows(),
        "user_predictions": generate_rows(generator.prediction, 250),
        "api_requests": requests + generator.sample(requests, 100),
        "site_pages": generate_rows(generator.page, 110),
    }
    for records in tables.values():
        generator.shuffle(records)
    return tables
