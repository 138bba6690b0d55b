"""Reference implementation of the site's request handling, run sequentially against in-memory tables."""

import math
import re
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

DAY = timedelta(hours=24)
TABLE_BY_ENTITY = {
    "team": "teams",
    "player": "players",
    "match": "league_matches",
    "user": "app_users",
    "season": "seasons",
}
FIELDS = {
    "team": ["team_name", "founded_year", "stadium_name", "city", "logo_url"],
    "player": [
        "full_name",
        "dob",
        "nationality",
        "player_position",
        "height_cm",
        "weight_kg",
        "shirt_number",
        "team_id",
    ],
    "match": [
        "match_date",
        "venue",
        "home_score",
        "away_score",
        "home_xg",
        "away_xg",
        "attendance",
    ],
}
REQUIRED_FIELDS = {
    "team_name",
    "full_name",
    "match_date",
    "season_id",
    "home_team_id",
    "away_team_id",
}
MAX_LENGTHS = {
    "team_name": 100,
    "stadium_name": 100,
    "city": 100,
    "venue": 100,
    "logo_url": 255,
    "full_name": 150,
    "nationality": 50,
}
ALLOWED_VALUES = {
    "player_position": ["Goalkeeper", "Defender", "Midfielder", "Forward"],
    "height_cm": range(1, 250),
    "weight_kg": range(1, 200),
    "shirt_number": range(1, 100),
    **dict.fromkeys(["home_score", "away_score", "attendance"], range(2**31)),
}


def _is_valid(field, value):
    if value is None:
        return field not in REQUIRED_FIELDS
    if field in MAX_LENGTHS:
        return len(value) <= MAX_LENGTHS[field]
    if field.endswith("_xg"):
        return math.isfinite(value) and abs(value) <= Decimal("99.99")
    return field not in ALLOWED_VALUES or value in ALLOWED_VALUES[field]


def _get_sent_values(request, fields):
    payload = {**(request["payload"] or {}), "team_id": request["team_id"]}
    values = {field: payload.get(field) for field in fields}
    for field, value in values.items():
        if isinstance(value, float) and math.isfinite(value):
            values[field] = Decimal(repr(value)).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
    return values


class Application:
    def __init__(self, tables, reserved_ids=()):
        self.reserved_ids = reserved_ids
        self.tables = {
            name: [dict(row) for row in rows] for name, rows in tables.items()
        }
        self.last_pick = {}
        for row in sorted(
            (row for row in tables["user_predictions"] if row["created_at"]),
            key=lambda row: row["created_at"],
        ):
            self.last_pick[row["user_id"], row["prediction_type"]] = row["created_at"]

    def serve(self, *route_prefixes):
        """Deduplicate matching requests, process them in arrival order and return their statuses by request ID."""
        requests = {
            row["request_id"]: row
            for row in self.tables["api_requests"]
            if row["route"].startswith(route_prefixes)
        }
        statuses = {}
        for request in sorted(
            requests.values(), key=lambda row: (row["received_at"], row["request_id"])
        ):
            action, _, entity = request["route"].partition("_")
            user = self.find("user", request["user_id"]) or {}
            if action in ("create", "update", "delete") and not (
                user.get("is_admin") and user.get("is_active")
            ):
                status = "forbidden"
            elif action != "register" and not user.get("is_active"):
                status = "no_user"
            else:
                status = getattr(self, action)(request, entity)
            statuses[request["request_id"]] = status
        return statuses

    def find(self, entity, key):
        return next(
            (
                row
                for row in self.tables[TABLE_BY_ENTITY[entity]]
                if row[f"{entity}_id"] == key and "gone" not in row
            ),
            None,
        )

    def rows(self, table):
        return [row for row in self.tables[table] if "gone" not in row]

    def insert(self, request, table, id_column, values):
        existing_ids = {row[id_column] for row in self.tables[table]}
        reserved_by_request = {
            row["request_id"]: row[id_column]
            for row in self.reserved_ids
            if row.get(id_column) is not None
        }
        new_id = reserved_by_request.get(request["request_id"])
        if new_id is None or new_id in existing_ids:
            new_id = max([*existing_ids, *reserved_by_request.values()], default=0) + 1
        self.tables[table].append({id_column: new_id, **values})
        return "created"

    def register(self, request, _):
        payload = _get_sent_values(
            request, ["username", "email", "full_name", "password_length"]
        )
        username, email, full_name, password_length = payload.values()
        is_valid_email = (
            email and len(email) <= 100 and re.fullmatch(r"[^@]+@[^@]+\.[^@]+", email)
        )
        if not (
            3 <= len(username or "") <= 50
            and is_valid_email
            and (password_length or 0) >= 6
            and len(full_name or "") <= 150
        ):
            return "invalid"
        values = {"username": username, "email": email}
        for field, value in values.items():
            if any(user[field] == value for user in self.tables["app_users"]):
                return f"{field}_taken"
        account = {
            "full_name": full_name,
            "is_admin": False,
            "is_active": True,
            "created_at": request["received_at"],
        }
        return self.insert(request, "app_users", "user_id", {**values, **account})

    def refusal(self, values, row):
        if not all(_is_valid(field, value) for field, value in values.items()):
            return "invalid"
        if row is None:
            return "unknown_target"
        for entity in ("team", "season"):
            foreign_keys = [
                key
                for field, key in values.items()
                if field.endswith(f"{entity}_id") and key is not None
            ]
            if not all(self.find(entity, key) for key in foreign_keys):
                return f"unknown_{entity}"
        if any(
            team is not row and team["team_name"] == values.get("team_name")
            for team in self.rows("teams")
        ):
            return "name_taken"
        return None

    def create(self, request, entity):
        values = _get_sent_values(request, FIELDS[entity])
        if entity == "match":
            values.update(
                season_id=request["season_id"],
                home_team_id=request["team_id"],
                away_team_id=request["away_team_id"],
            )
        return self.refusal(values, {}) or self.insert(
            request, TABLE_BY_ENTITY[entity], f"{entity}_id", values
        )

    def update(self, request, entity):
        values = _get_sent_values(
            request,
            [
                field
                for field in FIELDS[entity]
                if field in (request["sent_fields"] or [])
            ],
        )
        row = self.find(entity, request[f"{entity}_id"])
        return self.refusal(values, row) or row.update(values) or "applied"

    def delete(self, request, entity):
        row = self.find(entity, request[f"{entity}_id"])
        if row is None:
            return "unknown_target"
        self.remove(entity, row)
        return "applied"

    def remove(self, entity, target):
        target["gone"] = True
        set_null_tables = {
            "team": ["players", "user_predictions"],
            "player": ["match_events", "user_predictions"],
            "match": [],
        }
        for table in self.tables.keys() - {
            "api_requests",
            "site_pages",
            "reserved_ids",
        }:
            for row in self.rows(table):
                for column in [
                    name
                    for name in row
                    if name.endswith(f"{entity}_id")
                    and row[name] == target[f"{entity}_id"]
                ]:
                    if table in set_null_tables[entity]:
                        row[column] = None
                    elif table == "league_matches":
                        self.remove("match", row)
                    else:
                        row["gone"] = True

    def follows(self, request, entity):
        follow_key = (request["user_id"], request[f"{entity}_id"])
        matching_rows = [
            row
            for row in self.rows("user_follows")
            if (row["user_id"], row.get(f"{entity}_id")) == follow_key
        ]
        return matching_rows if follow_key[1] is not None else []

    def follow(self, request, entity):
        id_column = f"{entity}_id"
        if not self.find(entity, request[id_column]):
            return "unknown_target"
        if self.follows(request, entity):
            return "already_following"
        self.tables["user_follows"].append(
            {
                "user_id": request["user_id"],
                id_column: request[id_column],
                "followed_at": request["received_at"],
            }
        )
        return "applied"

    def unfollow(self, request, entity):
        matching_rows = self.follows(request, entity)
        for row in matching_rows:
            row[f"{entity}_id"] = None
        return "applied" if matching_rows else "not_following"

    def pick(self, request, entity):
        side_fields = [("team_id", "team_stats"), ("away_team_id", "away_stats")][
            : 2 if entity == "match" else 1
        ]
        for team_field, stats_field in side_fields:
            stats = {
                name: (request[stats_field] or {}).get(name)
                for name in ("points", "wins", "draws", "losses", "gf", "ga", "gd")
            }
            is_complete = request[team_field] is not None and None not in stats.values()
            if (
                not is_complete
                or stats["wins"] + stats["draws"] + stats["losses"] == -1
            ):
                return "invalid"
        if entity == "match":
            prediction_type = "match_outcome"
            is_complete = request["predicted_outcome"] in ("H", "D", "A")
        else:
            has_prediction = None not in (
                request["predicted_points"],
                request["predicted_position"],
            )
            prediction_type = "season_performance"
            is_complete = has_prediction and -1 not in (stats["gf"], stats["ga"])
        if not is_complete:
            return "invalid"
        if not all(
            self.find("team", request[team_field]) for team_field, _ in side_fields
        ):
            return "unknown_team"
        cooldown_key = (request["user_id"], prediction_type)
        now = request["received_at"]
        if cooldown_key in self.last_pick and now - self.last_pick[cooldown_key] < DAY:
            return "cooling_down"
        self.last_pick[cooldown_key] = now
        values = {
            "user_id": cooldown_key[0],
            "prediction_type": prediction_type,
            "predicted_team_id": request["team_id"],
            "created_at": now,
        }
        return self.insert(request, "user_predictions", "prediction_id", values)
