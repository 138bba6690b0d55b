"""Shared helpers for request log jobs: authorization and exactly-once request processing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, substring_index, when

from touchline.operators.joins import add_membership_flag, union_all
from touchline.sources.warehouse import Warehouse

# Rejection reasons.
FORBIDDEN = "forbidden"
NO_USER = "no_user"
INVALID = "invalid"
UNKNOWN_TARGET = "unknown_target"
UNKNOWN_TEAM = "unknown_team"
UNKNOWN_SEASON = "unknown_season"
NAME_TAKEN = "name_taken"

# Outcomes of accepted requests.
CREATED = "created"
APPLIED = "applied"


def get_active_user_ids(users: DataFrame) -> DataFrame:
    """Return the ids of users allowed to follow and submit predictions. A null flag is treated as false."""
    return users.filter("is_active").select("user_id")


def get_admin_ids(users: DataFrame) -> DataFrame:
    """Return the ids of active admins, who are allowed to create, update and delete."""
    return get_active_user_ids(users.filter("is_admin"))


def route_action() -> Column:
    """Extract the action from the route, e.g. 'follow' from 'follow_team'."""
    return substring_index("route", "_", 1)


def route_entity() -> Column:
    """Extract the entity from the route, e.g. 'team' from 'follow_team'."""
    return substring_index("route", "_", -1)


def target_id() -> Column:
    """Return the id of the team, player or match that a request targets, based on its route."""
    entity = route_entity()
    return (
        when(entity == "team", col("team_id"))
        .when(entity == "player", col("player_id"))
        .when(entity == "match", col("match_id"))
    )


def get_route_requests(
    requests: DataFrame, routes: Sequence[str], *columns: Column | str
) -> DataFrame:
    """Return the deduplicated requests for `routes`, with their id, timestamp, user id and the given columns.

    Redeliveries are exact duplicates, so they are dropped after the projection, which keeps the shuffle small.
    """
    filtered = requests.filter(col("route").isin(*routes))
    return filtered.select("request_id", "received_at", "user_id", *columns).distinct()


def with_permission(requests: DataFrame, authorized_users: DataFrame) -> DataFrame:
    """Add a `permitted` column indicating whether the requesting user is in `authorized_users`."""
    return add_membership_flag(requests, "user_id", authorized_users, "permitted")


class RequestLedger:
    """Tracks the requests a job has processed, in the tables `<job>_accepted` and `<job>_refused`.

    They are committed together with the job's output, so a rerun picks up only unprocessed requests. A late-arriving
    request is therefore applied after those of earlier runs; `request_log_replay` restores the correct order.
    """

    def __init__(self, warehouse: Warehouse, job: str):
        self._warehouse = warehouse
        self._accepted = f"{job}_accepted"
        self._refused = f"{job}_refused"

    def unseen(self) -> DataFrame:
        requests = self._warehouse["api_requests"]
        if self._accepted not in self._warehouse:
            return requests
        return requests.join(
            self.seen().select("request_id"), "request_id", "left_anti"
        )

    def accepted(self) -> DataFrame:
        return self._warehouse[self._accepted]

    def seen(self) -> DataFrame:
        return union_all([self.accepted(), self._warehouse[self._refused]])

    def commit(
        self,
        accepted: DataFrame,
        rejected: DataFrame,
        append: Mapping[str, DataFrame] | None = None,
        **changes,
    ) -> None:
        """Write the accepted and rejected requests in the same `Warehouse.commit` as `append` and other `changes`."""
        self._warehouse.commit(
            append={
                **(append or {}),
                self._accepted: accepted,
                self._refused: rejected,
            },
            **changes,
        )
