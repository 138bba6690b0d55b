"""User registration, account seeding and profile queries. Passwords are never stored in these tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, concat, lit, struct, when

from touchline.functions.rules import SIGN_UP_RULES, any_violated
from touchline.operators.claims import find_rejected_claims
from touchline.operators.joins import add_membership_flag, union_all
from touchline.operators.merge import deduplicate_by_key, assign_new_ids
from touchline.operators.ordering import MAX_PAGE_SIZE, add_row_number, page
from touchline.plans.game.leaderboard import (
    leaderboard_order,
    prediction_totals,
    build_unranked_entries,
    with_zero_totals,
)
from touchline.plans.requests import CREATED, INVALID, RequestLedger, get_route_requests
from touchline.sources.schemas import REQUEST_ORDER, TABLES
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Warehouse, as_table


def validate_sign_ups(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Validate registration requests and return them with a `status` column.

    A request rejected for a duplicate username does not reserve its email, and vice versa, so the availability of
    either depends on the outcome of earlier requests.
    """
    fields = [
        f"payload.{field}"
        for field in ("username", "email", "full_name", "password_length")
    ]
    sign_ups = materialize(
        get_route_requests(requests, ["register"], *fields).withColumn(
            "valid", ~any_violated(SIGN_UP_RULES)
        )
    )
    valid_sign_ups = sign_ups.filter("valid")
    candidates = materialize(
        valid_sign_ups.join(users, "username", "left_anti")
        .join(users, "email", "left_anti")
        .withColumn("owner", col("request_id"))
        .withColumn(
            "names",
            array(concat(lit("name "), "username"), concat(lit("mail "), "email")),
        )
    )
    created = materialize(
        candidates.join(find_rejected_claims(candidates), "request_id", "left_anti")
    )

    order_key = struct(*REQUEST_ORDER)
    taken_usernames = union_all(
        [users.select("username"), created.select("username", order_key.alias("since"))]
    )
    is_username_taken = (col("username") == col("name")) & (
        col("since").isNull() | (col("since") < order_key)
    )
    username_conflicts = valid_sign_ups.join(
        taken_usernames.withColumnRenamed("username", "name"),
        is_username_taken,
        "left_semi",
    )

    flagged = add_membership_flag(
        sign_ups, "request_id", created.select("request_id"), "created"
    )
    flagged = add_membership_flag(
        flagged, "request_id", username_conflicts.select("request_id"), "too_late"
    )
    status = (
        when(~col("valid"), INVALID)
        .when(col("too_late"), "username_taken")
        .when(col("created"), CREATED)
        .otherwise("email_taken")
    )
    return flagged.select(
        *REQUEST_ORDER, "username", "email", "full_name", status.alias("status")
    )


def to_accounts(sign_ups: DataFrame) -> DataFrame:
    """Convert accepted sign-ups to active, non-admin accounts."""
    defaults = {
        column: lit(value) for column, value in TABLES["app_users"].defaults.items()
    }
    return sign_ups.withColumns({**defaults, "created_at": col("received_at")})


def create_accounts(sign_ups: DataFrame, users: DataFrame) -> DataFrame:
    """Convert accepted sign-ups to accounts with newly assigned user ids."""
    return to_accounts(assign_new_ids(sign_ups, users, "user_id", REQUEST_ORDER))


def user_registration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register new users, enforcing unique usernames and emails. Return the status of every sign-up."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    ledger = RequestLedger(warehouse, "user_registration")
    users = warehouse["app_users"]
    validated = materialize(validate_sign_ups(ledger.unseen(), users))
    is_created = col("status") == CREATED
    accounts = create_accounts(validated.filter(is_created), users)
    new_rows = {"app_users": accounts, "leaderboard": build_unranked_entries(accounts)}
    ledger.commit(accounts, validated.filter(~is_created), append=new_rows)
    return ledger.seen().select("request_id", "username", "email", "status")


def user_seed_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load sign-ups as trusted seed accounts, skipping existing usernames. Return all users."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    users = warehouse["app_users"]
    sign_ups = (
        warehouse["api_requests"]
        .filter(col("route") == "register")
        .select(
            *REQUEST_ORDER, "payload.username", "payload.email", "payload.full_name"
        )
        .dropna(subset=["username", "email"])
    )
    deduplicated = deduplicate_by_key(
        sign_ups,
        ["username"],
        REQUEST_ORDER,
        first=[*REQUEST_ORDER, "email", "full_name"],
    )
    accounts = create_accounts(deduplicated.join(users, "username", "left_anti"), users)
    warehouse.commit(
        replace={"app_users": users.unionByName(as_table("app_users", accounts))}
    )
    all_users = union_all(
        [
            users.withColumn("inserted", lit(False)),
            accounts.drop("user_id").withColumn("inserted", lit(True)),
        ]
    )
    return all_users.select("username", "user_id", "email", "full_name", "inserted")


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's profile and game statistics. Users without predictions have zero totals and a null rank."""
    warehouse = Warehouse(spark, data_dir)
    users = warehouse["app_users"]
    totals = prediction_totals(warehouse["user_predictions"]).join(
        users.select("user_id"), "user_id"
    )
    return with_zero_totals(
        users, add_row_number(totals, leaderboard_order(), "board_rank")
    ).select(
        "user_id",
        "username",
        "email",
        "full_name",
        coalesce("is_admin", lit(False)).alias("is_admin"),
        "profile_picture_url",
        "created_at",
        "total_points",
        "total_predictions",
        "correct_predictions",
        "accuracy_percentage",
        "board_rank",
    )


def users_page(
    spark: SparkSession, data_dir: str, skip: int = 0, limit: int = MAX_PAGE_SIZE
) -> DataFrame:
    """Return one page of user profiles for the admin view."""
    return page(user_profiles(spark, data_dir), ["user_id"], skip, limit, "list_no")
