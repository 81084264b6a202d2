"""Reconcile the user directory and tenant memberships with a customer's user file.

A *plan* has one row per user, containing an ``action`` and the target values. The next state is
therefore the plan with its ``remove`` rows filtered out.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from sightline.functions.columns import column
from sightline.functions.text import is_valid_login
from sightline.functions.uris import new_account_uri, setting_uri
from sightline.operators.grouping import last_per_key
from sightline.operators.skew import spread_join

PROFILE_FIELDS = ("first_name", "last_name", "email", "sso_provider")

# Key of the tenant setting that stores the customer-defined tenant code.
CUSTOM_ID_KEY = "custom_id"


@dataclass(frozen=True)
class UserColumns:
    """Source column name for each field of a user file. Passwords are excluded and never read."""

    line_id: str = "line_id"
    tenant_id: str = "tenant_id"
    customer_code: str = "customer_code"
    login: str = "login"
    first_name: str = "first_name"
    last_name: str = "last_name"
    email: str = "email"
    role_name: str = "role_name"
    sso_provider: str = "sso_provider"


def normalize_users(
    raw_users: DataFrame,
    column_mapping: UserColumns | None = None,
    *,
    directory_name: str | None = None,
    sso_provider: str | None = None,
) -> DataFrame:
    """Map a user file to the ``UserColumns`` schema and add ``directory_name`` and ``problem``.

    Missing columns become null, a null email falls back to the login, and ``sso_provider`` overrides its
    column. ``problem`` is ``missing_login``, ``bad_login`` or null. Whitespace and case are preserved.
    """
    fields = {
        field: (
            column(source_col)
            if source_col in raw_users.columns
            else lit(None).cast("string")
        )
        for field, source_col in asdict(column_mapping or UserColumns()).items()
    }
    login = fields["login"]
    fields["email"] = coalesce(fields["email"], login)
    if sso_provider is not None:
        fields["sso_provider"] = lit(sso_provider)
    fields["directory_name"] = lit(directory_name).cast("string")
    fields["problem"] = when(login.isNull(), "missing_login").when(
        ~is_valid_login(login), "bad_login"
    )
    return raw_users.select([value.alias(field) for field, value in fields.items()])


def plan_directory(users: DataFrame, directory: DataFrame) -> DataFrame:
    """Plan a directory upsert, marking each account as ``add``, ``update`` or ``keep``.

    ``users`` is deduplicated to the last row per login. Nulls keep the stored value, and no account is removed.
    """
    latest_users = last_per_key(
        users.select("login", "line_id", *PROFILE_FIELDS), "login", "line_id"
    )
    has_changes_sql = " OR ".join(
        f"coalesce(new.{field}, old.{field}) IS DISTINCT FROM old.{field}"
        for field in PROFILE_FIELDS
    )
    return (
        latest_users.selectExpr("login", "struct(*) AS new")
        .join(directory.selectExpr("login", "struct(*) AS old"), "login", "full")
        .select(
            "login",
            coalesce("old.user_uri", new_account_uri(col("login"))).alias("user_uri"),
            *(
                expr(f"coalesce(new.{field}, old.{field}) AS {field}")
                for field in PROFILE_FIELDS
            ),
            expr(
                f"CASE WHEN old IS NULL THEN 'add' WHEN {has_changes_sql} THEN 'update' ELSE 'keep' END AS action"
            ),
        )
    )


def protected_logins(
    caller: str | None, whitelist: Sequence[str] | None
) -> Sequence[str]:
    """Return the logins exempt from removal: ``whitelist`` if provided (even if empty), otherwise ``caller``."""
    if whitelist is None and not caller:
        raise ValueError(
            "give the caller's login or a whitelist, so that a sync cannot remove its own account"
        )
    return [caller] if whitelist is None else whitelist


def plan_members(
    users: DataFrame, members: DataFrame, whitelist: Sequence[str] = ()
) -> DataFrame:
    """Mark each ``(tenant_id, login)`` as ``add``, ``update``, ``remove`` or ``keep``, for all tenants at once.

    Pass only the ``members`` of the tenants being synced: any member missing from ``users`` is removed unless
    its login is in ``whitelist``. The last row per key is used, and a null role keeps the stored role.
    """
    join_keys = ["tenant_id", "login"]
    latest = last_per_key(
        users.select(*join_keys, "line_id", *PROFILE_FIELDS, "role_name"),
        join_keys,
        "line_id",
    )
    role_sql = "coalesce(new.role_name, old.role_name)"
    action = (
        when(col("old").isNull(), "add")
        .when(col("new").isNull() & ~col("login").isin(list(whitelist)), "remove")
        .when(expr(f"{role_sql} IS DISTINCT FROM old.role_name"), "update")
        .otherwise("keep")
    )
    return (
        latest.selectExpr(*join_keys, "struct(*) AS new")
        .join(members.selectExpr(*join_keys, "struct(*) AS old"), join_keys, "full")
        .select(
            *join_keys,
            "old.user_uri",
            *(
                expr(f"if(old IS NULL, new.{field}, old.{field}) AS {field}")
                for field in PROFILE_FIELDS
            ),
            expr(f"{role_sql} AS role_name"),
            action.alias("action"),
        )
    )


def apply_member_plan(plan: DataFrame, directory: DataFrame) -> DataFrame:
    """Return the members after applying ``plan``. New members reuse their account's ``user_uri`` if one exists."""
    accounts = directory.selectExpr("login", "user_uri AS account_uri")
    new_members = (
        plan.filter("action = 'add'")
        .join(accounts, "login", "left")
        .withColumn("user_uri", coalesce("account_uri", new_account_uri(col("login"))))
        .drop("account_uri")
    )
    return (
        plan.filter("action IN ('keep', 'update')")
        .unionByName(new_members)
        .drop("action")
    )


def prune_filter_assignments(plan: DataFrame, assignments: DataFrame) -> DataFrame:
    """Drop the filter assignments whose owning members are all removed by ``plan``."""
    owners = plan.selectExpr(
        "tenant_id", "user_uri", "explode(array(login, NULL)) AS login", "action"
    )
    owner_key = struct("tenant_id", "user_uri", "login")
    removed = (
        owners.groupBy(owner_key.alias("_owner"))
        .agg(expr("every(action = 'remove') AS _gone"))
        .filter("_gone")
    )
    return assignments.join(removed, owner_key == col("_owner"), "left_anti")


def tenant_codes(members: DataFrame, settings: DataFrame) -> DataFrame:
    """Return each ``tenant_id`` with the ``customer_code`` from its settings, or null if unset."""
    tenants = members.select("tenant_id").distinct()
    setting_uris = tenants.withColumn(
        "uri", setting_uri(col("tenant_id"), lit(CUSTOM_ID_KEY))
    )
    return setting_uris.join(settings, "uri", "left").selectExpr(
        "tenant_id", "value AS customer_code"
    )


def route_by_code(users: DataFrame, codes: DataFrame) -> DataFrame:
    """Join the last row per ``(customer_code, login)`` to every tenant with that code."""
    latest_users = last_per_key(
        users.drop("tenant_id"), ["customer_code", "login"], "line_id"
    )
    return spread_join(latest_users, codes, "customer_code")


def known_users(members: DataFrame, directory: DataFrame) -> DataFrame:
    """Merge one tenant's ``members`` with the directory into one row per login.

    Directory values take precedence, even when null. Adds ``source`` (``directory`` or the tenant ID)
    and ``is_member``.
    """
    user_fields = ("user_uri", *PROFILE_FIELDS)
    fields_sql = ", ".join(user_fields)
    member_structs = members.selectExpr(
        "login", f"struct({fields_sql}, tenant_id AS source) AS member"
    )
    account_structs = directory.selectExpr(
        "login", f"struct({fields_sql}, 'directory' AS source) AS account"
    )
    return member_structs.join(account_structs, "login", "full").selectExpr(
        "login",
        *(
            f"if(account.source IS NULL, member.{field}, account.{field}) AS {field}"
            for field in (*user_fields, "source")
        ),
        "member.source IS NOT NULL AS is_member",
    )
