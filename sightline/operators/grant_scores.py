"""Compute anomaly scores for row-filter grants relative to the grantee's peers.

The model estimates the probability that a peer's grant on a label has a given value. Most roles are too small
for a reliable estimate, so the *role* estimate is smoothed towards that of its *department* (roles with the
same parent), which is in turn smoothed towards the *company* estimate. A login's own grants are excluded from
its estimates (leave-one-out), so a grant cannot count as evidence for itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from sightline.functions.text import is_true
from sightline.operators.grouping import first_per_key
from sightline.operators.skew import attach, join_many_to_one
from sightline.storage.scratch import materialize

# Candidate weights for the parent peer group's estimate, expressed as pseudo-counts of grants.
SMOOTHING_WEIGHTS = (0.25, 1, 4, 16, 64, 256)

_PEER_GROUPS = ("company", "department", "role")


def _surprisal_sql(weight: str) -> str:
    """Build SQL for a grant's negative log2 probability from the columns of ``_with_peer_counts``."""
    probability = "(company_same + 1) / (company_all + label_values)"
    for peer_group in _PEER_GROUPS[1:]:
        probability = f"({peer_group}_same + {weight} * {probability}) / ({peer_group}_all + {weight})"
    return f"abs(log2({probability}))"


def _enrich_grants(grants: DataFrame, users: DataFrame, roles: DataFrame) -> DataFrame:
    """Deduplicate grants and add each login's role, department and grant count on the label (``own``)."""
    grants = (
        grants.filter("login IS NOT NULL")
        .select("login", "label_name", "value")
        .distinct()
    )
    grant_counts = grants.groupBy("login", "label_name").agg(
        expr("count(value) AS own")
    )
    # Having no value on a label means unrestricted access, which is scored like any other grant.
    grants = attach(grants, grant_counts, ["login", "label_name"]).filter(
        "value IS NOT NULL OR own = 0"
    )

    accounts = users.select(
        "login", "user_id", "role_id", (~is_true(col("is_active"))).alias("inactive")
    )
    login_roles = first_per_key(accounts, "login", ["inactive", "user_id"]).join(
        roles, "role_id", "left"
    )
    login_roles = login_roles.selectExpr(
        "login", "user_id", "role_id", "parent_role_id AS department_id"
    )
    return attach(
        grants.withColumn("own", expr("greatest(own, 1)")), login_roles, "login"
    )


def _with_peer_counts(grants: DataFrame) -> DataFrame:
    """Add counts of peers' grants on the same label (``<peer_group>_all``) and value (``<peer_group>_same``)."""
    # Wrap the value in a struct to make the join null-safe.
    grants = grants.withColumn("item", struct("value"))
    with_counts = grants
    for peer_group in _PEER_GROUPS:
        group_key = (
            ["label_name"]
            if peer_group == "company"
            else ["label_name", f"{peer_group}_id"]
        )
        value_counts = grants.groupBy(*group_key, "item").agg(
            expr(f"count(*) AS {peer_group}_same")
        )
        aggregations = [expr(f"sum({peer_group}_same) AS {peer_group}_all")]
        if peer_group == "company":
            aggregations.append(expr("count(*) AS label_values"))
        group_counts = attach(
            value_counts, value_counts.groupBy(group_key).agg(*aggregations), group_key
        )
        with_counts = attach(
            with_counts, group_counts, [*group_key, "item"]
        ).withColumns(
            {
                f"{peer_group}_same": expr(f"coalesce({peer_group}_same - 1, 0)"),
                f"{peer_group}_all": expr(f"coalesce({peer_group}_all - own, 0)"),
            }
        )
    return with_counts.drop("item")


def score_grants(grants: DataFrame, users: DataFrame, roles: DataFrame) -> DataFrame:
    """Return one row per distinct ``(login, label_name, value)``, with its surprisal in bits as ``score``.

    A null value means unrestricted access on the label. ``peer_grants`` counts grants on the label to other
    logins in the role, and ``peers_with_grant`` counts those with the same value. Logins without a role
    are compared only at company level. Each label's smoothing weight is selected by leave-one-out
    cross-validation to minimize the mean surprisal of its grants.
    """
    enriched = materialize(_enrich_grants(grants, users, roles))
    with_counts = materialize(_with_peer_counts(enriched))
    losses = ", ".join(
        f"struct(avg({_surprisal_sql(f'{w}D')}) AS loss, {w}D AS weight)"
        for w in SMOOTHING_WEIGHTS
    )
    best_weights = with_counts.groupBy("label_name").agg(
        expr(f"least({losses}).weight AS weight")
    )
    return join_many_to_one(with_counts, best_weights, "label_name").selectExpr(
        "login",
        "user_id",
        "role_id",
        "label_name",
        "value",
        "role_all AS peer_grants",
        "role_same AS peers_with_grant",
        f"{_surprisal_sql('weight')} AS score",
    )
