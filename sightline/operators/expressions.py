"""Convert between granted values and the filter expressions that the analytics service evaluates.

``elements`` is a tenant's value dictionary: ``(element_uri, label_name, attribute_uri, display_value)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    expr,
    format_string,
    lit,
    size,
    when,
)

from sightline.errors import require_choice
from sightline.operators.grants import FILTER_KEY
from sightline.operators.grouping import collect_ordered_list
from sightline.operators.hierarchy import Hierarchy
from sightline.operators.skew import attach, join_many_to_one
from sightline.operators.trees import propagate_to_ancestors

# Expression templates in the service's filter language.
ALLOW_ALL = "TRUE"
ALLOW_NOTHING = "FALSE"
IN_LIST = "[%s] IN ([%s])"
OVER_BRIDGE = "(%s) OVER [%s] TO [%s]"

# The service preloads the dictionary of a label with fewer elements than this.
SMALL_LABEL_LIMIT = 100_000


def label_cardinality(
    elements: DataFrame, small_label_limit: int = SMALL_LABEL_LIMIT
) -> DataFrame:
    """Count ``elements`` and ``distinct_values`` per label, and flag labels below the element limit as ``is_small``."""
    counts = elements.groupBy("label_name").agg(
        expr("count(*) AS elements"),
        expr("count(DISTINCT display_value) AS distinct_values"),
    )
    return counts.withColumn("is_small", col("elements") < small_label_limit)


def resolve_values(grants: DataFrame, elements: DataFrame) -> DataFrame:
    """Look up ``element_uri`` and ``attribute_uri`` by ``(label_name, value)``; both are null without an exact match.

    Ties are broken by taking the maximum ``element_uri`` per value and the minimum ``attribute_uri`` per label.
    """
    attributes = elements.groupBy("label_name").agg(
        expr("min(attribute_uri) AS attribute_uri")
    )
    element_lookup = elements.groupBy(
        "label_name", col("display_value").alias("value")
    ).agg(expr("max(element_uri) AS element_uri"))
    return join_many_to_one(
        grants,
        attach(element_lookup, attributes, "label_name"),
        ["label_name", "value"],
    )


def compile_resolved_grants(
    resolved_grants: DataFrame, *, on_empty: str = "allow"
) -> DataFrame:
    """Compile the output of ``resolve_values`` into one filter per login and label.

    Adds ``allow_all``, the sorted ``element_uris``, the count of ``unresolved`` values, and the
    ``expression``. A filter with no values allows everything, or nothing if ``on_empty`` is ``deny``.
    A filter whose values all fail to resolve always denies everything, so a typo cannot widen access.
    """
    require_choice("on_empty", on_empty, ("allow", "deny"))
    filters = (
        resolved_grants.filter("login IS NOT NULL")
        .groupBy(*FILTER_KEY)
        .agg(
            ((count("value") == 0) & lit(on_empty == "allow")).alias("allow_all"),
            expr("sort_array(collect_set(element_uri)) AS element_uris"),
            expr(
                "bigint(size(collect_set(if(element_uri IS NULL, value, NULL)))) AS unresolved"
            ),
            expr("min(attribute_uri) AS attribute_uri"),
        )
    )
    in_list = format_string(
        IN_LIST, "attribute_uri", array_join("element_uris", "], [")
    )
    expression = (
        when(col("allow_all"), ALLOW_ALL)
        .when(size("element_uris") == 0, ALLOW_NOTHING)
        .when(expr("over_name IS NULL OR to_name IS NULL"), in_list)
        .otherwise(format_string(OVER_BRIDGE, in_list, "over_name", "to_name"))
    )
    return filters.withColumn("expression", expression).drop("attribute_uri")


def compile_filters(
    grants: DataFrame, elements: DataFrame, users: DataFrame, *, on_empty: str = "allow"
) -> DataFrame:
    """Resolve ``grants``, apply ``compile_resolved_grants``, and add ``user_uri`` from ``users`` (null if unmatched)."""
    filters = compile_resolved_grants(
        resolve_values(grants, elements), on_empty=on_empty
    )
    return filters.join(users.select("login", "user_uri"), "login", "left")


def build_subtree_filters(
    hierarchy: Hierarchy, elements: DataFrame, label: str
) -> DataFrame:
    """Build a filter on ``label`` for each ``node`` that allows its own id and those of its descendants."""
    node_values = hierarchy.nodes.select(
        "node",
        lit(label).alias("label_name"),
        col("node").cast("string").alias("value"),
    )
    grants = propagate_to_ancestors(
        hierarchy, resolve_values(node_values, elements), "node"
    ).selectExpr(
        "*",
        "ancestor_id AS login",
        "string(NULL) AS over_name",
        "string(NULL) AS to_name",
    )
    return compile_resolved_grants(grants).selectExpr(
        "login AS node", "element_uris", "unresolved", "expression"
    )


def describe_filters(filters: DataFrame, elements: DataFrame) -> DataFrame:
    """Return a ``readable`` form of ``expression`` and the count of ``replaced`` element URIs per ``filter_uri``.

    Each bracketed element URI is replaced with its display value. The expression is split before every
    opening bracket and the segments are looked up in a single join, so substituted text is never rescanned.
    """
    segments = filters.selectExpr(
        "filter_uri",
        r"posexplode_outer(split(expression, r'(?=\[)')) AS (place, piece)",
    )
    uri_pattern = r"r'\A\[([^\]]*+)\]'"
    segments = segments.selectExpr(
        "*",
        f"if(piece RLIKE {uri_pattern}, regexp_extract(piece, {uri_pattern}), NULL) AS element_uri",
    )
    display_text = expr(
        "coalesce('[' || display_value || substring(piece, length(element_uri) + 2), piece)"
    )
    return (
        join_many_to_one(
            segments, elements.select("element_uri", "display_value"), "element_uri"
        )
        .groupBy("filter_uri")
        .agg(
            when(
                count("piece") > 0,
                array_join(collect_ordered_list(display_text, "place"), ""),
            ).alias("readable"),
            expr("int(count(display_value)) AS replaced"),
        )
    )
