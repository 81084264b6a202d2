"""Compute which users can see each record and which grants give them access.

``shares`` have ``object_type, record_id, principal_id`` and may reference records that do not exist. ``records``
have ``object_type, record_id`` and are what view-all permissions apply to. Both may contain duplicates. ``known``
holds existing user-record pairs, either one per row or in the per-record ``user_lists`` format.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    lit,
    xxhash64,
)

from sightline import runtime
from sightline.functions.columns import ColumnNames, to_column_names
from sightline.operators.ordering import has_large_group
from sightline.operators.reach import ResolvedSharingModel, resolve_users
from sightline.operators.sharing import SharingModel, view_all_users
from sightline.operators.skew import attach, spread_join
from sightline.operators.user_lists import as_lists, collect_user_ids, merge_lists
from sightline.operators.user_sets import union_by
from sightline.storage.scratch import materialize_with_size

RECORD_KEY = ("object_type", "record_id")
USER_RECORD_KEY = ("object_type", "user_id", "record_id")

# 2^13 registers give the record counts a standard error of 1.1%.
SKETCH_PRECISION = 13


def view_all_pairs(model: SharingModel, records: DataFrame) -> DataFrame:
    """Return ``(object_type, user_id, record_id)`` for each view-all user and every record of that type."""
    viewers = view_all_users(model).drop("profile_id")
    return spread_join(
        records.select(*RECORD_KEY).distinct(), viewers, "object_type"
    ).select(*USER_RECORD_KEY)


def _distinct_shares(shares: DataFrame, *extra_columns: str) -> DataFrame:
    return shares.select(*RECORD_KEY, "principal_id", *extra_columns).distinct()


def _grant_masks(
    model: ResolvedSharingModel,
    shares: DataFrame,
    records: DataFrame | None,
    *fields: str,
) -> DataFrame:
    """Return ``(block, mask)`` rows for all share and view-all grants. Share columns are null for view-all."""
    share_grants = model.of_shares(shares)
    if records is None:
        return share_grants
    return share_grants.unionByName(
        model.of_view_all(records.select(*RECORD_KEY, *fields).distinct()),
        allowMissingColumns=True,
    )


def visible_user_sets(
    model: ResolvedSharingModel,
    shares: DataFrame,
    records: DataFrame | None = None,
    by: ColumnNames = RECORD_KEY,
    *,
    keep: Callable[[DataFrame], DataFrame] | None = None,
    fields: Sequence[str] = (),
) -> DataFrame:
    """Return the users who can see each record as ``(*by, block, mask)``. Without ``records``, view-all is excluded.

    ``keep`` filters the users in each set before the shuffle. It may reference ``fields`` present in both inputs.
    """
    grants = _grant_masks(model, _distinct_shares(shares, *fields), records, *fields)
    return union_by(keep(grants) if keep else grants, *to_column_names(by))


def _grant_user_lists(
    model: ResolvedSharingModel, shares: DataFrame, records: DataFrame | None = None
) -> DataFrame:
    """Return unmerged ``(object_type, record_id, user_ids)`` rows for all share and view-all grants."""
    share_grants = model.listing.of_shares(shares.select(*RECORD_KEY, "principal_id"))
    if records is None:
        return share_grants
    return share_grants.unionByName(
        model.listing.of_view_all(records.select(*RECORD_KEY).distinct())
    )


def explode_user_record_pairs(
    user_lists: DataFrame, user_ids_column: str = "user_ids"
) -> DataFrame:
    """Explode per-record user lists into ``(object_type, user_id, record_id)`` rows."""
    return user_lists.withColumn("user_id", explode(user_ids_column)).select(
        *USER_RECORD_KEY
    )


def record_visibility(
    model: ResolvedSharingModel,
    shares: DataFrame,
    records: DataFrame | None = None,
    *,
    listed: bool = False,
) -> DataFrame:
    """Return each distinct granted ``(object_type, user_id, record_id)``. Without ``records``, view-all is excluded.

    If ``listed`` is true, the pairs are returned in the per-record ``user_lists`` format.
    """
    if listed:
        return merge_lists(_grant_user_lists(model, shares, records), RECORD_KEY).drop(
            "lane"
        )
    return model.seating.list_users(visible_user_sets(model, shares, records)).select(
        *USER_RECORD_KEY
    )


def user_share_access(model: SharingModel, shares: DataFrame) -> DataFrame:
    """Return the user-record pairs granted by shares to individual users.

    ``is_direct`` distinguishes the grantees from managers who inherit their access.
    """
    resolved_model = resolve_users(model)
    user_sets = (
        resolved_model.of_shares(_distinct_shares(shares))
        .groupBy(*RECORD_KEY, "block")
        .agg(expr("bit_or(mask) AS mask"), expr("bit_or(member_mask) AS named"))
    )
    return resolved_model.seating.list_users(user_sets).selectExpr(
        *RECORD_KEY, "user_id", "bit_get(named, seat) = 1 AS is_direct"
    )


def explain_visibility(
    model: ResolvedSharingModel, shares: DataFrame, records: DataFrame | None = None
) -> DataFrame:
    """Return ``record_visibility`` with the ``share_ids`` granting each pair (ascending) and a ``by_view_all`` flag.

    Shares are aggregated per block of users before exploding, so the user-record pairs are never shuffled.
    """
    user_sets = (
        _grant_masks(model, _distinct_shares(shares, "share_id"), records)
        .groupBy(*RECORD_KEY, "block")
        .agg(
            expr("bit_or(mask) AS mask"),
            expr("bit_or(if(share_id IS NULL, mask, 0L)) AS viewers"),
            expr(
                "sort_array(collect_list(if(share_id IS NULL, NULL, struct(share_id, mask)))) AS shares"
            ),
        )
    )
    return model.seating.list_users(user_sets).selectExpr(
        *USER_RECORD_KEY,
        "filter(shares, share -> bit_get(share.mask, seat) = 1).share_id AS share_ids",
        "bit_get(viewers, seat) = 1 AS by_view_all",
    )


def _known_pairs_as_lists(known: DataFrame, shares: DataFrame) -> DataFrame:
    """Convert the ``known`` pairs to user lists.

    If the record key hashes of ``shares`` are small enough to broadcast, filter on them before any shuffle.
    """
    user_lists = as_lists(known, RECORD_KEY)
    key_hashes, size_bytes = materialize_with_size(
        shares.select(xxhash64(*RECORD_KEY).alias("_touched")).distinct()
    )
    if size_bytes > runtime.broadcast_bytes(known.sparkSession):
        return user_lists
    return user_lists.join(
        broadcast(key_hashes), xxhash64(*RECORD_KEY) == col("_touched"), "left_semi"
    )


def _aggregate_granted_and_known(
    granted: DataFrame, known: DataFrame, **aggregates: Column
) -> DataFrame:
    """Union the granted and known lists, flagged by ``is_known``, and compute ``aggregates`` per record and lane."""
    granted = granted.withColumn("is_known", lit(False))
    known = known.withColumn("is_known", lit(True))
    return merge_lists(
        granted.unionByName(known, allowMissingColumns=True), RECORD_KEY, **aggregates
    )


def lost_visibility(
    model: ResolvedSharingModel,
    known: DataFrame,
    shares: DataFrame,
    records: DataFrame | None = None,
) -> DataFrame:
    """Return per-record lists of users with access (``user_ids``) and ``known`` users who lost it (``lost_ids``)."""
    user_ids = array_distinct(collect_user_ids("NOT is_known"))
    lost_ids = array_except(
        collect_user_ids("is_known"), collect_user_ids("NOT is_known")
    )
    granted = _grant_user_lists(model, shares, records)
    return _aggregate_granted_and_known(
        granted, as_lists(known, RECORD_KEY), user_ids=user_ids, lost_ids=lost_ids
    ).drop("lane")


def new_visibility(
    model: ResolvedSharingModel,
    shares: DataFrame,
    known: DataFrame,
    *,
    listed: bool = False,
) -> DataFrame:
    """Return the ``(object_type, user_id, record_id)`` rows granted by ``shares`` that are not in ``known``.

    If ``listed`` is true, the pairs are returned in the per-record ``user_lists`` format.
    """
    new_user_ids = array_except(
        collect_user_ids("NOT is_known"), collect_user_ids("is_known")
    )
    user_lists = _aggregate_granted_and_known(
        _grant_user_lists(model, shares),
        _known_pairs_as_lists(known, shares),
        user_ids=new_user_ids,
    )
    return (
        user_lists.filter("size(user_ids) > 0").drop("lane")
        if listed
        else explode_user_record_pairs(user_lists)
    )


def gained_visibility(
    model: ResolvedSharingModel, shares: DataFrame, known: DataFrame
) -> DataFrame:
    """Return ``new_visibility`` with ``gained_at``, the earliest ``created_at`` of a share that grants the pair."""
    aggregated = _aggregate_granted_and_known(
        model.listing.of_shares(
            shares.select(*RECORD_KEY, "principal_id", "created_at").filter(
                "created_at IS NOT NULL"
            )
        ),
        _known_pairs_as_lists(known, shares),
        grants=expr("collect_list(if(is_known, NULL, struct(created_at, user_ids)))"),
        held=array_intersect(
            collect_user_ids("NOT is_known"), collect_user_ids("is_known")
        ),
    )
    # A null created_at marks pairs that are already known.
    explode_grants_expr = "inline(array_append(grants, struct(timestamp(NULL) AS created_at, held AS user_ids)))"
    return (
        aggregated.selectExpr("bucket", "lane", *RECORD_KEY, explode_grants_expr)
        .withColumn("user_id", explode("user_ids"))
        .groupBy("bucket", "lane", *USER_RECORD_KEY)
        .agg(
            expr("min(created_at) AS gained_at"),
            expr("bool_or(created_at IS NULL) AS is_known"),
        )
        .filter("NOT is_known")
        .select(*USER_RECORD_KEY, "gained_at")
    )


def share_removal_impact(
    model: ResolvedSharingModel, shares: DataFrame, records: DataFrame | None = None
) -> DataFrame:
    """Count per ``share_id`` the ``users_reached`` and the ``users_losing``, who have no other grant on the record.

    Both counts are computed from the bitmasks, without exploding to individual users.
    """
    grants = _grant_masks(model, _distinct_shares(shares, "share_id"), records)
    if has_large_group(shares, RECORD_KEY):
        # Grants with identical masks are mutually redundant, so collapse them to one row before the window.
        unique_share_id = expr(
            "if(count(*) = 1, any_value(share_id), NULL) AS share_id"
        )
        grants = grants.groupBy(*RECORD_KEY, "block", "mask").agg(unique_share_id)
    block_window = Window.partitionBy(*RECORD_KEY, "block").orderBy("mask")
    preceding_mask = bit_or("mask").over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    unbounded_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    loss_counts = (
        grants.withColumn("overlap", col("mask").bitwiseAND(preceding_mask))
        .withColumn("covered_twice", bit_or("overlap").over(unbounded_window))
        .selectExpr(
            "share_id",
            "0L AS reached",
            "bit_count(mask & ~coalesce(covered_twice, 0L)) AS losing",
        )
        .filter("share_id IS NOT NULL AND losing > 0")
    )
    principal_sizes = model.principals.groupBy("principal_id").agg(
        expr("sum(bit_count(mask)) AS users")
    )
    access_counts = attach(shares, principal_sizes, "principal_id").selectExpr(
        "share_id", "coalesce(users, 0)", "0"
    )
    return (
        loss_counts.union(access_counts)
        .groupBy("share_id")
        .agg(expr("max(reached) AS users_reached"), expr("sum(losing) AS users_losing"))
    )


def estimate_visible_records(
    model: ResolvedSharingModel, shares: DataFrame, records: DataFrame
) -> DataFrame:
    """Estimate the number of ``visible_records`` for each ``user_id`` who can see at least one record.

    The records of each principal are reduced to one HyperLogLog sketch in a single pass over the shares,
    and sketches are merged per user. Shares are never exploded, so this is much cheaper than an exact count.
    """
    sketch_agg = expr(
        f"hll_sketch_agg(xxhash64(object_type, record_id), {SKETCH_PRECISION}) AS sketch"
    )
    union_agg = expr("hll_union_agg(sketch) AS sketch")
    share_sketches = attach(
        model.principals,
        shares.groupBy("principal_id").agg(sketch_agg),
        "principal_id",
        "inner",
    )
    view_all_sketches = model.of_view_all(
        records.groupBy("object_type").agg(sketch_agg)
    )
    user_sets = (
        share_sketches.unionByName(view_all_sketches, allowMissingColumns=True)
        .groupBy("block", "mask")
        .agg(union_agg)
    )
    user_sketches = (
        model.seating.list_users(user_sets).groupBy("user_id").agg(union_agg)
    )
    return user_sketches.selectExpr(
        "user_id", "greatest(hll_sketch_estimate(sketch), 1) AS visible_records"
    )
