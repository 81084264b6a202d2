"""User sets encoded as bitmaps, in rows of ``(block, mask)``.

Users are indexed in role hierarchy order, 64 per block, and bit *n* of a mask represents the user at position *n*
(the ``seat`` column) in its block. A role, subtree or management chain therefore needs few rows, set union is a
``bit_or`` that Spark applies before the shuffle, and no key represents more than 64 users. Access is aggregated
in this form and exploded to one row per user only after the last shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from sightline.functions.columns import estimate_total_bytes
from sightline.operators.grouping import collect_ordered_list
from sightline.operators.ordering import with_sort_key
from sightline.operators.skew import attach, broadcast_if_small
from sightline.storage.scratch import materialize_measured, materialize_with_size

BITS_PER_BLOCK = 64


def union_by(user_sets: DataFrame, *keys: str) -> DataFrame:
    """Return the union of the user sets for each key, as ``(*keys, block, mask)``."""
    return user_sets.groupBy(*keys, "block").agg(expr("bit_or(mask) AS mask"))


class UserBitmapIndex:
    """A materialized mapping of users to bit positions, used to convert between user ids and bitmaps.

    Args:
        users: One row per ``user_id``, with its ``role_id``, its ancestor roles in ``above`` (nearest first),
            and a ``counts`` flag. Users with ``counts`` false get a bit position but are excluded from all sets.

    Attributes:
        seats: ``users`` with each user's ``block``, bit position (``seat``) and single-user ``mask``.
        size: The size in bytes of the ids and positions of all users.
    """

    def __init__(self, users: DataFrame) -> None:
        role_path_expr = "concat_ws(' ', reverse(cast(above AS array<string>)), role_id) AS _from_top"
        indexed = with_sort_key(
            users.selectExpr("*", role_path_expr), ["_from_top", "user_id"], "_number"
        ).selectExpr(
            "* EXCEPT (_from_top, _number)",
            f"_number div {BITS_PER_BLOCK} AS block",
            f"int(_number % {BITS_PER_BLOCK}) AS seat",
        )
        size_expr = estimate_total_bytes(
            indexed.select("user_id", "role_id", "block", "seat")
        )
        indexed, metrics = materialize_measured(indexed, size=size_expr)
        self.seats = indexed.withColumn("mask", expr("shiftleft(bigint(counts), seat)"))
        self.size = metrics["size"]

    def as_sets(self, df: DataFrame) -> DataFrame:
        """Replace each row's ``user_id`` with its single-user ``(block, mask)``."""
        user_masks = broadcast_if_small(
            self.seats.select("user_id", "block", "mask"), self.size
        )
        return df.join(user_masks, "user_id").drop("user_id")

    def outside_all_sets(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``user_id`` is unknown or has ``counts`` false."""
        eligible_users = broadcast_if_small(
            self.seats.filter("counts").select("user_id"), self.size
        )
        return df.join(eligible_users, "user_id", "left_anti")

    def list_users(self, user_sets: DataFrame) -> DataFrame:
        """Explode ``user_sets`` to one row per user in each mask, adding ``user_id`` and ``seat``."""
        exploded = _explode_set_bits(self._with_user_ids(user_sets))
        return exploded.selectExpr("* EXCEPT (_user_ids)", "_user_ids[seat] AS user_id")

    def as_lists(self, user_sets: DataFrame) -> DataFrame:
        """Replace each row's ``(block, mask)`` with the list of ``user_ids`` it encodes."""
        user_ids_expr = (
            "filter(_user_ids, (id, seat) -> bit_get(mask, seat) = 1) AS user_ids"
        )
        return self._with_user_ids(user_sets).selectExpr(
            "* EXCEPT (_user_ids, block, mask)", user_ids_expr
        )

    def _with_user_ids(self, user_sets: DataFrame) -> DataFrame:
        blocks = self.seats.groupBy("block").agg(
            collect_ordered_list(col("user_id"), "seat").alias("_user_ids")
        )
        return user_sets.join(broadcast_if_small(blocks, self.size), "block", "left")

    def list_logins(self, user_sets: DataFrame, users: DataFrame) -> DataFrame:
        """Explode each of the materialized ``user_sets`` to one row per distinct ``login`` of its ``users``.

        Columns other than ``block`` and ``mask`` are preserved. Only logins shared by multiple users can
        produce duplicates, so only those rows are shuffled for deduplication.
        """
        login_counts = users.groupBy("login").agg(expr("count(*) AS holders"))
        user_logins = attach(
            users.select("user_id", "login"), login_counts, "login", "inner"
        )
        blocks = (
            self.seats.join(user_logins, "user_id", "left")
            .groupBy("block")
            .agg(
                collect_ordered_list(col("login"), "seat").alias("_logins"),
                expr("bit_or(if(holders = 1, mask, 0L)) AS _sole"),
                expr("bit_or(if(holders > 1, mask, 0L)) AS _shared"),
            )
        )
        joined = user_sets.join(
            broadcast_if_small(*materialize_with_size(blocks)), "block"
        )

        def explode_logins(mask_column: str) -> DataFrame:
            exploded = _explode_set_bits(
                joined.withColumn("mask", expr(f"mask & {mask_column}"))
            )
            return exploded.selectExpr(
                *user_sets.drop("block", "mask").columns, "_logins[seat] AS login"
            )

        return explode_logins("_sole").union(explode_logins("_shared").distinct())


def _explode_set_bits(user_sets: DataFrame) -> DataFrame:
    """Return one row per set bit of ``mask``, with the bit position as ``seat``.

    The n-th set bit is found by binary search on bit counts.
    """
    df = user_sets.filter("mask != 0").selectExpr(
        "*", "explode(sequence(0, bit_count(mask) - 1)) AS _nth", "0 AS seat"
    )
    for width in (32, 16, 8, 4, 2, 1):
        bits_below = f"bit_count(mask & ~shiftleft(-1L, seat + {width}))"
        df = df.withColumn(
            "seat", expr(f"if({bits_below} <= _nth, seat + {width}, seat)")
        )
    return df.drop("_nth")
