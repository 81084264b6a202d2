"""Apply row-level security filters to find the facts visible to each login. See ``grants`` for the grant schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    expr,
    lit,
    posexplode,
    size,
    when,
)

from sightline import runtime
from sightline.functions.columns import column, estimate_total_bytes
from sightline.operators.skew import (
    attach,
    broadcast_if_small,
    join_many_to_one,
    spread_join,
)
from sightline.operators.user_sets import union_by
from sightline.storage.scratch import materialize, materialize_measured

# Maximum number of values per login and label to inline as an array, for labels after the first.
LISTED_VALUES = 32

# Size, in 64-bit words, of the Bloom filter for each block of users. Each granted value sets two bits.
_BITMAP_WORDS = 16
_BLOOM_WORD_INDEX = f"int(pmod(shiftright(xxhash64(_value), 6), {_BITMAP_WORDS}))"
_BLOOM_BIT_MASK = (
    "(shiftleft(1L, int(xxhash64(_value) & 63)) | shiftleft(1L, hash(_value) & 63))"
)


class RowFilters:
    """Row filters for all logins, prepared once and reusable on any table that has the filter columns.

    Values within a label are combined with OR, and labels are combined with AND. A login is unrestricted
    on any label for which it has no value. A login with no grant on any of the labels sees no rows.

    Args:
        grants: The grants to enforce.
        columns: Mapping from each enforced label to the column it filters, most selective first.
    """

    def __init__(self, grants: DataFrame, columns: Mapping[str, str]) -> None:
        self.columns = list(dict.fromkeys(columns.values()))
        self._later = {
            index: name for index, name in enumerate(columns.values()) if index
        }
        # Grants with a null value map to a trailing sentinel label, whose only value matches every fact.
        self._tested = [
            *(column(name).cast("string") for name in columns.values()),
            lit(""),
        ]
        label_index = (
            array_position(lit(list(columns)), col("label_name")).cast("int") - 1
        )
        indexed_grants = grants.select(
            "login", label_index.alias("_label"), col("value").alias("_value")
        )
        indexed_grants = indexed_grants.filter("login IS NOT NULL AND _label >= 0")
        values = indexed_grants.selectExpr(
            "login",
            f"if(_value IS NULL, {len(columns)}, _label) AS _label",
            "coalesce(_value, '') AS _value",
        ).distinct()
        inline_aggs = {
            f"_listed_{index}": _collect_inline_values(index) for index in self._later
        }
        login_filters = values.groupBy("login").agg(
            expr("collect_set(_label) AS _restricted"),
            *(agg.alias(name) for name, agg in inline_aggs.items()),
        )
        values = attach(values, login_filters, "login", "inner")
        sizes = {
            f"unlisted_{index}": estimate_total_bytes(values, _needs_lookup_sql(index))
            for index in self._later
        }
        self._values, self._sizes = materialize_measured(
            values, all=estimate_total_bytes(values), **sizes
        )
        self._size = self._sizes["all"]

    def apply(self, facts: DataFrame, summed: Sequence[str] = ()) -> DataFrame:
        """Return each fact once for every ``login`` whose filters allow it.

        Each login is joined to the facts on the first label that restricts it, and the remaining labels
        are checked on the matched rows.

        If ``summed`` is given, return partial sums of those columns per login instead, grouped by the non-filter
        columns. The filter columns are dropped, and the caller must perform the final aggregation.
        """
        first_label_grants = self._values.filter("_label = array_min(_restricted)")
        keyed = facts.select(
            "*", posexplode(array(self._tested)).alias("_label", "_value")
        )
        output_cols = [
            name for name in facts.columns if not summed or name not in self.columns
        ]
        if summed:
            keyed = self._subtotals(
                keyed, [name for name in output_cols if name not in summed], summed
            )
        matches = spread_join(
            keyed,
            first_label_grants,
            ["_label", "_value"],
            right_bytes=self._size,
            left_is_spread=bool(summed),
        )
        return self._passing_later_labels(matches).select(
            "login", *map(column, output_cols)
        )

    def keep_allowed(self, user_sets: DataFrame, user_bits: DataFrame) -> DataFrame:
        """Remove users from each fact's ``(block, mask)`` set if their login's filters do not allow the fact.

        ``user_bits`` has the ``login``, ``block`` and ``mask`` of each user. Filters are also encoded as user sets.
        A Bloom filter of each block's granted values prunes most sets that would end up empty before the shuffle.
        """
        values = self._values.select("login", "_label", "_value", "_restricted")
        user_grants = materialize(
            spread_join(
                user_bits, values, "login", right_bytes=self._size, left_is_spread=True
            )
        )
        filtered = user_sets
        for index, filter_col in enumerate(self._tested[:-1]):
            grant_masks = union_by(
                user_grants.filter(f"_label = {index}"), "_value"
            ).withColumnRenamed("mask", "_granted")
            bloom_words = (
                f"bit_or(if(_label = {index} AND {_BLOOM_WORD_INDEX} = {word}, {_BLOOM_BIT_MASK}, 0L))"
                for word in range(_BITMAP_WORDS)
            )
            block_filters = user_grants.groupBy("block").agg(
                expr(
                    f"bit_or(if(array_contains(_restricted, {index}), 0L, mask)) AS _free"
                ),
                expr(f"bit_or(if(_label = {index}, mask, 0L)) AS _bound"),
                expr(f"array({', '.join(bloom_words)}) AS _bitmap"),
            )
            filtered = join_many_to_one(
                filtered.withColumn("_value", filter_col),
                block_filters,
                "block",
                "inner",
            )
            filtered = filtered.filter(
                f"(mask & _free) != 0 OR (mask & _bound) != 0 AND ({_BLOOM_BIT_MASK} & ~_bitmap[{_BLOOM_WORD_INDEX}]) = 0"
            )
            filtered = attach(filtered, grant_masks, ["_value", "block"])
            filtered = filtered.withColumn(
                "mask", expr("mask & (coalesce(_granted, 0L) | coalesce(_free, 0L))")
            )
            filtered = filtered.filter("mask != 0").select(
                *map(column, user_sets.columns)
            )
        return filtered

    def _subtotals(
        self, keyed_facts: DataFrame, by: Sequence[str], summed: Sequence[str]
    ) -> DataFrame:
        """Pre-aggregate facts that are equivalent for a login joined on ``_label``, and distribute the sums evenly.

        No earlier label restricts such a login, so its match count does not grow with those labels' cardinality.
        """
        spark = keyed_facts.sparkSession
        group_keys = ["_label", "_value", *map(column, by)]
        remaining_cols = {
            name: when(col("_label") < index, column(name))
            for index, name in self._later.items()
        }
        partial_sums = (
            keyed_facts.filter("_value IS NOT NULL")
            .groupBy(
                *group_keys,
                *(
                    filter_col.alias(name)
                    for name, filter_col in remaining_cols.items()
                ),
            )
            .agg(*(F.sum(column(name)).alias(name) for name in summed))
        )
        # Co-locate each value's sums so map-side aggregation shrinks the caller's shuffle. A tiled join already does.
        is_broadcast = self._size <= runtime.broadcast_bytes(spark)
        return (
            partial_sums.repartition(runtime.task_count(spark), *group_keys)
            if is_broadcast
            else partial_sums
        )

    def _passing_later_labels(self, matches: DataFrame) -> DataFrame:
        """Filter ``matches`` on the remaining labels.

        Short value lists are checked inline, so a shuffle is needed only if the lookup table for the long
        lists is too large to broadcast.
        """
        for index in self._later:
            inline_col = f"_listed_{index}"
            passes_inline_sql = f"_label >= {index} OR size({inline_col}) = 0 OR array_contains({inline_col}, _value)"
            allowed = self._values.filter(_needs_lookup_sql(index)).selectExpr(
                "login", "_value", "true AS _allowed"
            )
            matches = (
                matches.withColumn("_value", self._tested[index])
                .filter(f"{passes_inline_sql} OR {inline_col} IS NULL")
                .join(
                    broadcast_if_small(allowed, self._sizes[f"unlisted_{index}"]),
                    ["login", "_value"],
                    "left",
                )
                .filter(f"_label >= {index} OR {inline_col} IS NOT NULL OR _allowed")
                .drop("_allowed")
            )
        return matches


def _collect_inline_values(number: int) -> Column:
    """Build an aggregate that collects a login's values for label ``number``, or null if too many to inline."""
    values = expr(f"collect_set(if(_label = {number}, _value, NULL))")
    return when(size(values) <= LISTED_VALUES, values)


def _needs_lookup_sql(number: int) -> str:
    """Build a SQL predicate for the values of label ``number`` that are not inlined and need a lookup join."""
    return f"_label = {number} AND _listed_{number} IS NULL"


def apply_filters(
    facts: DataFrame,
    grants: DataFrame,
    columns: Mapping[str, str],
    *,
    summed: Sequence[str] = (),
) -> DataFrame:
    """Return each fact once per ``login`` allowed to see it, or partial sums of ``summed``. See ``RowFilters``."""
    return RowFilters(grants, columns).apply(facts, summed)


def apply_bridge_filters(
    facts: DataFrame,
    grants: DataFrame,
    label: str,
    bridge: DataFrame,
    *,
    tested: str,
    key: str,
) -> DataFrame:
    """Return each fact once for every ``login`` whose filter on ``label`` matches one of the fact's bridge rows.

    ``tested`` is the filter column in ``bridge``, and ``key`` is the join key between the bridge table and the
    facts. Logins with no value for the label have no such filter and get no rows.
    """
    label_grants = grants.filter(
        (col("label_name") == label) & expr("login IS NOT NULL AND value IS NOT NULL")
    )
    bridge_keys = bridge.select(
        column(tested).cast("string").alias("value"), column(key)
    ).distinct()
    allowed = (
        spread_join(
            bridge_keys, label_grants.select("value", "login").distinct(), "value"
        )
        .drop("value")
        .distinct()
    )
    return attach(allowed, facts, key, "inner").select(
        "login", *map(column, facts.columns)
    )
