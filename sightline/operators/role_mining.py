"""Find users whose overlapping individual shares could be replaced by group shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, lit, xxhash64

from sightline.operators.graph import find_tops
from sightline.operators.skew import attach, spread_join
from sightline.storage.scratch import materialize


def cluster_users(
    grants: DataFrame,
    *,
    min_similarity: float = 0.5,
    min_shared: int = 2,
    num_hashes: int = 16,
) -> DataFrame:
    """Cluster users by record overlap, returning ``(user_id, cluster_id)`` from distinct ``(user_id, record)`` rows.

    The probability that two users share a MinHash equals the Jaccard similarity of their records (Broder, 1997).
    Users are bucketed by locality-sensitive hashing (LSH) and compared with just one *leader* per bucket, so the
    cost stays linear even if all users have the same records. The leader is the user with the fewest records, which
    prevents a member of two teams from merging them. Unrelated users with a few of a team's records cannot take
    over as leaders of its buckets: single-hash buckets are limited to users with similar record counts, and the
    others require a match on a band of two, four or all ``num_hashes`` MinHashes.

    Each user is linked to the most similar leader with at least ``min_shared`` records in common and an exact
    Jaccard similarity of at least ``min_similarity``. Users whose links lead to the same root form a cluster,
    identified by the root's user ID.
    """
    signature = array(
        [F.min(xxhash64(lit(seed), "record")) for seed in range(num_hashes)]
    )
    users = grants.groupBy("user_id").agg(
        expr("count(*) AS records"), signature.alias("hashes")
    )
    users = materialize(users.filter(f"records >= {min_shared}"))
    buckets = users.selectExpr(
        "user_id",
        "records",
        f"explode(array({', '.join(_lsh_bucket_keys(num_hashes))})) AS bucket",
    )
    leaders = buckets.groupBy("bucket").agg(
        expr("min(struct(records, user_id)) AS leader")
    )
    candidate_pairs = (
        attach(buckets, leaders, "bucket", "inner")
        .filter(
            f"user_id != leader.user_id AND leader.records >= {min_similarity} * records"
        )
        .selectExpr(
            "user_id",
            "leader.user_id AS leader_id",
            "records + leader.records AS together",
        )
        .distinct()
    )
    similar_pairs = (
        spread_join(grants, candidate_pairs, "user_id")
        .join(
            grants.withColumnRenamed("user_id", "leader_id"),
            ["leader_id", "record"],
            "left_semi",
        )
        .groupBy("user_id", "leader_id", "together")
        .agg(expr("count(*) AS shared"))
        .withColumn("similarity", expr("shared / (together - shared)"))
        .filter(f"shared >= {min_shared} AND similarity >= {min_similarity}")
    )
    edges = (
        similar_pairs.selectExpr("user_id AS node", "leader_id", "similarity")
        .union(similar_pairs.selectExpr("leader_id", "NULL", "0"))
        .groupBy("node")
        .agg(expr("max(struct(similarity, leader_id)).leader_id AS parent"))
    )
    return find_tops(materialize(edges)).selectExpr(
        "node AS user_id", "top AS cluster_id"
    )


def _lsh_bucket_keys(num_hashes: int) -> list[str]:
    """Build SQL expressions for the single-hash and banded LSH bucket keys.

    Single-hash keys include a record count bin. Bins span a factor of four and are staggered per hash, so
    no bin boundary separates two similar users for every hash.
    """
    single_keys = [
        f"xxhash64(hashes[{i}], floor(log(4, records) + {i / num_hashes}D))"
        for i in range(num_hashes)
    ]
    bands = [
        (start, width)
        for width in {2, 4, num_hashes}
        for start in range(0, num_hashes - width + 1, width)
    ]
    return single_keys + [
        f"xxhash64(slice(hashes, {start + 1}, {width}))" for start, width in bands
    ]


def _replaceable_grants(shares: DataFrame, users: DataFrame) -> DataFrame:
    """Return distinct ``(user_id, record)`` for individual shares, excluding owner shares, which cannot be replaced."""
    return (
        shares.filter("row_cause IS DISTINCT FROM 'Owner'")
        .selectExpr(
            "principal_id AS user_id", "struct(object_type, record_id) AS record"
        )
        .distinct()
        .join(users, "user_id", "left_semi")
    )


def find_candidate_groups(
    shares: DataFrame,
    users: DataFrame,
    *,
    min_similarity: float = 0.5,
    min_support: float = 0.75,
) -> DataFrame:
    """Find groups that could replace individual shares, returning one row per ``candidate_group`` and ``user_id``.

    A group would be granted the ``group_records`` already shared with at least a ``min_support`` fraction of its
    ``group_size`` members. ``shares_replaced`` counts those the user already has, and ``access_added`` those the
    user would gain (always zero at a support of 1). ``shares_saved`` is the net reduction for the whole group.
    """
    grants = materialize(_replaceable_grants(shares, users))
    members = cluster_users(grants, min_similarity=min_similarity)
    sizes = members.groupBy("cluster_id").agg(expr("count(*) AS group_size"))
    member_grants = grants.join(members, "user_id")
    support_counts = member_grants.groupBy("cluster_id", "record").agg(
        expr("count(*) AS holders")
    )
    frequent_records = materialize(
        attach(support_counts.filter("holders > 1"), sizes, "cluster_id").filter(
            f"holders >= {min_support} * group_size"
        )
    )
    group_stats = frequent_records.groupBy("cluster_id", "group_size").agg(
        expr("count(*) AS group_records"), expr("sum(holders - 1) AS shares_saved")
    )
    replaced = (
        member_grants.join(frequent_records, ["cluster_id", "record"], "left_semi")
        .groupBy("user_id")
        .count()
    )
    return attach(
        members.join(replaced, "user_id", "left"), group_stats, "cluster_id", "inner"
    ).selectExpr(
        "cluster_id AS candidate_group",
        "user_id",
        "group_size",
        "group_records",
        "coalesce(count, 0) AS shares_replaced",
        "group_records - coalesce(count, 0) AS access_added",
        "shares_saved",
    )
