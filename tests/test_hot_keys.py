"""Tests for hot key handling without AQE skew joins, and for the scratch storage used by graph traversals."""

import pytest
from pyspark.sql.functions import spark_partition_id

from sightline.operators import graph, hierarchy, trees
from sightline.operators.expressions import describe_filters, resolve_values
from sightline.storage import files
from sightline.storage.scratch import scratch_path, scratch_scope
from tests.support import (
    LARGE_SCALE_CONF,
    assert_rows,
    physical_plan,
    collect_rows,
    settings,
)

ROW_COUNT = 400


@pytest.fixture
def unaided(spark):
    with settings(
        spark, LARGE_SCALE_CONF | {"spark.sql.adaptive.skewJoin.enabled": "false"}
    ):
        yield spark


@pytest.fixture
def elements(spark):
    return spark.sql(
        "SELECT 'e' AS element_uri, 'dept' AS label_name, 'a' AS attribute_uri, 'hot' AS display_value"
    )


def assert_not_skewed(df):
    partition_sizes = [
        size for _, size in collect_rows(df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == ROW_COUNT and max(partition_sizes) < ROW_COUNT / 2


@pytest.mark.parametrize("value", ["'hot'", "string(NULL)"])
def test_resolve_values_avoids_skew_on_hot_value(unaided, elements, value):
    grants = unaided.range(ROW_COUNT, numPartitions=1).selectExpr(
        "id AS login", "'dept' AS label_name", f"{value} AS value"
    )

    assert_not_skewed(resolve_values(grants, elements))


def test_describe_filters_uses_salted_join(unaided, elements):
    filters = unaided.range(ROW_COUNT).selectExpr(
        "id AS filter_uri", "'[a] IN ([e])' AS expression"
    )

    assert "_left_slice" in physical_plan(describe_filters(filters, elements))


def test_single_root_and_owner_do_not_cause_skew(unaided):
    staff = unaided.range(ROW_COUNT, numPartitions=1).selectExpr(
        "id", "if(id > 0, 0L, NULL) AS boss", "'name' AS name"
    )
    org = hierarchy.build_hierarchy(staff, "id", "boss")

    pairs_df = hierarchy.closure_pairs(org, ["name"]).withColumn(
        "task", spark_partition_id()
    )
    assert_not_skewed(pairs_df.filter("user_id = 0 AND task >= 0"))
    assert_not_skewed(
        trees.propagate_to_ancestors(
            org, staff.selectExpr("id AS record", "id * 0 AS owner"), "owner"
        )
    )


@pytest.fixture
def chain(spark):
    staff = spark.range(40).selectExpr(
        "id", "nullif(id - 1, -1) AS boss", "array(nullif(id - 1, -1)) AS others"
    )
    return hierarchy.build_hierarchy(staff, "id", ["boss", "others"])


def test_chain_validation_skips_closure_and_cleans_up_intermediate_results(
    spark, chain
):
    with scratch_scope(spark):
        assert_rows(hierarchy.violations(chain), [])

        scratch_dir = scratch_path(spark).rpartition("/")[0]
        counts = [
            spark.read.parquet(f"{scratch_dir}/{name}").count()
            for name in files.list_names(spark, scratch_dir)
        ]
    assert len(counts) <= 3 and max(counts) <= 40


def test_traversal_from_given_nodes_skips_transitive_closure(spark, chain, monkeypatch):
    monkeypatch.delattr(graph, "transitive_closure")

    assert_rows(
        hierarchy.descendants(chain, spark.range(33, 34)),
        [(33, 33 + hops, hops) for hops in range(1, 7)],
    )
