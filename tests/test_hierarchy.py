"""Tests for the hierarchy operators and the export job, using small hand-written org charts."""

import random

import pytest
from pyspark.sql.functions import col

from sightline import DataError
from sightline.jobs.hierarchy import export_hierarchy
from sightline.operators import hierarchy, roles, trees
from sightline.operators.graph import transitive_closure
from sightline.operators.hierarchy import build_hierarchy
from tests.support import assert_rows, read_csv_rows, collect_rows, write_text

TREE_CSV = "id,parent,name\nA,,name_a\nB,A,name_b\nC,A,name_c\nD,B,name_d\nE,B,name_e\n"


def build_org_hierarchy(spark, **managers):
    return build_hierarchy(
        spark.createDataFrame(list(managers.items()), "id string, boss string"),
        "id",
        "boss",
    )


@pytest.fixture
def export(spark, tmp_path):
    def run_export(csv_text, form, **options):
        return export_hierarchy(
            spark,
            source=write_text(tmp_path / "input.csv", csv_text),
            output=str(tmp_path / "output"),
            reports=str(tmp_path / "reports"),
            form=form,
            id_column="id",
            manager_column="parent",
            **options,
        )

    return run_export


def test_numeric_ids_and_multiple_parents(spark):
    nodes_df = spark.createDataFrame(
        [(1, None), (2, []), (3, [1, 2, 2]), (4, [3])],
        "id bigint, bosses array<bigint>",
    )
    org = build_hierarchy(nodes_df, "id", "bosses")

    assert_rows(
        hierarchy.ancestors(org, spark.range(4, 5)), [(3, 4, 1), (1, 4, 2), (2, 4, 2)]
    )
    assert_rows(
        hierarchy.descendants(org, spark.range(2, 3), include_self=True),
        [(2, 2, 0), (2, 3, 1), (2, 4, 2)],
    )
    with pytest.raises(DataError, match="1 nodes have several managers: 3"):
        trees.flatten_levels(org)


def test_isolated_node_is_standalone_not_leaf(spark):
    org = build_org_hierarchy(spark, top="\t", mid="top", x="mid", y="mid", solo="")

    flags_df = hierarchy.classify_nodes(org).select(
        "node", "direct_reports", "is_leaf", "is_standalone"
    )

    assert_rows(
        flags_df.filter("is_leaf OR is_standalone"),
        [("x", 0, True, False), ("y", 0, True, False), ("solo", 0, False, True)],
    )
    assert_rows(hierarchy.colleagues(org), [("x", "y", 1), ("y", "x", 1)])


def test_check_relations_flags_direct_and_transitive_but_not_self_relations(spark):
    org = build_org_hierarchy(spark, top=None, mid="top", x="mid", loop="loop")
    pairs_df = spark.createDataFrame(
        [("top", "x"), ("x", "mid"), ("loop", "loop"), ("x", "stranger")],
        "a string, b string",
    )

    assert_rows(
        hierarchy.check_relations(org, pairs_df, "a", "b"),
        [
            ("top", "x", False, True, False, False),
            ("x", "mid", False, False, True, True),
            ("loop", "loop", False, False, False, False),
            ("x", "stranger", False, False, False, False),
        ],
    )


def test_assign_levels_starts_at_given_nodes(spark):
    org = build_org_hierarchy(spark, top=None, mid="top", low="mid", aside="top")

    assert_rows(
        hierarchy.assign_levels(org, below=spark.sql("SELECT 'mid'")),
        [("mid", 1), ("low", 2)],
    )


def test_assign_levels_raises_on_cycle_in_strict_mode(spark):
    with pytest.raises(DataError, match="3 nodes are on or below a cycle"):
        hierarchy.assign_levels(
            build_org_hierarchy(spark, a="b", b="a", c="a", d=None), strict=True
        )


def test_find_nearest_matching_ancestor_skips_non_matching_nodes(spark):
    org = build_org_hierarchy(
        spark, A=None, b="A", c="b", D="c", e="D", x="y", y="x", z=None
    )

    nearest_df = trees.find_nearest_matching_ancestor(org, col("id").rlike("[A-Z]"))

    assert_rows(
        nearest_df, [("A", "A"), ("b", "A"), ("c", "A"), ("D", "D"), ("e", "D")]
    )


def test_role_hierarchy_traverses_vacant_roles(spark):
    users = spark.createDataFrame(
        [(1, 11), (2, 13), (3, 15), (4, 13), (5, 11), (6, None)],
        "user_id int, role_id int",
    )
    role_tree = spark.createDataFrame(
        [(11, 12), (12, 13), (13, 14), (14, None)], "role_id int, parent_role_id int"
    )
    org = build_hierarchy(
        roles.role_nodes(users, role_tree),
        "node",
        "parent_role_id",
        position_column="role_id",
    )

    descendant_counts = (
        hierarchy.closure(org, include_self=False).groupBy("ancestor_id").count()
    )
    direct_report_counts = (
        roles.role_edges(users, role_tree)
        .groupBy("manager_id", "manager_vacant")
        .count()
    )

    assert_rows(descendant_counts, [(2, 3), (4, 3), (12, 2), (14, 5)])
    assert_rows(
        direct_report_counts,
        [(2, False, 1), (4, False, 1), (12, True, 2), (14, True, 2)],
    )
    assert_rows(
        roles.role_subordinates(users, role_tree).filter("role_steps > 0"),
        [(2, 1, 2), (2, 5, 2), (4, 1, 2), (4, 5, 2)],
    )


def test_export_pairs_overwrites_existing_output(export, tmp_path):
    export("id,parent\nold,\n", "pairs")
    export(TREE_CSV, "pairs")

    expected = ["AA", "AB", "AC", "AD", "AE", "BB", "BD", "BE", "CC", "DD", "EE"]
    assert read_csv_rows(tmp_path / "output", ["user_id", "subordinate_id"]) == [
        list(pair) for pair in expected
    ]


def test_export_pairs_merges_duplicate_ids(export):
    pairs_df = export(
        "id,parent,name\nA,,a\nB,,b\nC,A,first\nC,B,second\n", "pairs", fields=["name"]
    )

    assert_rows(
        pairs_df,
        [
            ("A", "A", "a"),
            ("A", "C", "a"),
            ("B", "B", "b"),
            ("B", "C", "b"),
            ("C", "C", "first"),
        ],
    )


def test_export_pairs_traverses_vacant_positions(export):
    pairs_df = export(
        "id,role,parent\nann,head,\nbo,head,\n,lead,head\ncy,staff,lead\n",
        "pairs",
        position_column="role",
    )

    ancestors_df = pairs_df.filter("subordinate_id = 'cy'").select("user_id")
    assert_rows(ancestors_df, [("ann",), ("bo",), ("lead",), ("cy",)])


def test_position_traversal_matches_transitive_closure(spark):
    rng = random.Random(2)
    rows = [
        (n, rng.choice([None, *range(12)]), rng.sample(range(14), rng.randint(0, 2)))
        for n in range(20)
    ]
    employees_df = spark.createDataFrame(rows, "id int, position int, above array<int>")
    org = build_hierarchy(employees_df, "id", "above", position_column="position")

    assert_rows(org.reachable, collect_rows(transitive_closure(org.edges)))


def test_export_lists(export, tmp_path):
    export(TREE_CSV, "lists", fields=["name"])

    assert read_csv_rows(tmp_path / "output") == [
        ["A", "name_a", "B", "C", "D", "E", "A"],
        ["B", "name_b", "D", "E", "B"],
        ["C", "name_c", "C"],
        ["D", "name_d", "D"],
        ["E", "name_e", "E"],
    ]


@pytest.mark.parametrize(
    ("file_order", "expected"), [(False, "BCDFEA"), (True, "CBEDFA")]
)
def test_export_lists_orders_direct_reports_before_their_descendants(
    export, file_order, expected
):
    lists_df = export(
        "id,parent\nA,\nC,A\nB,A\nD,B\nF,D\nE,C\n", "lists", file_order=file_order
    )

    assert_rows(lists_df.filter("node = 'A'"), [("A", list(expected))])


def test_export_lists_orders_by_distance_with_multiple_managers(export):
    lists_df = export("id,parent\nA,\nZ,A\nB,Z\nC,B\nC,A\nL,L\n", "lists")

    assert_rows(
        lists_df,
        [("A", list("CZBA")), ("Z", list("BCZ")), ("B", list("CB")), ("C", ["C"])],
    )


def test_export_lists_reports_nodes_on_a_cycle(spark, export, tmp_path):
    lists_df = export("id,parent\nA,B\nB,A\nC,A\nD,C\n", "lists")

    assert_rows(lists_df, [("C", ["D", "C"]), ("D", ["D"])])
    assert_rows(
        spark.read.parquet(str(tmp_path / "reports/left_out")),
        [("A", "on_cycle"), ("B", "on_cycle")],
    )


def test_export_levels(export, tmp_path):
    export(TREE_CSV, "levels", fields=["name"], strict=True)

    assert read_csv_rows(
        tmp_path / "output", ["level_1", "level_2", "level_3", "level", "name"]
    ) == [
        ["A", "A", "A", "1", "name_a"],
        ["A", "B", "B", "2", "name_b"],
        ["A", "B", "D", "3", "name_d"],
        ["A", "B", "E", "3", "name_e"],
        ["A", "C", "C", "2", "name_c"],
    ]


def test_export_levels_reports_nodes_unreachable_from_root(spark, export, tmp_path):
    levels_df = export("id,parent\nA,\nB,B\nC,B\nD,gone\n", "levels")

    assert_rows(levels_df, [("A", 1)])
    excluded_df = spark.read.parquet(str(tmp_path / "reports/left_out"))
    assert_rows(
        excluded_df, [("B", "on_cycle"), ("C", "below_cycle"), ("D", "unknown_parent")]
    )


@pytest.mark.parametrize(
    ("rows", "options", "message"),
    [
        ("A,\nB,\n", {"strict": True}, "several_roots"),
        ("A,\nB,C\nC,B\n", {"strict": True}, "cycle"),
        ("A,\nB,A\nC,A\nC,B\n", {"strict": True}, "several_managers"),
        ("", {"strict": True}, "no root"),
        ("A,X\nB,A\n", {"strict": True}, "no root"),
        ("A,gone\n", {"fail_on_unknown": True}, "unknown manager.*gone"),
    ],
)
def test_export_validation_fails_before_writing(
    export, tmp_path, rows, options, message
):
    with pytest.raises(DataError, match=message):
        export("id,parent\n" + rows, "levels", **options)

    assert not (tmp_path / "output").exists()


def test_export_rejects_unknown_form(export):
    with pytest.raises(ValueError, match="form must be one of"):
        export(TREE_CSV, "tree")
