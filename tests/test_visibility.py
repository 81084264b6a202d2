"""Tests for the sharing rules (one record per rule) and the jobs that export and refresh visibility."""

from dataclasses import replace

import pytest

from sightline.jobs.visibility import (
    ObjectType,
    export_visibility,
    refresh_visibility,
    revoke_visibility,
)
from sightline.operators import row_security, visibility
from sightline.operators.audits import login_totals
from sightline.operators.reach import resolve_model
from sightline.plans.visibility_sql import RECORD_VISIBILITY
from sightline.sources import visibility_table
from sightline.sources.crm import ModelFiles, read_sharing_model_csv
from sightline.sources.visibility_table import VisibilityTable
from tests.support import (
    LARGE_SCALE_CONF,
    Stopped,
    assert_matches_sql,
    assert_rows,
    at,
    read_csv_rows,
    collect_rows,
    settings,
    stop,
    write_text,
    write_warehouse,
)

# CRM CSV exports, with rows separated by whitespace.
EXPORTS = {
    "UserRole.csv": "Id,ParentRoleId,PortalType R1,,None R2,R1,None R3,R2,None R4,R3,Partner R5,R4,Standard",
    "User.csv": """Id,UserRoleId,ProfileId,IsActive u1,R1,P1,true u2,R3,P1,true u3,R3,P1,false u4,R4,P1,true
        u5,R5,P1,true u6,,P2,true u7,,,true u7,R1,P2,true""",
    "Group.csv": """Id,Type,RelatedId,DoesIncludeBosses role,Role,R3,false role_up,Role,R3,true
        subtree,RoleAndSubordinates,R3,false internal,RoleAndSubordinatesInternal,R3,false
        internal_up,RoleAndSubordinatesInternal,R3,true vacant,RoleAndSubordinates,R2,true no_role,Role,,true
        outer,Regular,,false unflagged,Regular,,""",
    "GroupMember.csv": "GroupId,UserOrGroupId outer,role_up outer,u5 outer,outer unflagged,u4 unflagged,role role,u7",
    "PermissionSet.csv": "Id,ProfileId S1,P1 S2,P2 S3,",
    "ObjectPermissions.csv": """ParentId,SobjectType,PermissionsViewAllRecords
        S1,Order,false S2,Order,true S3,Order,true""",
}

RULE_CASES = {
    "a user's bosses are added across a vacant role": ("u4", "u1 u2 u4"),
    "an inactive user passes access up but not to peers": ("u3", "u1"),
    "a role group ignores listed members": ("role", "u2"),
    "a role group adds bosses on request": ("role_up", "u1 u2"),
    "a subtree includes portal roles": ("subtree", "u2 u4 u5"),
    "an internal subtree crosses portal roles": ("internal", "u2 u5"),
    "a portal user counts as the boss of an internal one": (
        "internal_up",
        "u1 u2 u4 u5",
    ),
    "a group on a vacant role is empty": ("vacant", ""),
    "a group without a role does not reach users without one": ("no_role", ""),
    "the outermost flag wins": ("outer", "u2 u5"),
    "without a flag listed users bring bosses": ("unflagged", "u1 u2 u4"),
    "an unknown principal reaches nobody": ("nobody", ""),
}


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("exports")
    for filename, content in EXPORTS.items():
        write_text(export_dir / filename, "\n".join(content.split()))
    return ModelFiles(str(export_dir))


@pytest.fixture(scope="module")
def model(spark, exports):
    return read_sharing_model_csv(spark, exports)


@pytest.fixture(scope="module")
def reach(model):
    return resolve_model(model)


@pytest.fixture(scope="module")
def granted(spark, reach):
    rows = [("Order", rule, principal) for rule, (principal, _) in RULE_CASES.items()]
    shares_df = spark.createDataFrame(
        rows, "object_type string, record_id string, principal_id string"
    )
    return collect_rows(visibility.record_visibility(reach, shares_df))


@pytest.mark.parametrize("rule", RULE_CASES)
def test_sharing_rule(granted, rule):
    assert (
        sorted(user for _, user, record in granted if record == rule)
        == RULE_CASES[rule][1].split()
    )


def test_explanation_and_removal_impact_of_overlapping_shares(spark, reach):
    rows = [
        ("s1", "role_up"),
        ("s2", "subtree"),
        ("s3", "u6"),
        ("s4", "u7"),
        ("s5", "u7"),
        ("s5", "u7"),
        ("s6", None),
    ]
    shares_df = spark.createDataFrame(
        rows, "share_id string, principal_id string"
    ).selectExpr("*", "'Order' AS object_type", "'o' AS record_id")

    explanation_df = visibility.explain_visibility(reach, shares_df, shares_df).drop(
        *visibility.RECORD_KEY
    )
    impact_df = visibility.share_removal_impact(reach, shares_df, shares_df)

    shares_by_user = [
        ("u1", ["s1"]),
        ("u2", ["s1", "s2"]),
        ("u4", ["s2"]),
        ("u5", ["s2"]),
        ("u7", ["s4", "s5"]),
    ]
    assert_rows(
        explanation_df,
        [*((*row, False) for row in shares_by_user), ("u6", ["s3"], True)],
    )
    assert_rows(
        impact_df,
        [
            ("s1", 2, 1),
            ("s2", 3, 2),
            ("s3", 1, 0),
            ("s4", 1, 0),
            ("s5", 1, 0),
            ("s6", 0, 0),
        ],
    )


def test_role_with_users_spanning_multiple_bitmask_blocks(spark, model):
    users_df = spark.range(300).selectExpr(
        "'u' || id AS user_id",
        "if(id < 200, 'R1', 'R3') AS role_id",
        "string(NULL) AS profile_id",
        "id % 50 != 0 AS is_active",
    )
    share_df = spark.sql(
        "SELECT 'Order' AS object_type, 'o' AS record_id, 'u299' AS principal_id"
    )

    viewers_df = visibility.record_visibility(
        resolve_model(replace(model, users=users_df)), share_df
    ).select("user_id")

    assert_rows(viewers_df, [(f"u{n}",) for n in [*range(200), 299] if n % 50])


def test_export_writes_one_compressed_table_per_type(spark, exports, tmp_path):
    def make_object_type(name, id_column):
        shares_path = write_text(
            tmp_path / f"{name}Share.csv",
            f"UserOrGroupId,{id_column}\nu2,o1\nrole,o1\nrole,unlisted\n",
        )
        records_path = write_text(
            tmp_path / f"{name}.csv", 'Id,Note\no1,"two\nlines"\no2,\n'
        )
        return ObjectType(
            name,
            shares_path,
            records_path,
            str(tmp_path / name),
            share_id_column=id_column,
        )

    write_text(tmp_path / "Order/part-00000.csv", "user_id,object_id\nstale,row\n")

    export_visibility(
        spark,
        model=exports,
        object_types=[
            make_object_type("Order", "ObjectId"),
            make_object_type("Case", "CaseId"),
        ],
    )

    shared_rows = [["u1", "o1"], ["u2", "o1"], ["u2", "unlisted"]]
    assert read_csv_rows(tmp_path / "Case", ["user_id", "object_id"]) == shared_rows
    assert read_csv_rows(tmp_path / "Order", ["user_id", "object_id"]) == [
        *shared_rows,
        ["u6", "o1"],
        ["u6", "o2"],
    ]
    assert {path.suffix for path in (tmp_path / "Order").glob("part-*")} == {".gz"}


def test_export_rejects_duplicate_output_paths(spark, exports):
    object_types = [
        ObjectType(name, "shares.csv", "records.csv", "same")
        for name in ("Order", "Case")
    ]

    with pytest.raises(ValueError, match="output of its own"):
        export_visibility(spark, model=exports, object_types=object_types)


def test_refresh_populates_table_and_is_idempotent(spark, odd_warehouse, tmp_path):
    job_kwargs = {
        "warehouse": odd_warehouse,
        "table": str(tmp_path),
        "since": at("2024-03-01"),
    }
    write_text(
        tmp_path / "additions=1-1/bucket=0/part-00000.parquet",
        "made-up remains of a merge that was stopped",
    )

    assert not refresh_visibility(spark, **job_kwargs).isEmpty()
    assert refresh_visibility(spark, **job_kwargs).isEmpty()
    assert_matches_sql(
        VisibilityTable(spark, str(tmp_path)).read(), RECORD_VISIBILITY, odd_warehouse
    )


def test_small_batch_reads_one_bucket_and_old_additions_are_compacted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(visibility_table, "FOLDED_AT_ONCE", 2)
    table = VisibilityTable(spark, str(tmp_path))
    records_df = spark.range(400).selectExpr(
        "'Case' AS object_type", "string(id) AS record_id"
    )
    for user in range(5):
        table.add(records_df.selectExpr("*", f"'u{user}' AS user_id"))

    bucket_rows = collect_rows(table.read(near=records_df.filter("record_id = '7'")))

    assert (
        len(bucket_rows) < 2000 / 4
        and sum(record == "7" for _, _, record in bucket_rows) == 5
    )
    assert_rows(
        table.read(),
        [
            ("Case", f"u{user}", str(record))
            for user in range(5)
            for record in range(400)
        ],
    )
    assert {path.split("/")[-3] for path in table.read().inputFiles()} == {
        "additions=0-0",
        "additions=1-4",
    }


def test_revocation_reports_lost_access_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    principals = {"deleted": "bo", "twice": "bo", "moved": "ann", "grouped": "team"}
    change_log = [
        ("share_deleted", "deleted", None),
        ("share_deleted", "twice", None),
        ("role_changed", "ann", None),
        ("member_left", "team", "bo"),
        ("member_left", "team", "ann"),
        ("member_joined", "team", "bo"),
        ("member_joined", "team", "boss"),
    ]
    warehouse = write_warehouse(
        tmp_path / "warehouse",
        crm_roles=[{"role_id": "top"}, {"role_id": "low", "parent_role_id": "top"}],
        crm_users=[
            {"user_id": user, "role_id": role, "is_active": "true"}
            for user, role in (("boss", "top"), ("ann", "low"), ("bo", None))
        ],
        crm_groups=[
            {
                "group_id": "team",
                "includes_bosses": "false",
                "member_ids": ["ann", "bo", "ann"],
            }
        ],
        record_shares=[
            {
                "share_id": share,
                "object_type": "Case",
                "record_id": record,
                "principal_id": principals[record],
            }
            for share, record in [
                *zip(principals, principals, strict=True),
                ("other", "twice"),
            ]
        ],
        sharing_changes=[
            {
                "change_id": n,
                "changed_at": at("2024-04-01"),
                "change_type": kind,
                "subject_id": subject,
                "target_id": target,
            }
            for n, (kind, subject, target) in enumerate(change_log)
        ],
    )
    job_kwargs = {
        "warehouse": warehouse,
        "table": str(tmp_path / "table"),
        "reports": str(tmp_path / "reports"),
    }
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(VisibilityTable, "replace", stop)
        revoke_visibility(spark, **job_kwargs)

    revoked_df = revoke_visibility(spark, **job_kwargs).drop("object_type")

    assert_rows(revoked_df, [("bo", "deleted"), ("boss", "moved"), ("ann", "grouped")])
    assert revoke_visibility(spark, **job_kwargs).isEmpty()
    expected_rows = [
        ("bo", "twice"),
        ("ann", "moved"),
        ("bo", "grouped"),
        ("boss", "grouped"),
    ]
    assert_rows(
        VisibilityTable(spark, job_kwargs["table"]).read().drop("object_type"),
        expected_rows,
    )


def test_lost_visibility_returns_one_row_per_record_and_splits_skewed_records(
    spark, model
):
    users_df = spark.range(300).selectExpr(
        "'u' || id AS user_id",
        "'R3' AS role_id",
        "string(NULL) AS profile_id",
        "true AS is_active",
    )
    key_schema = "object_type string, record_id string"
    shares = [
        ("Case", "wide", "role"),
        ("Case", "wide", "u1"),
        ("Case", "narrow", "u1"),
        ("Case", "narrow", "u299"),
    ]
    shares = spark.createDataFrame(shares, f"{key_schema}, principal_id string")
    existing = [("Case", "wide", ["u1", "gone"]), ("Case", "narrow", ["u1", "u2"])]
    existing = spark.createDataFrame(existing, f"{key_schema}, user_ids array<string>")
    reach = resolve_model(replace(model, users=users_df))

    with settings(spark, LARGE_SCALE_CONF | {"spark.sightline.rowsPerTask": "50"}):
        rows = collect_rows(
            visibility.lost_visibility(reach, existing, shares).select(
                "record_id", "user_ids", "lost_ids"
            )
        )

    skewed_chunks = [user_ids for record, user_ids, _ in rows if record == "wide"]
    assert (
        sorted(sum(skewed_chunks, ())) == sorted(f"u{n}" for n in range(300))
        and max(map(len, skewed_chunks)) < 100
    )
    assert [sorted(user_ids) for record, user_ids, _ in rows if record == "narrow"] == [
        ["u1", "u299"]
    ]
    assert sorted(
        (record, user) for record, _, lost_ids in rows for user in lost_ids
    ) == [("narrow", "u2"), ("wide", "gone")]


def test_disallowed_sets_are_pruned_before_value_join(spark, monkeypatch):
    grants_df = spark.sql("SELECT 'ann' AS login, 'area' AS label_name, '7' AS value")
    login_masks_df = spark.sql("SELECT 'ann' AS login, 0L AS block, 1L AS mask")
    user_sets_df = spark.range(1000).selectExpr(
        "id AS area", "0L AS block", "3L AS mask"
    )
    filters = row_security.RowFilters(grants_df, {"area": "area"})
    join_input_counts = []
    attach = row_security.attach
    monkeypatch.setattr(
        row_security,
        "attach",
        lambda *args: join_input_counts.append(args[0].count()) or attach(*args),
    )

    assert_rows(filters.keep_allowed(user_sets_df, login_masks_df), [(7, 0, 1)])
    assert max(join_input_counts) < 10


def test_batch_appends_one_row_per_record_to_table_of_single_pairs(
    spark, model, tmp_path
):
    table = VisibilityTable(spark, str(tmp_path))
    record_df = spark.sql("SELECT 'Case' AS object_type, 'c' AS record_id")
    table.add(record_df.selectExpr("*", "'u2' AS user_id"))
    shares_df = record_df.selectExpr(
        "*", "explode(array('u4', 'u4', 'role')) AS principal_id"
    )

    added_df = table.add(
        visibility.new_visibility(
            resolve_model(model), shares_df, table.read_lists(shares_df), listed=True
        )
    )

    assert added_df.count() == 1
    assert_rows(table.read(), [("Case", user, "c") for user in ("u1", "u2", "u4")])


def test_gained_visibility_uses_earliest_share_timestamp(spark, model):
    existing_df = spark.sql(
        "SELECT 'Case' AS object_type, 'c' AS record_id, array('u1', 'u7') AS user_ids"
    )
    earlier_ts = at("2024-03-02")
    later_ts = at("2024-03-09")
    shares_df = spark.createDataFrame(
        [("Case", "c", "u4", later_ts), ("Case", "c", "role", earlier_ts)],
        "object_type string, record_id string, principal_id string, created_at timestamp",
    )

    gained_df = visibility.gained_visibility(
        resolve_model(model), shares_df, existing_df
    )

    assert_rows(
        gained_df, [("Case", "u2", "c", earlier_ts), ("Case", "u4", "c", later_ts)]
    )


def test_login_totals_counts_each_record_once_for_shared_login(spark):
    lists_df = spark.createDataFrame(
        [
            ("Case", "x", ["a1", "a2", "b"]),
            ("Case", "y", ["a2", "b", "nameless"]),
            ("Case", "deleted", ["b"]),
        ],
        "object_type string, record_id string, user_ids array<string>",
    )
    users = [("a1", "ann"), ("a2", "ann"), ("b", "bo"), ("nameless", None)]
    records_df = spark.sql(
        "SELECT 'Case' AS object_type, explode(array('x', 'y')) AS record_id, 5.00 AS amount"
    )

    totals_df = login_totals(
        lists_df,
        spark.createDataFrame(users, "user_id string, login string"),
        records_df,
    )

    assert_rows(totals_df, [("ann", "Case", 2, 10), ("bo", "Case", 2, 10)])
