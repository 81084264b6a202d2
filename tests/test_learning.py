"""Tests that role mining and grant anomaly scoring recover known patterns from noisy synthetic data."""

import math
import random
from collections import Counter, defaultdict

import pytest

from sightline.plans.filters import unusual_grant_scores
from sightline.plans.visibility import role_mining
from sightline.sources.warehouse import read_table
from tests.support import collect_rows, write_warehouse


def mined_groups(spark, warehouse):
    groups = defaultdict(list)
    for row in role_mining(spark, warehouse).collect():
        groups[row.candidate_group].append(row)
    return list(groups.values())


def test_role_mining_recovers_synthetic_teams(spark, tmp_path):
    rng = random.Random(5)
    users = [f"u{n}" for n in rng.sample(range(1000), 400)]
    teams = [users[:130], users[130:150], users[150:158], users[158:161]]
    grants = [(user, "seen by all") for user in users]
    grants += [
        (user, f"noise{rng.randrange(20_000)}") for user in users for _ in range(6)
    ]
    for team_id, members in enumerate(teams):
        grants += [
            (user, f"team{team_id}-{n}")
            for user in members
            for n in range(20)
            if rng.random() < 0.92
        ]
    warehouse = write_warehouse(
        tmp_path,
        crm_users=[{"user_id": user} for user in users],
        record_shares=[
            {"object_type": "Case", "record_id": record, "principal_id": user}
            for user, record in grants
        ],
    )

    mined_teams = {
        frozenset(row.user_id for row in group)
        for group in mined_groups(spark, warehouse)
    }

    assert mined_teams == set(map(frozenset, teams))


@pytest.mark.parametrize(("presence", "least_found"), [(1.0, 20), (0.9, 19)])
def test_role_mining_tolerates_non_members_with_few_shares(
    spark, tmp_path, presence, least_found
):
    rng = random.Random(7)
    teams = [[f"member{team_id}-{n}" for n in range(10)] for team_id in range(20)]
    grants = []
    for team_id, members in enumerate(teams):
        for n in range(20):
            grantees = [user for user in members if rng.random() < presence]
            grants += [
                (user, f"{team_id}-{n}")
                for user in (
                    *grantees,
                    f"out{team_id}-{n}",
                    f"out{team_id}-{(n + 1) % 20}",
                )
            ]
    warehouse = write_warehouse(
        tmp_path,
        crm_users=[{"user_id": user} for user in dict(grants)],
        record_shares=[
            {"record_id": record, "principal_id": user} for user, record in grants
        ],
    )

    mined_teams = {
        frozenset(row.user_id for row in group)
        for group in mined_groups(spark, warehouse)
    }

    assert len(mined_teams & set(map(frozenset, teams))) >= least_found


def test_role_mining_tolerates_overlapping_membership_and_owner_shares(spark, tmp_path):
    teams = {name: [f"{name}{n}" for n in range(8)] for name in ("east", "west")}
    grants = [
        (user, f"{name}-{n}")
        for name in teams
        for user in [*teams[name], "both"]
        for n in range(10)
    ]
    owner_shares = [
        {"record_id": f"own-{n}", "principal_id": "east0", "row_cause": "Owner"}
        for n in range(200)
    ]
    warehouse = write_warehouse(
        tmp_path,
        crm_users=[{"user_id": user} for user in dict(grants)],
        record_shares=[
            {"record_id": record, "principal_id": user} for user, record in grants
        ]
        + owner_shares,
    )

    mined_teams = {
        frozenset(row.user_id for row in group) - {"both"}
        for group in mined_groups(spark, warehouse)
    }

    assert mined_teams == set(map(frozenset, teams.values()))


def test_role_mining_reports_exact_savings(spark, warehouse):
    records_by_user = defaultdict(set)
    shares_df = read_table(spark, warehouse, "record_shares").filter(
        "row_cause IS DISTINCT FROM 'Owner'"
    )
    for user, *record in collect_rows(
        shares_df.select("principal_id", "object_type", "record_id")
    ):
        records_by_user[user].add(tuple(record))

    for group in mined_groups(spark, warehouse):
        grantee_counts = Counter(
            record for row in group for record in records_by_user[row.user_id]
        )
        common_records = {
            record
            for record, count in grantee_counts.items()
            if count >= max(0.75 * len(group), 2)
        }
        for row in group:
            assert (row.group_size, row.group_records) == (
                len(group),
                len(common_records),
            )
            assert (row.shares_replaced, row.access_added) == (
                len(common_records & records_by_user[row.user_id]),
                len(common_records - records_by_user[row.user_id]),
            )
            assert (
                row.shares_saved
                == sum(grantee_counts[record] - 1 for record in common_records)
                > 0
            )


def test_grants_unusual_for_role_score_highest(spark, tmp_path):
    rng = random.Random(9)
    role_by_login = {f"p{n}": n % 12 for n in range(120)}
    typical = {
        (login, f"area{role}-{n}")
        for login, role in role_by_login.items()
        for n in rng.sample(range(4), 3)
    }
    anomalous = {
        ("p1", "area7-0"),
        ("p2", "area9-1"),
        ("p3", "nowhere"),
        ("sees all", None),
    }
    warehouse = write_warehouse(
        tmp_path,
        crm_roles=[
            {"role_id": f"r{n}", "parent_role_id": f"department{n // 4}"}
            for n in range(12)
        ],
        crm_users=[
            {"user_id": login, "login": login, "role_id": f"r{n}"}
            for login, n in (role_by_login | {"sees all": 0}).items()
        ],
        filter_grants=[
            {"login": login, "territory": value} for login, value in typical | anomalous
        ],
    )

    scores_df = (
        unusual_grant_scores(spark, warehouse)
        .filter("label_name = 'territory'")
        .select("login", "value", "score")
    )
    scores = {(login, value): score for login, value, score in collect_rows(scores_df)}

    assert scores.keys() == typical | anomalous
    assert (
        min(scores[grant] for grant in anomalous)
        > max(scores[grant] for grant in typical) + 3
    )
    assert sum(scores[grant] for grant in typical) / len(typical) == pytest.approx(
        math.log2(4), abs=0.2
    )


def test_every_grant_gets_one_finite_score(spark, warehouse):
    expected = set()
    for label in ("territory", "product_line", "team"):
        rows = set(
            collect_rows(
                read_table(spark, warehouse, "filter_grants")
                .select("login", label)
                .dropna(subset="login")
            )
        )
        restricted = {login for login, value in rows if value is not None}
        expected |= {
            (login, label, value)
            for login, value in rows
            if value is not None or login not in restricted
        }

    scored_rows = unusual_grant_scores(spark, warehouse).collect()

    assert Counter(
        (row.login, row.label_name, row.value) for row in scored_rows
    ) == Counter(expected)
    grant_counts = Counter(
        (row.role_id, row.label_name, row.value)
        for row in scored_rows
        if row.role_id is not None
    )
    for row in scored_rows:
        assert 0 <= row.score < math.inf
        assert (
            row.peers_with_grant
            == max(grant_counts[row.role_id, row.label_name, row.value] - 1, 0)
            <= row.peer_grants
        )
