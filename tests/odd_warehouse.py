"""Generate a small random warehouse that has unique keys but violates every other data quality assumption.

All names, logins, passwords and malformed text are synthetic test data.
"""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

TEXTS = [
    None,
    "",
    " ",
    "plain",
    " padded ",
    'say "hi"',
    "a,b",
    "two\nlines",
    "cr\rlf\r\n",
    "back\\",
    "é",
    "😀",
    "～",
]
FLAGS = ["true", "true", "true", "false", "TRUE", "", None]
TYPES = ["Account", "Account", "Case", "Case", "Lead", "a/b: c", ""]
USERS = [f"u{n}" for n in range(40)] + [" ", "", "both", 'u"q,', "U1", "😀", "～"]
ROLES = [f"r{n}" for n in range(24)] + ["", "u3"]
GROUPS = [f"g{n}" for n in range(40)] + ["both"]
RECORDS = [f"x{n}" for n in range(50)] + ["", "X1", "x\n,"]
LOGINS = [f"p{n}@example.com" for n in range(24)] + [
    "P1@example.com",
    " p2@example.com",
    "sync.bot@example.com",
]
BAD_LOGINS = [
    None,
    "",
    "nobody",
    "a@b",
    "a@b.c\n",
    "a\v@b.c",
    "É@example.com",
    "é@example.com",
]
TENANTS = ["main", "main", "main", "t1", "t2", "t3", "t4"]
VALUES = {
    "territory": ["north", "south", "east", "North", "", "we[s]t", "a,b", "😀", "～"],
    "product_line": ["tools", "toys", "north"],
    "team": ["g1", "g2", "g3", "u1"],
    "owner": USERS,
}
EDGE_CASE_LINES = [
    None,
    "",
    " ",
    ",",
    '""',
    '"open',
    'a"b,c',
    '"a"b',
    "bare\nbreak",
    "end\r",
]


def generate_edge_case_tables(seed):
    """Return the rows of every warehouse table as lists of dicts, keyed by table name."""
    rng = random.Random(seed)
    return {
        **_generate_sharing_model(rng),
        "record_shares": _generate_shares(rng),
        "record_versions": _generate_versions(rng),
        **_service(rng),
        "user_feed": _generate_user_feed(rng),
        "filter_grants": _generate_grants(rng),
        "staged_lines": _generate_upload_lines(rng),
        "sharing_changes": _generate_sharing_changes(rng),
    }


def _random_array(rng, values, max_size):
    return rng.choice(
        [None, [], *[rng.choices(values, k=rng.randint(1, max_size))] * 4]
    )


def _random_parent_id(rng, ids, index):
    """Pick a parent ID: usually a recent one (deep trees), sometimes any ID (cycles) or a null, blank or unknown one."""
    if index and rng.random() < 0.75:
        return rng.choice(ids[max(index - 3, 0) : index])
    return rng.choice(
        [
            None,
            "",
            "\t",
            "gone",
            ids[index],
            rng.choice(ids),
            rng.choice(ids[index : index + 4]),
        ]
    )


def _random_timestamp(rng):
    day = datetime(2024, 1, 1, tzinfo=UTC) + timedelta(
        days=rng.choice([-70, -1, 0, 30, 55, 59, 60, 69, 83, 84, 90, 91])
    )
    return day + timedelta(seconds=rng.choice([0, 0, 0.5, 9000, 86399.999999]))


def _generate_sharing_changes(rng):
    groups = [*GROUPS[:12], "gone", None]
    members = [*USERS[:6], *GROUPS[:3], None]
    ids_by_change_type = {
        "share_deleted": ([*(f"h{n}" for n in range(200)), None], [None]),
        "role_changed": ([*USERS[:12], "gone", None], [*ROLES, "gone", None]),
        "member_joined": (groups, members),
        "member_left": (groups, members),
        None: (USERS, ROLES),
    }
    return [
        {
            "change_id": change_id,
            "changed_at": _random_timestamp(rng),
            "change_type": change_type,
            "subject_id": rng.choice(ids_by_change_type[change_type][0]),
            "target_id": rng.choice(ids_by_change_type[change_type][1]),
        }
        for change_id, change_type in enumerate(
            rng.choices(list(ids_by_change_type), k=200)
        )
    ]


def _generate_sharing_model(rng):
    profiles = ["p0", "p1", "p2", "p3", "p4", "p5", None]
    users = [
        {
            "user_id": user,
            "login": rng.choice(LOGINS + BAD_LOGINS),
            "display_name": rng.choice(TEXTS),
            "manager_id": _random_parent_id(rng, USERS, index),
            "other_manager_ids": rng.choice(
                [
                    None,
                    None,
                    [],
                    _random_array(
                        rng, [_random_parent_id(rng, USERS, index), None, " "], 3
                    ),
                ]
            ),
            "role_id": rng.choice([*ROLES, None, None, "gone", "gone"]),
            "profile_id": rng.choice(profiles + ["p6"] * 6),
            "is_active": rng.choice([*FLAGS, "true", "true"]),
        }
        for index, user in enumerate(USERS)
    ]
    roles = [
        {
            "role_id": role,
            "parent_role_id": _random_parent_id(rng, ROLES, index),
            "display_name": rng.choice(TEXTS),
            "portal_type": rng.choice(["None", "None", "Standard", "Partner", None]),
        }
        for index, role in enumerate(ROLES)
    ]
    group_types = [
        "Role",
        "RoleAndSubordinates",
        *["RoleAndSubordinatesInternal"] * 2,
        "Regular",
        "Queue",
        "role",
        None,
    ]
    groups = [
        {
            "group_id": group,
            "group_type": rng.choice(group_types),
            "related_id": rng.choice([*ROLES, None, "gone", "nowhere"]),
            "includes_bosses": rng.choice([*FLAGS, None, None]),
            "member_ids": _random_array(
                rng, [*USERS, *GROUPS, *GROUPS, None, "gone", "both"], 4
            ),
        }
        for group in GROUPS
    ]
    object_permissions = [
        None,
        *(
            {"object_type": object_type, "view_all": flag}
            for object_type in [*TYPES, None, "Task"]
            for flag in FLAGS
        ),
    ]
    permission_sets = [
        {
            "permission_set_id": f"s{n}",
            "profile_id": rng.choice(profiles),
            "display_name": "a set",
            "object_permissions": _random_array(rng, object_permissions, 3),
        }
        for n in range(10)
    ]
    return {
        "crm_users": users,
        "crm_roles": roles,
        "crm_groups": groups,
        "permission_sets": permission_sets,
    }


def _generate_shares(rng):
    shares = [
        {
            "share_id": f"h{n}",
            "object_type": rng.choice([*TYPES, "Account", "Unrecorded"]),
            "record_id": rng.choice([*RECORDS, *["x1"] * 10, "missing"]),
            "principal_id": rng.choice([*USERS, *GROUPS, None, "gone"]),
            "access_level": rng.choice(["Read", "Edit", None]),
            "row_cause": rng.choice(["Manual", "manual", "Rule", "Owner", None]),
            "created_at": _random_timestamp(rng),
        }
        for n in range(400)
    ]
    return shares + rng.sample(shares, 20)


def _generate_versions(rng):
    versions = []
    for delivery_id in rng.sample(range(-20, 1000), 300):
        modified_at = _random_timestamp(rng)
        versions.append(
            {
                "delivery_id": delivery_id,
                "arrived_at": modified_at
                + timedelta(seconds=rng.choice([-0.5, 0, 1, 60, 86400, 500_000])),
                "record_id": rng.choice([*RECORDS, *["x1"] * 20]),
                "object_type": rng.choice(TYPES),
                "system_modstamp": modified_at,
                "is_deleted": rng.choice([*FLAGS, *["false"] * 8]),
                "owner_id": rng.choice([*USERS, None, "g1"]),
                "modified_by_id": rng.choice([*USERS, None, "gone"]),
                "record_name": rng.choice(TEXTS),
                "territory": rng.choice([*VALUES["territory"], None]),
                "product_line": rng.choice([*VALUES["product_line"], None]),
                "stage": rng.choice(["New", "Won", "", None]),
                "amount": rng.choice(
                    [
                        None,
                        Decimal("0"),
                        Decimal("-0.05"),
                        Decimal("1250"),
                        Decimal("999999999999.99"),
                    ]
                ),
                "close_date": rng.choice([None, date(2024, 2, 29), date(1999, 12, 31)]),
                "description": rng.choice([*TEXTS, '"long", ' * 3000]),
            }
        )
    return versions


def _random_profile(rng):
    return {
        field: rng.choice([None, "", "one", "one", "two\r\n"])
        for field in ("first_name", "last_name", "email", "sso_provider")
    }


def _service(rng):
    elements = [
        {
            "element_uri": f"/el/{label}/{n}",
            "label_name": label,
            "attribute_uri": f"/attr/{label}{rng.choice(['', '', '2'])}",
            "display_value": rng.choice([*values, None, "/el/team/1"]),
        }
        for label, values in VALUES.items()
        for n in range(len(values) + 4)
    ]
    bodies = [
        None,
        "",
        "TRUE",
        "TRUE",
        "FALSE",
        "[]",
        "[[/el/team/1]] [/el/team/2",
        "[/el/territory/1][/el/territory/1]]",
    ]
    bodies += [f"[/attr/territory] IN ([/el/territory/{n}])" for n in range(12)]
    accounts = [f"/account/{n}" for n in range(20)]
    objects = []
    for object_id in range(160):
        tenant = rng.choice(TENANTS[:5])
        objects.append(
            {
                "uri": f"/{tenant}/obj/{object_id}",
                "tenant_id": tenant,
                "object_type": rng.choice(
                    [
                        "report",
                        "dashboard",
                        "metric",
                        *["user_filter", "variable_filter"] * 2,
                    ]
                ),
                **{field: rng.choice(TEXTS) for field in ("title", "summary", "tags")},
                "tabs": _random_array(rng, ["tab", "", None], 3),
                "body": rng.choice(bodies),
                "variable_id": rng.choice(
                    ["var_reach", "var_reach", "var_other", None]
                ),
                "related_uri": rng.choice([*accounts, None]),
            }
        )
    uris = [entry["uri"] for entry in objects]
    cursors = [
        "2024-03-01T00:00:00Z",
        "2024-03-10T02:30:00Z",
        "2024-02-30T00:00:00Z",
        "2024-03-01",
        "2025-01-01T00:00:00Z",
        None,
    ]
    settings_by_uri = {
        f"/main/metadata/cursor_{object_type}": rng.choice(cursors)
        for object_type in TYPES[:-1]
    }
    settings_by_uri |= {
        f"/{tenant}/metadata/custom_id": rng.choice(
            ["c1", "c1", "c2", "", "unused", None]
        )
        for tenant in TENANTS[:-1]
    }
    objects += [
        {
            "uri": uri,
            "tenant_id": uri.split("/")[1],
            "object_type": "setting",
            "body": body,
        }
        for uri, body in settings_by_uri.items()
    ]
    users = [
        {
            "login": login,
            "realm": realm,
            "user_uri": rng.choice(accounts),
            **_random_profile(rng),
            "role_name": rng.choice(["admin", "viewer", None]),
            "filter_uris": _random_array(rng, [*uris, None, "gone"], 12),
        }
        for login in LOGINS + BAD_LOGINS[1:]
        for realm in ["directory", *TENANTS[2:]]
        if rng.random() < 0.55
    ]
    return {
        "label_elements": elements,
        "service_objects": objects,
        "service_users": users,
    }


def _generate_user_feed(rng):
    return [
        {
            "line_id": line_id,
            "tenant_id": rng.choice([*TENANTS[:-1], None, "directory", "gone"]),
            "customer_code": rng.choice(["c1", "c2", "c3", "", None]),
            "login": rng.choice(LOGINS + BAD_LOGINS),
            **_random_profile(rng),
            "initial_password": "made-up",
            "role_name": rng.choice(["admin", "viewer", "", None]),
        }
        for line_id in rng.sample(range(-20, 500), 120)
    ]


def _generate_grants(rng):
    rows = [
        {
            "login": rng.choice(LOGINS + BAD_LOGINS),
            **{
                label: rng.choice([None, rng.choice([*VALUES[label], "typo"])])
                for label in ("territory", "product_line", "team")
            },
        }
        for _ in range(70)
    ]
    return rows + rows[:5]


def _line(rng, cells):
    def format_csv_cell(cell):
        if cell is None:
            return ""
        skip_quoting = cell and not set(cell) & set('",\r\n') and rng.random() < 0.8
        return cell if skip_quoting else '"' + cell.replace('"', '""') + '"'

    return (
        rng.choice(EDGE_CASE_LINES)
        if rng.random() < 0.12
        else ",".join(map(format_csv_cell, cells))
    )


def _generate_file_with_header(rng, values_by_column):
    header = rng.sample(
        list(values_by_column), len(values_by_column) - rng.choice([0, 0, 1])
    ) + rng.choices([*values_by_column, "Extra", None], k=2)
    rows = [
        [rng.choice(values_by_column.get(name, TEXTS)) for name in header] + ["more"]
        for _ in range(40)
    ]
    return [header, *(row[: rng.choice([2, 9, 9, 9, 9])] for row in rows)]


def _generate_upload_lines(rng):
    def sample_values(label):
        return rng.choices([*VALUES.get(label, []), None, "typo"], k=rng.randint(0, 3))

    def generate_grant_row(label):
        return [rng.choice(LOGINS + BAD_LOGINS), label, *sample_values(label)]

    object_ids = [*map(str, range(160)), " 7 ", "\t8", "", None, "x"]
    edit_values = {
        "type": ["report"] * 4 + ["Report", None],
        "uri": [f"/main/obj/{n}" for n in range(60)] + [None],
    }
    edit_values |= dict.fromkeys(("title", "summary", "tags"), TEXTS)
    deal_values = {
        "Id": ["d1"] * 12 + TEXTS[:8],
        "Amount": ["-1.5", "007", "999999999999.99", None] * 5
        + [
            "",
            "1.234",
            "1e3",
            " 1",
            "+1",
            "1.",
            "１",
            "1" * 13,
        ],
        "CloseDate": ["2024-02-29", None] * 8
        + ["2023-02-29", "2024-1-5", "2024-01-05 ", "", "0000-01-01"],
        "Seats": ["0", "999999999", None] * 5 + ["-1", "1234567890", "1\n", ""],
        "IsWon": ["true", "false", None] * 3 + ["TRUE", "1", ""],
    }
    files = {}
    for file_index in range(3):
        files["territory_grants", file_index] = [
            [rng.choice(LOGINS + BAD_LOGINS), *sample_values("territory")]
            for _ in range(12)
        ]
        files["variable_grants", file_index] = [
            generate_grant_row(rng.choice([*VALUES, "territory", "other", "", None]))
            for _ in range(20)
        ]
        files["export_requests", file_index] = [
            [rng.choice([*TENANTS, None]), *rng.choices(object_ids, k=12)]
            for _ in range(10)
        ]
        files["catalog_edits", file_index] = _generate_file_with_header(
            rng, edit_values
        )
        files["deals", file_index] = _generate_file_with_header(rng, deal_values)
    lines = [
        (folder, f"{folder}-{file_index}.csv", _line(rng, row))
        for (folder, file_index), rows in files.items()
        for row in rows
    ]
    return [
        {"line_id": line_id, "folder": folder, "file_name": name, "line_text": text}
        for line_id, (folder, name, text) in rng.sample(
            list(enumerate(lines)), len(lines)
        )
    ]
