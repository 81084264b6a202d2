"""SQL equivalents of the queries in ``visibility``. These fully expand every principal into its users."""

from sightline.plans.common_sql import utc

_GROUPS = """role_groups AS (
    SELECT * FROM crm_groups WHERE group_type IN ('Role', 'RoleAndSubordinates', 'RoleAndSubordinatesInternal')
),
listed AS (
    SELECT group_id, unnest(member_ids) AS member_id FROM crm_groups ANTI JOIN role_groups USING (group_id)
),
nesting AS (
    SELECT l.group_id, member_id, g.includes_bosses
    FROM listed l JOIN crm_groups g ON g.group_id = member_id
    WHERE member_id NOT IN (SELECT user_id FROM crm_users)
),
walk(top_group_id, group_id, flag) AS (
    SELECT group_id, group_id, includes_bosses FROM crm_groups
    UNION
    SELECT top_group_id, member_id, coalesce(flag, includes_bosses) FROM walk JOIN nesting USING (group_id)
)"""

_ROLES = """roles_above(role_id, above_id) AS (
    SELECT role_id, parent_role_id FROM crm_roles
    UNION
    SELECT a.role_id, r.parent_role_id FROM roles_above a JOIN crm_roles r ON r.role_id = a.above_id
),
bosses AS (SELECT a.role_id, u.user_id AS boss_id FROM roles_above a JOIN crm_users u ON u.role_id = above_id),
active AS (SELECT * FROM crm_users WHERE is_active = 'true')"""

_GROUP_USERS = f"""{_GROUPS}, {_ROLES},
internal AS (SELECT role_id FROM crm_roles WHERE portal_type IN ('None', 'Standard')),
subtree_holders AS (
    SELECT role_id AS related_id, user_id, role_id FROM crm_users
    UNION SELECT above_id, user_id, role_id FROM crm_users JOIN roles_above USING (role_id)
),
role_holders AS (
    SELECT group_id, user_id, role_id, group_type FROM role_groups JOIN subtree_holders USING (related_id)
    WHERE related_id IN (SELECT role_id FROM crm_users) AND CASE group_type
        WHEN 'Role' THEN role_id = related_id
        WHEN 'RoleAndSubordinates' THEN true
        ELSE role_id IN (FROM internal) AND related_id IN (FROM internal) END
),
group_members AS (
    SELECT top_group_id, user_id, role_id, flag = 'true' AS brings_bosses
    FROM walk JOIN role_holders USING (group_id)
    UNION
    SELECT top_group_id, user_id, role_id, flag = 'true' OR flag IS NULL
    FROM walk JOIN listed USING (group_id) JOIN crm_users ON user_id = member_id
),
group_users AS (
    SELECT top_group_id AS group_id, user_id, bool_and(as_boss) AS only_as_boss FROM (
        SELECT top_group_id, user_id, false AS as_boss FROM group_members
        UNION ALL
        SELECT top_group_id, boss_id, true
        FROM (SELECT DISTINCT top_group_id, role_id FROM group_members WHERE brings_bosses)
        JOIN bosses USING (role_id)
    ) GROUP BY ALL
)"""

_VIEW_ALL = """viewers AS (
    SELECT DISTINCT entry.object_type, user_id, profile_id
    FROM (SELECT profile_id, unnest(object_permissions) AS entry FROM permission_sets)
    JOIN crm_users USING (profile_id)
    WHERE is_active = 'true' AND entry.view_all = 'true' AND entry.object_type IS NOT NULL
),
view_all AS (
    SELECT DISTINCT object_type, user_id, record_id FROM viewers JOIN record_versions USING (object_type)
)"""

VISIBILITY = f"""{_GROUP_USERS}, {_VIEW_ALL},
reached AS (
    SELECT * FROM (
        SELECT user_id AS principal_id, user_id FROM crm_users
        UNION SELECT user_id, boss_id FROM crm_users JOIN bosses USING (role_id)
        UNION SELECT group_id, user_id FROM group_users WHERE group_id NOT IN (SELECT user_id FROM crm_users)
    ) SEMI JOIN active USING (user_id)
),
shared AS (SELECT * FROM (SELECT DISTINCT * FROM record_shares) JOIN reached USING (principal_id)),
granted AS (
    SELECT object_type, user_id, record_id, share_id, created_at FROM shared
    UNION ALL SELECT *, NULL, NULL FROM view_all
),
visibility AS (SELECT DISTINCT object_type, user_id, record_id FROM granted)"""

RECORD_VISIBILITY = f"WITH RECURSIVE {VISIBILITY} SELECT * FROM visibility"

VISIBLE_RECORD_COUNTS = f"""
WITH RECURSIVE {VISIBILITY} SELECT user_id, count(*) AS visible_records FROM visibility GROUP BY ALL
"""

VISIBILITY_EXPLAINED = f"""
WITH RECURSIVE {VISIBILITY}
SELECT object_type, user_id, record_id,
       coalesce(list_sort(list(share_id) FILTER (share_id IS NOT NULL)), []) AS share_ids,
       bool_or(share_id IS NULL) AS by_view_all
FROM granted GROUP BY object_type, user_id, record_id
"""

SHARE_REMOVAL_IMPACT = f"""
WITH RECURSIVE {VISIBILITY},
ways AS (SELECT *, count(*) OVER (PARTITION BY object_type, user_id, record_id) AS ways FROM granted)
SELECT share_id, count(user_id) AS users_reached, count(user_id) FILTER (ways = 1) AS users_losing
FROM (SELECT DISTINCT share_id FROM record_shares) LEFT JOIN ways USING (share_id) GROUP BY share_id
"""

VISIBILITY_REFRESH = f"""
WITH RECURSIVE {VISIBILITY}
SELECT object_type, user_id, record_id, {utc("min(created_at)")} AS gained_at
FROM granted GROUP BY object_type, user_id, record_id
HAVING count(share_id) = count(*) AND gained_at >= TIMESTAMP '2024-03-01'
"""

USER_SHARE_ACCESS = f"""
WITH RECURSIVE {_ROLES},
reached AS (
    SELECT user_id AS principal_id, user_id FROM crm_users
    UNION SELECT user_id, boss_id FROM crm_users JOIN bosses USING (role_id)
)
SELECT object_type, record_id, user_id, bool_or(user_id = principal_id) AS is_direct
FROM record_shares JOIN reached USING (principal_id) SEMI JOIN active USING (user_id) GROUP BY ALL
"""

CLASSIFY_SHARE_PRINCIPALS = """
SELECT principal_id,
       CASE WHEN principal_id IN (SELECT user_id FROM crm_users) THEN 'user'
            WHEN principal_id IN (SELECT group_id FROM crm_groups) THEN 'group' ELSE 'unknown' END AS kind,
       count(DISTINCT share_id) AS shares, count(DISTINCT record_id) AS records
FROM record_shares GROUP BY principal_id
"""

ROLE_GROUP_HOLDERS = f"WITH RECURSIVE {_GROUP_USERS} SELECT group_id, user_id, group_type FROM role_holders"

GROUP_LISTED_MEMBERS = f"""
WITH RECURSIVE {_GROUPS}
SELECT DISTINCT group_id, member_id,
       CASE WHEN member_id IN (SELECT user_id FROM crm_users) THEN 'user'
            WHEN member_id IN (SELECT group_id FROM crm_groups) THEN 'group' ELSE 'unknown' END AS kind
FROM listed
"""

NESTED_GROUP_WALK = f"WITH RECURSIVE {_GROUPS} SELECT top_group_id, group_id, flag AS includes_bosses FROM walk"

GROUP_EFFECTIVE_USERS = f"WITH RECURSIVE {_GROUP_USERS} SELECT * FROM group_users"

VIEW_ALL_USERS = f"WITH {_VIEW_ALL} SELECT * FROM viewers"

VIEW_ALL_PAIRS = f"WITH {_VIEW_ALL} SELECT * FROM view_all"

SHARING_MODEL_AUDIT = f"""
WITH RECURSIVE {_GROUPS}
SELECT user_id AS subject_id, 'unknown_role' AS problem
FROM crm_users ANTI JOIN crm_roles USING (role_id) WHERE role_id IS NOT NULL
UNION SELECT group_id, 'unknown_related_role' FROM role_groups ANTI JOIN crm_roles ON role_id = related_id
UNION SELECT group_id, 'vacant_role' FROM role_groups
      WHERE related_id IN (SELECT role_id FROM crm_roles EXCEPT SELECT role_id FROM crm_users)
UNION SELECT group_id, 'ignored_members' FROM role_groups WHERE len(member_ids) > 0
UNION SELECT group_id, 'unknown_member' FROM listed
      ANTI JOIN (SELECT user_id AS member_id FROM crm_users UNION SELECT group_id FROM crm_groups)
      USING (member_id)
UNION SELECT top_group_id, 'cycle' FROM walk JOIN nesting USING (group_id) WHERE member_id = top_group_id
"""

_LAST_CHANGE = "ORDER BY changed_at DESC, change_id DESC) = 1"

VISIBILITY_REVOCATION = f"""
WITH moves AS (
    FROM sharing_changes WHERE change_type = 'role_changed'
    QUALIFY row_number() OVER (PARTITION BY subject_id {_LAST_CHANGE}
),
memberships AS (
    SELECT subject_id, list(target_id) AS named, list(target_id) FILTER (change_type = 'member_joined') AS joined
    FROM (
        FROM sharing_changes WHERE change_type IN ('member_joined', 'member_left') AND target_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY subject_id, target_id {_LAST_CHANGE}
    ) GROUP BY ALL
),
users_after AS (
    SELECT u.* REPLACE (if(change_id IS NULL, role_id, target_id) AS role_id)
    FROM crm_users u LEFT JOIN moves ON subject_id = user_id
),
groups_after AS (
    SELECT g.* REPLACE (
        list_concat([id FOR id IN member_ids IF list_contains(named, id) IS NOT TRUE], joined) AS member_ids
    ) FROM crm_groups g LEFT JOIN memberships ON subject_id = group_id
),
shares_after AS (
    FROM record_shares ANTI JOIN (FROM sharing_changes WHERE change_type = 'share_deleted') ON subject_id = share_id
)
FROM ({RECORD_VISIBILITY})
EXCEPT
FROM (
    WITH crm_users AS (FROM users_after), crm_groups AS (FROM groups_after), record_shares AS (FROM shares_after)
    FROM ({RECORD_VISIBILITY})
)
"""
