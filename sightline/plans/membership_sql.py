"""SQL equivalents of the queries in ``membership``."""

import string

from sightline.plans.common_sql import LIVE, TOTAL_AMOUNT, WHITE_SPACE
from sightline.plans.hierarchy_sql import LINE_CLOSURE
from sightline.plans.visibility_sql import VISIBILITY

_LOGIN_PART_PATTERN = f"[^@{WHITE_SPACE}]+"
IS_VALID_LOGIN = rf"regexp_full_match(login, '{_LOGIN_PART_PATTERN}@{_LOGIN_PART_PATTERN}\.{_LOGIN_PART_PATTERN}')"

VALID_ROWS = f"""valid_rows AS (
    SELECT * REPLACE (coalesce(email, login) AS email) FROM user_feed WHERE {IS_VALID_LOGIN}
)"""

# Requires the CTEs `routed` (valid rows with their target tenant) and `synced` (IDs of the tenants to sync).
MEMBER_PLAN = """member_plan AS (
    SELECT tenant_id, login,
           CASE WHEN old.login IS NULL THEN 'add'
                WHEN new.login IS NULL THEN if(old.login = 'sync.bot@example.com', 'keep', 'remove')
                WHEN new.role_name IS NOT NULL AND new.role_name IS DISTINCT FROM old.role_name THEN 'update'
                ELSE 'keep' END AS action,
           coalesce(new.role_name, old.role_name) AS role_name
    FROM (FROM routed QUALIFY line_id = max(line_id) OVER (PARTITION BY tenant_id, login)) new
    FULL JOIN (SELECT realm AS tenant_id, * FROM service_users WHERE realm IN (FROM synced)) old
        USING (tenant_id, login)
)"""

MAIN_TENANT_PLAN = f"""{VALID_ROWS},
routed AS (FROM valid_rows WHERE tenant_id = 'main'),
synced AS (SELECT 'main'),
{MEMBER_PLAN}"""

NORMALIZE_USER_FEED = f"""
SELECT line_id, tenant_id, login, first_name, last_name, coalesce(email, login) AS email, role_name,
       sso_provider, 'corp' AS directory_name,
       CASE WHEN login IS NULL THEN 'missing_login' WHEN NOT {IS_VALID_LOGIN} THEN 'bad_login' END AS problem
FROM user_feed
"""

KNOWN_USERS = """
SELECT login, user_uri, first_name, last_name, email, realm AS source,
       bool_or(realm = 'main') OVER (PARTITION BY login) AS is_member
FROM service_users WHERE realm IN ('directory', 'main')
QUALIFY row_number() OVER (PARTITION BY login ORDER BY realm = 'directory' DESC) = 1
"""

_MEMBERSHIP_JOIN_CONDITION = " AND ".join(
    f"d.{name} IS NOT DISTINCT FROM s.{name}"
    for name in ("tenant_id", "login", "role_name")
)

MEMBERSHIP_ROW_DIFF = f"""
WITH desired AS (SELECT tenant_id, login, role_name FROM user_feed),
stored AS (SELECT realm AS tenant_id, login, role_name FROM service_users WHERE realm <> 'directory')
SELECT 'create' AS action, * FROM desired d ANTI JOIN stored s ON {_MEMBERSHIP_JOIN_CONDITION}
UNION ALL SELECT 'delete', * FROM stored s ANTI JOIN desired d ON {_MEMBERSHIP_JOIN_CONDITION}
"""

_NORMALIZED_LOGIN = f"translate(trim(login, ' '), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"

LEAVER_ACCESS_AUDIT = f"""
WITH RECURSIVE {LINE_CLOSURE},
leavers AS (
    SELECT {_NORMALIZED_LOGIN} AS person, min(user_id) AS user_id FROM crm_users
    GROUP BY person HAVING count(*) FILTER (is_active = 'true') = 0
),
nearest_active AS (
    SELECT node AS user_id, arg_min(ancestor, len(path)) AS reviewer_id
    FROM line_closure JOIN crm_users ON user_id = ancestor WHERE is_active = 'true' GROUP BY node
)
SELECT realm AS tenant_id, login, role_name, user_id, reviewer_id
FROM service_users JOIN leavers ON person = {_NORMALIZED_LOGIN} LEFT JOIN nearest_active USING (user_id)
WHERE realm <> 'directory'
"""

NIGHTLY_TENANT_REFRESH = f"""
WITH RECURSIVE {LIVE}, {VISIBILITY}, {MAIN_TENANT_PLAN},
seen AS (SELECT DISTINCT login, object_type, record_id FROM visibility JOIN crm_users USING (user_id))
SELECT login, object_type, role_name, count(*) AS records, {TOTAL_AMOUNT}
FROM member_plan JOIN seen USING (login) JOIN live USING (object_type, record_id)
WHERE action <> 'remove' GROUP BY login, object_type, role_name
"""
