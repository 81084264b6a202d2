"""SQL equivalents of the queries in ``filters``."""

from sightline.plans.common_sql import LIVE, PARSED_LINES, TOTAL_AMOUNT
from sightline.plans.hierarchy_sql import LINE_CLOSURE
from sightline.plans.membership_sql import IS_VALID_LOGIN, KNOWN_USERS
from sightline.plans.visibility_sql import VISIBILITY

COLUMN_GRANTS = """grants AS (
    SELECT * FROM (
        SELECT login, 'territory' AS label_name, territory AS value, false AS bridged FROM filter_grants
        UNION SELECT login, 'product_line', product_line, false FROM filter_grants
        UNION SELECT login, 'team', team, true FROM filter_grants
    ) WHERE login IS NOT NULL
)"""

COMPILED = f"""dictionary AS (
    SELECT label_name, display_value AS value, max(element_uri) AS element_uri FROM label_elements GROUP BY ALL
),
resolved AS (
    SELECT login, label_name, bridged, count(value) = 0 AS allow_all,
           list_sort(list_distinct(list(element_uri))) AS element_uris,
           count(DISTINCT value) FILTER (element_uri IS NULL) AS unresolved
    FROM grants LEFT JOIN dictionary USING (label_name, value) GROUP BY login, label_name, bridged
),
compiled AS (
    SELECT login, label_name, user_uri, allow_all, element_uris, unresolved,
           '[' || attribute_uri || '] IN ([' || array_to_string(element_uris, '], [') || '])' AS in_list,
           CASE WHEN allow_all THEN 'TRUE'
                WHEN len(element_uris) = 0 THEN 'FALSE'
                WHEN bridged THEN '(' || in_list || ') OVER [share] TO [record]'
                ELSE in_list END AS expression
    FROM resolved
    LEFT JOIN (SELECT label_name, min(attribute_uri) AS attribute_uri FROM label_elements GROUP BY ALL)
        USING (label_name)
    LEFT JOIN ({KNOWN_USERS}) USING (login)
)"""

_STORED_FILTERS = """stored AS (
    SELECT DISTINCT uri AS filter_uri, user_uri, body AS expression
    FROM service_objects
    LEFT JOIN (SELECT user_uri, unnest(filter_uris) AS uri FROM service_users WHERE realm = 'main') USING (uri)
    WHERE tenant_id = 'main' AND object_type = 'user_filter'
)"""

ASSIGNED_USER_FILTERS = f"""{_STORED_FILTERS},
held AS (SELECT user_uri, expression FROM stored WHERE user_uri IS NOT NULL)"""

ACTIONS = """wanted AS (SELECT user_uri, expression FROM compiled WHERE user_uri IS NOT NULL),
actions AS (
    SELECT *, 'create' AS action FROM (FROM wanted EXCEPT FROM held)
    UNION ALL SELECT *, 'delete' FROM (FROM held EXCEPT FROM wanted)
    UNION ALL SELECT *, 'keep' FROM (FROM held INTERSECT FROM wanted)
)"""

_ALLOWED_RECORDS = f"""{LIVE},
value_sets AS (
    SELECT login, list_distinct(list(territory)) AS territories, list_distinct(list(product_line)) AS products
    FROM filter_grants WHERE login IS NOT NULL GROUP BY login
),
allowed AS (
    SELECT * FROM (
        SELECT login, products, live.*
        FROM (SELECT *, unnest(territories) AS granted FROM value_sets) JOIN live ON territory = granted
        UNION ALL
        SELECT login, products, live.* FROM value_sets JOIN live ON len(territories) = 0
    ) WHERE len(products) = 0 OR list_contains(products, product_line)
)"""

COLLECT_FILTER_DEFINITIONS = f"""
WITH {COLUMN_GRANTS}
SELECT login, label_name, if(bridged, 'share', NULL) AS over_name, if(bridged, 'record', NULL) AS to_name,
       list_sort(list_distinct(list(value))) AS filter_values
FROM grants GROUP BY login, label_name, bridged
"""

FILTERS_BY_LOGIN = f"""
SELECT login, list(struct_pack(label_name, over_name, to_name, filter_values) ORDER BY label_name) AS filters
FROM ({COLLECT_FILTER_DEFINITIONS}) GROUP BY login
"""

MISSING_FILTER_USERS = f"""
SELECT login, count(*) AS grant_rows FROM filter_grants ANTI JOIN ({KNOWN_USERS}) USING (login) GROUP BY login
"""

MISSING_FILTER_VALUES = f"""
WITH {COLUMN_GRANTS}
SELECT label_name, value AS missing_value, count(*) AS logins
FROM grants g ANTI JOIN label_elements e ON e.label_name = g.label_name AND display_value = value
WHERE value IS NOT NULL GROUP BY ALL
"""

LABEL_CARDINALITY = """
SELECT label_name, count(*) AS elements, count(DISTINCT display_value) AS distinct_values,
       count(*) < 100000 AS is_small
FROM label_elements GROUP BY label_name
"""

COMPILE_FILTERS = f"""
WITH {COLUMN_GRANTS}, {COMPILED}
SELECT login, label_name, user_uri, allow_all, element_uris, expression FROM compiled
"""

FILTERS_FROM_HIERARCHY = f"""
WITH RECURSIVE {LINE_CLOSURE},
grants AS (SELECT ancestor AS login, 'owner' AS label_name, node AS value, false AS bridged FROM line_closure),
{COMPILED}
SELECT login AS user_id, expression, unresolved FROM compiled
"""

CURRENT_FILTERS = f"WITH {_STORED_FILTERS} SELECT * FROM stored"

_FILTER_JOIN_CONDITION = "w.user_uri IS NOT DISTINCT FROM s.user_uri AND w.expression IS NOT DISTINCT FROM s.expression"

PLAN_FILTER_CHANGES = f"""
WITH {COLUMN_GRANTS}, {COMPILED}, {_STORED_FILTERS}
SELECT 'create' AS action, user_uri, expression, login, label_name, NULL AS filter_uri
FROM compiled w ANTI JOIN stored s ON {_FILTER_JOIN_CONDITION}
UNION ALL
SELECT 'delete', user_uri, expression, NULL, NULL, filter_uri FROM stored s ANTI JOIN compiled w ON {_FILTER_JOIN_CONDITION}
"""

DESCRIBE_FILTERS = r"""
WITH filters AS (
    SELECT uri, body, regexp_extract_all(body, '\[[^\[\]]*\]|\[|[^\[]+') AS pieces
    FROM service_objects WHERE object_type IN ('user_filter', 'variable_filter')
),
shown AS (
    SELECT uri, string_agg(coalesce('[' || display_value || ']', piece), '' ORDER BY place) AS readable,
           count(display_value) AS replaced
    FROM (SELECT uri, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM filters)
    LEFT JOIN label_elements ON piece = '[' || element_uri || ']' GROUP BY uri
)
SELECT uri, coalesce(readable, body) AS readable, CAST(coalesce(replaced, 0) AS INT) AS replaced
FROM filters LEFT JOIN shown USING (uri)
"""

APPLY_FILTERS = (
    f"WITH {_ALLOWED_RECORDS} SELECT login, record_id, object_type FROM allowed"
)

FILTERED_STAGE_TOTALS = f"""
WITH {_ALLOWED_RECORDS} SELECT login, stage, count(*) AS records, {TOTAL_AMOUNT} FROM allowed GROUP BY login, stage
"""

APPLY_BRIDGE_FILTERS = f"""
WITH {LIVE}
SELECT DISTINCT login, record_id, amount
FROM filter_grants JOIN record_shares ON principal_id = team JOIN live USING (record_id)
WHERE login IS NOT NULL
"""

FILTER_OVEREXPOSURE = f"""
WITH RECURSIVE {_ALLOWED_RECORDS}, {VISIBILITY},
in_crm AS (SELECT DISTINCT login, record_id, true AS seen FROM visibility JOIN crm_users USING (user_id))
SELECT login, EXISTS (FROM active WHERE active.login = allowed.login) AS has_active_user,
       count(*) AS filter_records, count(*) - count(seen) AS overexposed
FROM allowed LEFT JOIN in_crm USING (login, record_id) GROUP BY allowed.login
"""

RAGGED_FILTERS_SYNC = f"""
WITH {PARSED_LINES},
grants AS (
    SELECT cells[1] AS login, 'territory' AS label_name, unnest(cells[2:] || [NULL]) AS value, false AS bridged
    FROM parsed_lines WHERE folder = 'territory_grants'
),
{COMPILED}, {ASSIGNED_USER_FILTERS}, {ACTIONS}
SELECT * FROM actions
"""

VARIABLE_FILTERS_SYNC = f"""
WITH {PARSED_LINES},
grants AS (
    SELECT cells[1] AS login, cells[2] AS label_name, unnest(cells[3:] || [NULL]) AS value, false AS bridged
    FROM parsed_lines WHERE folder = 'variable_grants' AND cells[2] IS NOT NULL
),
{COMPILED},
held AS (
    SELECT related_uri AS user_uri, body AS expression FROM service_objects
    WHERE tenant_id = 'main' AND object_type = 'variable_filter' AND variable_id = 'var_reach'
),
{ACTIONS}
SELECT 'var_reach' AS variable_id, * FROM actions
"""

TENANT_PROVISIONING = f"""
WITH RECURSIVE {LINE_CLOSURE},
grants AS (
    SELECT DISTINCT login, 'owner' AS label_name, node AS value, false AS bridged
    FROM line_closure JOIN crm_users ON user_id = ancestor WHERE is_active = 'true' AND {IS_VALID_LOGIN}
),
{COMPILED},
members AS (FROM service_users WHERE realm = 'main'),
held AS (
    SELECT DISTINCT login, uri, body FROM (SELECT login, unnest(filter_uris) AS uri FROM members)
    JOIN service_objects USING (uri) WHERE object_type = 'user_filter' AND tenant_id = 'main'
)
SELECT login,
       CASE WHEN login NOT IN (SELECT login FROM members) THEN 'add'
            WHEN expression IS NULL AND login <> 'sync.bot@example.com' THEN 'remove' ELSE 'keep' END AS action,
       expression, count(uri) FILTER ((body = expression) IS NOT TRUE) AS filters_dropped
FROM (SELECT login FROM compiled UNION SELECT login FROM members)
LEFT JOIN compiled USING (login) LEFT JOIN held USING (login) GROUP BY login, expression
"""
