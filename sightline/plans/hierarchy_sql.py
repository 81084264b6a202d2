"""SQL equivalents of the queries in ``hierarchy``."""

from sightline.plans.common_sql import LIVE, TOTAL_AMOUNT, not_blank

LINE_EDGES = f"""line_edges AS (
    SELECT user_id AS node, manager_id AS parent FROM crm_users
    WHERE {not_blank("manager_id")} AND manager_id IN (SELECT user_id FROM crm_users)
)"""

LINE_CLOSURE = f"""{LINE_EDGES},
line_closure(node, ancestor, path) AS (
    SELECT user_id, user_id, [user_id] FROM crm_users
    UNION ALL
    SELECT c.node, e.parent, list_append(c.path, e.parent)
    FROM line_closure c JOIN line_edges e ON e.node = c.ancestor
    WHERE NOT list_contains(c.path, e.parent)
)"""

_EDGES = f"""named AS (
    SELECT DISTINCT * FROM (
        SELECT user_id AS node, manager_id AS parent FROM crm_users
        UNION ALL
        SELECT user_id, unnest(other_manager_ids) FROM crm_users
    ) WHERE {not_blank("parent")}
),
edges AS (SELECT * FROM named WHERE parent IN (SELECT user_id FROM crm_users))"""

_ANCESTORS = f"""{_EDGES},
above(node, ancestor) AS (
    SELECT node, parent FROM edges
    UNION
    SELECT a.node, e.parent FROM above a JOIN edges e ON e.node = a.ancestor
)"""

_WALKS = """walks(node, ancestor, path) AS (
    SELECT user_id, user_id, [user_id] FROM crm_users
    UNION ALL
    SELECT w.node, e.parent, list_append(w.path, e.parent)
    FROM walks w JOIN edges e ON e.node = w.ancestor
    WHERE NOT list_contains(w.path, e.parent)
),
distances AS (SELECT node, ancestor, CAST(min(len(path)) - 1 AS INT) AS distance FROM walks GROUP BY ALL)"""

DIRECT_RELATIONS = f"""
WITH {_EDGES}
SELECT m.user_id AS manager_id, s.user_id AS subordinate_id,
       s.manager_id IS NOT DISTINCT FROM m.user_id AS is_line,
       m.display_name AS manager_name, s.display_name AS subordinate_name
FROM edges JOIN crm_users m ON m.user_id = parent JOIN crm_users s ON s.user_id = node
"""

MATRIX_DESCENDANTS = f"""
WITH RECURSIVE {_EDGES}, {_WALKS}
SELECT ancestor AS ancestor_id, node AS descendant_id, distance FROM distances
"""

MANAGER_CHAINS = f"""
WITH RECURSIVE {_EDGES}, {_WALKS}
SELECT node AS user_id,
       coalesce(list(ancestor ORDER BY distance, ancestor) FILTER (distance > 0), []) AS manager_ids
FROM distances GROUP BY node
"""

HIERARCHY_LEVELS = f"""
WITH RECURSIVE {_ANCESTORS}, {_WALKS}
SELECT node AS user_id,
       CASE WHEN NOT bool_or(ancestor IN (SELECT node FROM above WHERE node = ancestor))
            THEN CAST(max(len(path)) AS INT) END AS level
FROM walks GROUP BY node
"""

HIERARCHY_DEPTHS = f"""
WITH RECURSIVE {LINE_CLOSURE},
levels AS (
    SELECT ancestor, len(path) AS level, count(*) AS people FROM line_closure
    WHERE ancestor NOT IN (SELECT node FROM line_edges) GROUP BY ALL
)
SELECT ancestor AS root_id, CAST(max(level) AS INT) AS depth,
       CAST(sum(people) AS BIGINT) AS headcount, max(people) AS widest
FROM levels GROUP BY ancestor
"""

VALIDATE_HIERARCHY = f"""
WITH RECURSIVE {_ANCESTORS},
roots AS (SELECT user_id FROM crm_users WHERE user_id NOT IN (SELECT node FROM named))
SELECT user_id, 'several_roots' AS violation FROM roots WHERE (SELECT count(*) FROM roots) > 1
UNION SELECT node, 'several_managers' FROM edges GROUP BY node HAVING count(*) > 1
UNION SELECT node, 'unknown_manager' FROM named WHERE parent NOT IN (SELECT user_id FROM crm_users)
UNION SELECT node, 'cycle' FROM above WHERE node = ancestor
"""

CLASSIFY_NODES = f"""
WITH {_EDGES}
SELECT user_id,
       (SELECT count(*) FROM edges WHERE parent = user_id) AS direct_reports,
       user_id IN (SELECT parent FROM edges) AS is_manager,
       user_id IN (SELECT node FROM edges) AS has_manager,
       user_id IN (SELECT node FROM edges EXCEPT SELECT parent FROM edges) AS is_leaf,
       user_id NOT IN (SELECT node FROM edges UNION SELECT parent FROM edges) AS is_standalone
FROM crm_users
"""

COLLEAGUES = f"""
WITH {_EDGES}
SELECT a.node AS user_id, b.node AS colleague_id, count(*) AS shared_managers
FROM edges a JOIN edges b ON a.parent = b.parent AND a.node <> b.node GROUP BY ALL
"""

CHECK_RELATIONS = f"""
WITH RECURSIVE {_ANCESTORS},
pairs AS (
    SELECT DISTINCT modified_by_id AS one, owner_id AS other FROM record_versions
    WHERE modified_by_id IS NOT NULL AND owner_id IS NOT NULL
)
SELECT one AS modified_by_id, other AS owner_id,
       one <> other AND EXISTS (FROM edges WHERE parent = one AND node = other) AS manages_directly,
       one <> other AND EXISTS (FROM above WHERE ancestor = one AND node = other) AS manages,
       one <> other AND EXISTS (FROM edges WHERE parent = other AND node = one) AS reports_directly,
       one <> other AND EXISTS (FROM above WHERE ancestor = other AND node = one) AS reports
FROM pairs
"""

ROLE_HIERARCHY_EDGES = """
WITH nodes AS (
    SELECT role_id, parent_role_id, coalesce(user_id, role_id) AS node, user_id IS NULL AS vacant
    FROM crm_roles LEFT JOIN crm_users USING (role_id)
)
SELECT m.node AS manager_id, m.vacant AS manager_vacant,
       s.node AS subordinate_id, s.vacant AS subordinate_vacant, s.role_id AS subordinate_role_id
FROM nodes s JOIN nodes m ON m.role_id = s.parent_role_id
"""

ROLE_BASED_SUBORDINATES = """
WITH RECURSIVE climbs(role_id, boss_role_id, path) AS (
    SELECT role_id, parent_role_id, [parent_role_id] FROM crm_roles WHERE parent_role_id IS NOT NULL
    UNION ALL
    SELECT c.role_id, r.parent_role_id, list_append(c.path, r.parent_role_id)
    FROM climbs c JOIN crm_roles r ON r.role_id = c.boss_role_id
    WHERE NOT list_contains(c.path, r.parent_role_id)
)
SELECT b.user_id, s.user_id AS subordinate_id, CAST(len(path) AS INT) AS role_steps
FROM crm_users s JOIN climbs USING (role_id) JOIN crm_users b ON b.role_id = boss_role_id
WHERE b.user_id <> s.user_id
UNION ALL SELECT user_id, user_id, 0 FROM crm_users
"""

SUBORDINATE_RECORD_ACCESS = f"""
WITH RECURSIVE {LINE_CLOSURE}, {LIVE}
SELECT ancestor AS user_id, record_id, CAST(len(path) - 1 AS INT) AS distance
FROM live JOIN line_closure ON node = owner_id
"""

ROLE_ROLLUP = f"""
WITH RECURSIVE {LIVE},
subtrees(top, role_id) AS (
    SELECT role_id, role_id FROM crm_roles
    UNION
    SELECT top, r.role_id FROM subtrees s JOIN crm_roles r ON r.parent_role_id = s.role_id
)
SELECT top AS role_id, count(record_id) FILTER (role_id = top) AS own_records,
       count(record_id) AS total_records, {TOTAL_AMOUNT}
FROM subtrees LEFT JOIN (crm_users JOIN live ON owner_id = user_id) USING (role_id) GROUP BY top
"""
