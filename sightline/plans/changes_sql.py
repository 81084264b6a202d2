"""SQL equivalents of the queries in ``changes``."""

from sightline.plans.common_sql import LIVE, utc

_TIMESTAMP_FORMAT = "'%Y-%m-%dT%H:%M:%SZ'"

VERSIONS = f"""versions AS (
    SELECT * REPLACE ({utc("system_modstamp")} AS system_modstamp, {utc("arrived_at")} AS arrived_at)
    FROM record_versions
)"""

_VERSIONS_AS_TEXT = f"""{VERSIONS},
texts AS (
    SELECT * EXCLUDE (arrived_at, object_type) REPLACE (
        strftime(system_modstamp, {_TIMESTAMP_FORMAT}) AS system_modstamp,
        CAST(amount AS VARCHAR) AS amount, CAST(close_date AS VARCHAR) AS close_date
    ) FROM versions
)"""

FIELD_VALUES = f"""{_VERSIONS_AS_TEXT},
field_values AS (FROM texts UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE delivery_id))))"""

_NEWEST_FIRST = "ORDER BY system_modstamp DESC, delivery_id DESC"

FULL_EXTRACT = f"""
WITH {LIVE}, {_VERSIONS_AS_TEXT},
cells AS (SELECT delivery_id, coalesce(COLUMNS(* EXCLUDE delivery_id), '') FROM texts)
SELECT CAST(1712620800 AS BIGINT) AS run_epoch, object_type, cells.* EXCLUDE delivery_id
FROM live JOIN cells USING (delivery_id)
"""

INCREMENTAL_EXTRACT = f"""
WITH {VERSIONS},
cursors AS (
    SELECT uri, try_strptime(body, {_TIMESTAMP_FORMAT}) AS moment FROM service_objects
    WHERE strftime(moment, {_TIMESTAMP_FORMAT}) = body AND year(moment) > 0
)
SELECT record_id, object_type, delivery_id, system_modstamp, owner_id, stage, amount,
       coalesce(moment, TIMESTAMP '2024-02-25') AS window_start, TIMESTAMP '2024-03-25' AS next_cursor
FROM (
    FROM versions WHERE system_modstamp < TIMESTAMP '2024-03-25'
    QUALIFY row_number() OVER (PARTITION BY record_id {_NEWEST_FIRST}) = 1
) LEFT JOIN cursors ON uri = '/main/metadata/cursor_' || object_type
WHERE system_modstamp >= window_start AND is_deleted IS DISTINCT FROM 'true'
"""

EXTRACT_BACKFILL = f"""
WITH {VERSIONS},
runs AS (
    SELECT run_at, run_at - INTERVAL 1 DAY AS window_start
    FROM generate_series(TIMESTAMP '2024-01-02', TIMESTAMP '2024-04-01', INTERVAL 1 DAY) days(run_at)
),
picked AS (
    FROM runs JOIN versions ON system_modstamp >= window_start AND system_modstamp < run_at
    WHERE arrived_at < run_at
    QUALIFY row_number() OVER (PARTITION BY run_at, record_id {_NEWEST_FIRST}) = 1
)
SELECT object_type, run_at, runs.window_start,
       count(record_id) AS extracted, max(system_modstamp) AS newest_change
FROM (SELECT DISTINCT object_type FROM versions) JOIN runs ON true
LEFT JOIN (FROM picked WHERE is_deleted IS DISTINCT FROM 'true') USING (object_type, run_at) GROUP BY ALL
"""

CHANGED_ID_BATCHES = f"""
WITH {VERSIONS},
ids AS (
    SELECT DISTINCT object_type, record_id FROM versions
    WHERE system_modstamp >= TIMESTAMP '2024-02-25' AND system_modstamp < TIMESTAMP '2024-03-25'
)
SELECT object_type, batch_no, list(record_id ORDER BY record_id) AS record_ids
FROM (SELECT *, (row_number() OVER (PARTITION BY object_type ORDER BY record_id) - 1) // 50 AS batch_no FROM ids)
GROUP BY ALL
"""

CHANGES_BEHIND_CURSOR = f"""
WITH {VERSIONS},
changes AS (
    SELECT record_id, system_modstamp, CAST(system_modstamp AS DATE) + INTERVAL 1 DAY AS window_end,
           min(arrived_at) AS first_arrival
    FROM versions GROUP BY ALL
)
SELECT *, EXISTS (
    FROM changes later
    WHERE later.record_id = missed.record_id AND later.system_modstamp > missed.system_modstamp
      AND later.first_arrival < later.window_end
) AS superseded
FROM changes missed WHERE first_arrival >= window_end
"""

FETCH_RECORDS_BY_IDS = f"""
WITH {LIVE}
SELECT record_id, object_type, {utc("system_modstamp")} AS system_modstamp, owner_id, modified_by_id,
       record_name, territory, product_line, stage, amount, close_date, description
FROM live WHERE record_id IN (SELECT record_id FROM record_shares WHERE row_cause = 'Manual')
"""

FIRST_AND_LAST_VERSIONS = """
SELECT ends.record_id, first_delivery_id, f.owner_id AS first_owner_id, f.stage AS first_stage,
       last_delivery_id, l.owner_id AS last_owner_id, l.stage AS last_stage, deliveries
FROM (
    SELECT record_id, min(delivery_id) AS first_delivery_id, max(delivery_id) AS last_delivery_id,
           count(*) AS deliveries
    FROM record_versions GROUP BY record_id
) ends
JOIN record_versions f ON f.delivery_id = first_delivery_id
JOIN record_versions l ON l.delivery_id = last_delivery_id
"""

FIELD_CHANGE_HISTORY = f"""
WITH {FIELD_VALUES},
counted AS (SELECT record_id, system_modstamp, max(delivery_id) AS delivery_id FROM versions GROUP BY ALL),
changes AS (
    SELECT record_id, field, system_modstamp AS valid_from, value, lag(value) OVER history AS previous_value
    FROM counted JOIN field_values USING (delivery_id) WHERE field NOT IN ('record_id', 'system_modstamp')
    WINDOW history AS (PARTITION BY record_id, field ORDER BY system_modstamp)
    QUALIFY row_number() OVER history = 1 OR value IS DISTINCT FROM previous_value
)
SELECT record_id, field, valid_from,
       lead(valid_from) OVER (PARTITION BY record_id, field ORDER BY valid_from) AS valid_to,
       value, previous_value
FROM changes
"""

MONTH_END_SNAPSHOTS = f"""
WITH {VERSIONS},
months AS (SELECT DISTINCT CAST(date_trunc('month', system_modstamp) AS DATE) AS month_start FROM versions)
SELECT month_start, record_id, object_type, owner_id, stage, amount
FROM months JOIN versions ON system_modstamp < month_start + INTERVAL 1 MONTH
QUALIFY row_number() OVER (PARTITION BY month_start, record_id {_NEWEST_FIRST}) = 1
    AND is_deleted IS DISTINCT FROM 'true'
"""

EXACT_FIELD_CARDINALITY = f"""
WITH {FIELD_VALUES}
SELECT object_type, field, count(value) AS filled, count(DISTINCT value) AS distinct_values
FROM field_values JOIN versions USING (delivery_id)
WHERE field NOT IN ('system_modstamp', 'is_deleted', 'amount', 'close_date') GROUP BY ALL
"""

REPLICA_RECONCILIATION = f"""
WITH {VERSIONS}, {LIVE},
runs AS (
    SELECT *, greatest(date_trunc('day', system_modstamp) + INTERVAL 1 DAY, TIMESTAMP '2024-02-01') AS run_at
    FROM versions
),
extracted AS (
    FROM runs WHERE arrived_at < run_at AND run_at <= TIMESTAMP '2024-04-01'
    QUALIFY row_number() OVER (PARTITION BY run_at, record_id {_NEWEST_FIRST}) = 1
),
replica AS (
    FROM extracted WHERE is_deleted IS DISTINCT FROM 'true'
    QUALIFY row_number() OVER (PARTITION BY record_id {_NEWEST_FIRST}) = 1
),
contents AS (SELECT delivery_id, row(*COLUMNS(* EXCLUDE (delivery_id, arrived_at))) AS fields FROM versions)
SELECT record_id,
       CASE WHEN r.delivery_id IS NULL THEN 'missing' WHEN s.delivery_id IS NULL THEN 'ghost'
            WHEN r.fields IS DISTINCT FROM s.fields THEN 'stale' ELSE 'current' END AS status,
       r.delivery_id AS replica_delivery_id, s.delivery_id AS source_delivery_id
FROM (FROM replica JOIN contents USING (delivery_id)) r
FULL JOIN (FROM live JOIN contents USING (delivery_id)) s USING (record_id)
"""

_FORMATTED_SHARES = f"""(
    SELECT * REPLACE (strftime({utc("created_at")}, {_TIMESTAMP_FORMAT}) AS created_at) FROM record_shares
)"""
_OBJECTS = {
    "User": "(SELECT * EXCLUDE other_manager_ids FROM crm_users)",
    "UserRole": "crm_roles",
    "Group": "(SELECT * EXCLUDE member_ids FROM crm_groups)",
    "GroupMember": "(SELECT group_id, unnest(member_ids) AS member_id FROM crm_groups)",
    "PermissionSet": "(SELECT * EXCLUDE object_permissions FROM permission_sets)",
    "ObjectPermissions": "(SELECT permission_set_id, unnest(object_permissions, max_depth := 2) FROM permission_sets)",
    "Share": _FORMATTED_SHARES,
}

SHARING_MODEL_EXTRACT = "UNION ALL".join(f"""
    SELECT CAST(1712620800 AS BIGINT) AS run_epoch, '{name}' AS object_name,
           json_keys(to_json(cells)) AS field_names, [*COLUMNS(*)] AS field_values
    FROM (SELECT coalesce(CAST(COLUMNS(*) AS VARCHAR), '') FROM {source}) cells
    """ for name, source in _OBJECTS.items())
