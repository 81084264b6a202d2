"""SQL equivalents of the queries in ``files``."""

from sightline.plans.common_sql import LINES_WITH_HEADER, PARSED_LINES, cell_by_header

READ_HEADED_CSV = f"""
WITH {LINES_WITH_HEADER}
SELECT line_id, file_name, {cell_by_header("type")} AS type, {cell_by_header("uri")} AS uri,
       {cell_by_header("title")} AS title, {cell_by_header("summary")} AS summary, {cell_by_header("tags")} AS tags
FROM headed_lines WHERE folder = 'catalog_edits'
"""

READ_RAGGED_CSV = f"""
WITH {PARSED_LINES}
SELECT line_id, folder, cells[1] AS line_key, [cell FOR cell IN cells[2:] IF cell IS NOT NULL] AS cell_values,
       CAST(len(cells) AS INT) AS width
FROM parsed_lines WHERE folder IN ('territory_grants', 'variable_grants', 'export_requests')
"""

ENCODED_TEXTS = r"""
SELECT delivery_id,
       if(regexp_matches(concat(record_name, description), '[^\x00-\xFF]'), 'UTF-8', 'ISO-8859-1')
           AS file_encoding,
       record_name, description
FROM record_versions
"""

DATASET_LOAD = rf"""
WITH {LINES_WITH_HEADER},
deals AS (
    SELECT line_id, {cell_by_header("Id")} AS id, {cell_by_header("Amount")} AS money,
           {cell_by_header("CloseDate")} AS closing, {cell_by_header("Seats")} AS size, {cell_by_header("IsWon")} AS won,
           CASE WHEN coalesce(id, '') = '' THEN 'Id'
                WHEN NOT regexp_full_match(money, '-?[0-9]{{1,12}}(\.[0-9]{{1,2}})?') THEN 'Amount'
                WHEN closing IS DISTINCT FROM CAST(try_cast(closing AS DATE) AS VARCHAR)
                  OR len(closing) <> 10 THEN 'CloseDate'
                WHEN NOT regexp_full_match(size, '[0-9]{{1,9}}') THEN 'Seats'
                WHEN won NOT IN ('true', 'false') THEN 'IsWon' END AS failed_column
    FROM headed_lines WHERE folder = 'deals'
)
SELECT line_id, id AS deal_id, try_cast(money AS DECIMAL(14, 2)) AS amount,
       try_cast(closing AS DATE) AS close_date, try_cast(size AS INT) AS seats, won = 'true' AS is_won,
       failed_column
FROM deals WHERE failed_column IS NULL
UNION ALL BY NAME SELECT line_id, failed_column FROM deals WHERE failed_column IS NOT NULL
"""

CATALOG_EXPORT = """
SELECT object_type AS type, uri, title, summary, tags FROM service_objects WHERE object_type = 'report'
"""

CATALOG_BULK_UPDATE = f"""
WITH reports AS ({CATALOG_EXPORT}),
edits AS (FROM ({READ_HEADED_CSV}) WHERE type = 'report' QUALIFY line_id = max(line_id) OVER (PARTITION BY uri))
SELECT uri, title, summary, tags, line_id AS edit_line_id FROM edits SEMI JOIN reports USING (uri)
UNION ALL SELECT uri, title, summary, tags, NULL FROM reports ANTI JOIN edits USING (uri)
"""

EXPORT_PLAN = f"""
WITH {PARSED_LINES},
requested AS (
    SELECT DISTINCT '/' || tenant || '/obj/' || trim(cell, ' ') AS uri, trim(cell, ' ') AS id
    FROM (SELECT cells[1] AS tenant, unnest(cells[2:]) AS cell FROM parsed_lines WHERE folder = 'export_requests')
),
objects AS (FROM requested JOIN service_objects USING (uri))
SELECT uri, id || '_' || tab_index AS item_name, object_type, CAST(tab_index AS INT) AS tab_index, tab_id
FROM (SELECT *, unnest(tabs) AS tab_id, generate_subscripts(tabs, 1) - 1 AS tab_index FROM objects)
WHERE object_type = 'dashboard'
UNION ALL SELECT uri, id, object_type, NULL, NULL FROM objects WHERE object_type = 'report'
"""
