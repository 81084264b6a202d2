"""Common table expressions and predicates shared by the SQL queries."""

# ASCII whitespace, listed explicitly because DuckDB's \s does not match the vertical tab.
WHITE_SPACE = r" \t\n\v\f\r"

LIVE = """live AS (
    SELECT * FROM (
        SELECT * FROM record_versions
        QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY system_modstamp DESC, delivery_id DESC) = 1
    ) WHERE is_deleted IS DISTINCT FROM 'true'
)"""

TOTAL_AMOUNT = "CAST(coalesce(sum(amount), 0) AS DECIMAL(24, 2)) AS total_amount"

_CELL_PATTERN = r"""("([^"]|"")*"|[^",\r\n]*)"""

PARSED_LINES = f"""parsed_lines AS (
    SELECT line_id, folder, file_name,
           [CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE nullif(cell, '') END
            FOR cell IN regexp_extract_all(line_text || ',', '{_CELL_PATTERN},', 1)] AS cells
    FROM staged_lines
    WHERE line_text <> '' AND regexp_full_match(line_text, '{_CELL_PATTERN}(,{_CELL_PATTERN})*')
)"""

LINES_WITH_HEADER = f"""{PARSED_LINES},
headed_lines AS (
    SELECT *, first(cells) OVER file AS header FROM parsed_lines
    WINDOW file AS (PARTITION BY folder, file_name ORDER BY line_id)
    QUALIFY row_number() OVER file > 1
)"""


def not_blank(expr: str) -> str:
    """Return a SQL predicate that is true when ``expr`` contains a non-whitespace character."""
    return f"coalesce(regexp_matches({expr}, '[^{WHITE_SPACE}]'), false)"


def cell_by_header(name: str) -> str:
    """Return a SQL expression that looks up a cell in a ``headed_lines`` row by its header ``name``."""
    return f"cells[list_position(header, '{name}')]"


def utc(timestamp: str) -> str:
    """Return a SQL expression converting ``timestamp`` to naive UTC, regardless of the session time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"
