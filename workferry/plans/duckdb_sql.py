"""Shared DuckDB SQL fragments. Each table is expected to be registered as a view of the same name."""

from workferry.model import SCHEMAS

COUNTED_ITEMS_SQL = """
SELECT w.*, a.title, a.folder_id, a.created_by_id, f.mission_id, w.id[5:]::BIGINT AS key
FROM work_item w
JOIN article a ON a.id = w.id AND NOT a.is_deleted
JOIN folder f ON f.id = a.folder_id AND f.mission_id IS NOT NULL
"""

MISSION_STATS_SQL = f"""
SELECT mission_id, count(*) AS item_count, min(key) AS min_key, max(key) AS max_key
FROM ({COUNTED_ITEMS_SQL}) GROUP BY ALL
"""

LIVE_ITEMS_SQL = """
SELECT w.*, a.folder_id, a.created_by_id
FROM work_item w JOIN article a ON a.id = w.id AND NOT a.is_deleted
"""

ASSIGNEES_SQL = """
SELECT l.target_id AS id, u.id AS user_id, u.full_name
FROM liaison l JOIN user_info u ON u.id = l.origin_id
WHERE l.liaison_type_name = 'assignmentAssignment' AND NOT l.is_deleted
"""


def column_list_sql(table: str) -> str:
    """Return a tracker table's content columns as a comma-separated list."""
    return ", ".join(SCHEMAS[table].names)


def union_all_sql(statements) -> str:
    """Combine the statements with ``UNION ALL``."""
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def with_migrated_tables_sql(statement: str) -> str:
    """Wrap a statement to read the migrated tables, excluding ids that have conflicting rows."""
    dedup_template = "FROM (SELECT DISTINCT * FROM {}_post) QUALIFY count(*) OVER (PARTITION BY id) = 1"
    ctes = [
        f"{name} AS ({dedup_template.format(name)})"
        for name in SCHEMAS
        if name != "liaison"
    ]
    return f"WITH {', '.join(ctes)}, liaison AS (FROM liaison_post) SELECT * FROM ({statement})"


def record_field(text: str) -> str:
    """Return SQL that encodes a text expression as a record field, quoting it if needed."""
    return rf"""CASE WHEN ({text}) IS NULL THEN ''
        WHEN regexp_matches({text}, '^$|[\t\n\v\f\r ,()"\\]')
        THEN '"' || regexp_replace({text}, '(["\\])', '\1\1', 'g') || '"' ELSE {text} END"""


def encode_record_sql(text_exprs) -> str:
    """Return SQL that serializes the given text expressions as record text."""
    return "'(' || " + " || ',' || ".join(map(record_field, text_exprs)) + " || ')'"


def record_text_sql(table: str) -> str:
    """Return SQL that serializes a tracker table's row as record text."""
    return encode_record_sql(
        f"({field.name}::VARCHAR)"
        + ("[1]" if field.dataType.typeName() == "boolean" else "")
        for field in SCHEMAS[table]
    )


def row_key(table: str) -> str:
    """Return SQL for the key that identifies a tracker table's row in a change feed."""
    link_key = "origin_id || '|' || target_id || '|' || liaison_type_name"
    return link_key if table == "liaison" else "id"


def accepted_changes_sql(feed: str) -> str:
    """Return SQL selecting valid changes, with the resulting row's record text as ``content``."""
    return union_all_sql(f"""
        SELECT table_name, row_key, committed_at, change_id,
               if(operation = 'delete', NULL, {record_text_sql(name)}) AS content
        FROM (SELECT *, row_key AS id, new_row.* FROM {feed}) WHERE table_name = '{name}' AND (
            operation = 'delete' OR operation IN ('insert', 'update') AND new_row IS NOT NULL)
        """ for name in SCHEMAS)


def keyed_rows_sql() -> str:
    """Return SQL selecting all tracker table rows as ``table_name, row_key, content``."""
    return union_all_sql(
        f"""SELECT '{name}' AS table_name, {row_key(name)} AS row_key,
                   {record_text_sql(name)} AS content FROM {name}""" for name in SCHEMAS
    )


def multiset_equals_sql(left: str, right: str) -> str:
    """Return a SQL predicate that checks two statements yield the same rows, including duplicates."""
    return f"NOT EXISTS (({left} EXCEPT ALL {right}) UNION ALL ({right} EXCEPT ALL {left}))"
