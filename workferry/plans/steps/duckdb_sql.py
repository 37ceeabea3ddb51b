"""DuckDB SQL equivalents of the step queries."""

from workferry.model import TRACKER_TABLES
from workferry.plans.duckdb_sql import (
    ASSIGNEES_SQL,
    COUNTED_ITEMS_SQL,
    LIVE_ITEMS_SQL,
    MISSION_STATS_SQL,
    record_text_sql,
    union_all_sql,
)
from workferry.plans.export.duckdb_sql import (
    ITEM_EXPORT,
    ITEM_LINK_LISTS,
    files_with_items_sql,
    planned_files_sql,
)
from workferry.plans.export.layouts import HEADERS, LAYOUTS
from workferry.plans.folders.duckdb_sql import FOLDER_ANCESTORS, FOLDER_PATHS

ALL_WORK_ITEMS = "SELECT * FROM work_item"

LIVE_ARTICLES = "SELECT * FROM article WHERE NOT is_deleted"

LIVE_DEPENDENCY_LINKS = """
SELECT * FROM liaison WHERE liaison_type_name = 'assignmentDependency' AND NOT is_deleted
"""

TASK_GROUPS = "SELECT * FROM folder WHERE starts_with(id, 'assignmentgrp')"

ITEM_KEYS = "SELECT id, id[5:]::BIGINT AS key FROM work_item"

ARTICLES_IN_ITEM_KEY_SPAN = f"""
SELECT * FROM article WHERE id[5:]::BIGINT
BETWEEN (SELECT min(key) FROM ({ITEM_KEYS})) AND (SELECT max(key) FROM ({ITEM_KEYS}))
"""

LINKS_OF_OTHER_TYPES = """
SELECT * FROM liaison
WHERE liaison_type_name NOT IN ('assignmentDependency', 'assignmentAssignment', 'Generic')
"""

ITEM_DESCRIPTIONS = """
SELECT id, if(regexp_matches(description, '[^ ]'), description, title) AS description
FROM work_item JOIN article USING (id) WHERE NOT is_deleted
"""

ITEM_CALENDARS = """
SELECT id, if(include_weekends, '7 Day(Include weekends)', '5 Day') AS calendar FROM work_item
"""

ITEM_SCHEDULE_DATES = """
SELECT id, strftime(start_date, '%m/%d/%Y') AS start_date,
       strftime(end_date, '%m/%d/%Y') AS end_date
FROM work_item
"""

ITEM_CREATION_TIMES = """
SELECT id, strftime(estimation_start, '%m/%d/%Y %I:%M:%S') AS created_12h,
       strftime(estimation_start, '%m/%d/%Y %H:%M:%S') AS created_24h
FROM work_item
"""

ASSIGNABLE_NAMES = (
    "SELECT id, nullif(full_name, 'nobody') AS assigned_to FROM user_info"
)

ITEM_MISSIONS = """
SELECT a.id, a.title, folder_id, mission_id, a.is_deleted
FROM work_item w JOIN article a ON a.id = w.id JOIN folder f ON f.id = folder_id
WHERE mission_id IS NOT NULL
"""

ARTICLE_CREATORS = """
SELECT a.id, full_name AS created_by FROM article a JOIN user_info u ON u.id = created_by_id
"""

ITEM_ASSIGNEES = f"SELECT id, user_id, full_name FROM work_item LEFT JOIN ({ASSIGNEES_SQL}) USING (id)"

ASSOCIATION_ENDS = """
SELECT unnest([a, b]) AS origin_id, unnest([b, a]) AS target_id, unnest([false, true]) AS is_reverse
FROM liaison link(a, b)
WHERE liaison_type_name = 'Generic' AND NOT is_deleted AND a IS NOT NULL AND b IS NOT NULL
"""

_ONE_LIST = f"SELECT assignment_id AS id, {{0}} FROM ({ITEM_LINK_LISTS}) WHERE {{0}} IS NOT NULL"
SUCCESSOR_LISTS = _ONE_LIST.format("successors")
PREDECESSOR_LISTS = _ONE_LIST.format("predecessors")
ASSOCIATION_LISTS = _ONE_LIST.format("associations")

LIVE_ITEMS_WITH_LISTS = f"""
SELECT id, title, successors, predecessors, associations
FROM ({ITEM_LINK_LISTS}) JOIN article ON id = assignment_id WHERE NOT is_deleted
"""

ITEM_ANCESTORS = f"""
SELECT id, level, ancestor_id FROM ({LIVE_ITEMS_SQL}) JOIN ({FOLDER_ANCESTORS}) USING (folder_id)
"""

PATHS_FROM_CLOSURE = (
    f"SELECT folder_id AS id, path FROM ({FOLDER_PATHS}) WHERE levels > 0"
)

FOLDERS_IN_USE = f"""
SELECT folder_id FROM ({LIVE_ITEMS_SQL}) WHERE folder_id IS NOT NULL
UNION SELECT ancestor_id FROM ({ITEM_ANCESTORS})
"""


def _export_layout_sql(layout: str) -> str:
    columns = ", ".join(f'{name} AS "{HEADERS[name]}"' for name in LAYOUTS[layout])
    return f"SELECT {columns} FROM ({ITEM_EXPORT})"


EXPORT_UNDER_HEADERS = _export_layout_sql("pg-single")
EXPORT_IN_ORACLE_LAYOUT = _export_layout_sql("oracle")

ACTIVE_MISSIONS = f"SELECT mission_id FROM ({MISSION_STATS_SQL})"

MISSION_KEY_STATS = MISSION_STATS_SQL

PLANNED_FILES = planned_files_sql(4500)

ITEM_KEY_RANGES = f"""
SELECT id, mission_id, min_key + (key - min_key) // 4501 * 4501 AS key_from
FROM ({COUNTED_ITEMS_SQL}) JOIN ({MISSION_STATS_SQL}) USING (mission_id)
"""

_FILED = files_with_items_sql(COUNTED_ITEMS_SQL, 4500)
_ORDER = "ORDER BY estimation_start NULLS LAST, key, id"
_WRITTEN = f"""
count(id) AS row_count, first(id {_ORDER}) AS first_label, last(id {_ORDER}) AS last_label
"""

ITEM_FILE_NAMES = f"SELECT id, file_name FROM {_FILED} WHERE id IS NOT NULL"

ITEM_FILE_POSITIONS = f"""
SELECT file_name, row_number() OVER (PARTITION BY file_name {_ORDER}) AS position, id
FROM {_FILED} WHERE id IS NOT NULL
"""

ITEM_ROW_COUNT_CHUNKS = f"""
SELECT mission_id, before // 4500 + 1 AS file_no, before % 4500 + 1 AS record_no, id
FROM (SELECT *, row_number() OVER (PARTITION BY mission_id {_ORDER}) - 1 AS before
      FROM ({COUNTED_ITEMS_SQL}))
"""

TITLE_INDEX_PER_MISSION = f"""
SELECT mission_id || '_assignmentExport.csv' AS file_name, {_WRITTEN}
FROM ({COUNTED_ITEMS_SQL}) GROUP BY ALL
"""

TITLE_INDEX_PER_KEY_RANGE = f"SELECT file_name, {_WRITTEN} FROM {_FILED} GROUP BY ALL"

ARTICLES_AS_DATABASE_CSV = "SELECT * FROM article"

TITLES_AS_SPREADSHEET_CSV = """
SELECT id, replace(nullif(title, ''), chr(13), '') AS title FROM article
"""

WORK_ITEM_RECORDS = (
    f"SELECT id, {record_text_sql('work_item')} AS row_text FROM work_item"
)

LINK_DIGESTS = f"SELECT *, md5({record_text_sql('liaison')}) AS row_md5 FROM liaison"

ARTICLE_RANGE_CHECKSUMS = f"""
SELECT key // 400 * 400 AS range_start, count(*) AS row_count,
       md5(string_agg(digest, '' ORDER BY key, digest)) AS md5
FROM (SELECT id[5:]::BIGINT AS key, md5({record_text_sql("article")}) AS digest FROM article)
GROUP BY ALL
"""

SOURCE_ROW_COUNTS = union_all_sql(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in TRACKER_TABLES
)


def _fingerprint_sql(table: str, suffix: str = "") -> str:
    return f"""
    SELECT count(*) AS row_count,
           md5(count(*) || ':' || sum(('0x' || h[:16])::UBIGINT)
                        || ':' || sum(('0x' || h[17:])::UBIGINT)) AS digest
    FROM (SELECT md5({record_text_sql(table)}) AS h FROM {table}{suffix})
    """


def _snapshot_sql(suffix: str) -> str:
    return union_all_sql(
        f"SELECT '{table}' AS table_name, * FROM ({_fingerprint_sql(table, suffix)})"
        for table in TRACKER_TABLES
    )


LINK_TABLE_FINGERPRINT = _fingerprint_sql("liaison")

SOURCE_SNAPSHOT = _snapshot_sql("")

STORED_BASELINE = f"""
SELECT table_name, row_count AS premig_cnt, NULL::BIGINT AS pstmig_cnt, digest AS pre_md5,
       NULL::VARCHAR AS post_md5
FROM ({SOURCE_SNAPSHOT})
"""

TABLE_COMPARISON = f"""
SELECT table_name, pre.row_count AS premig_cnt, post.row_count AS pstmig_cnt,
       pre.digest AS pre_md5, post.digest AS post_md5
FROM ({SOURCE_SNAPSHOT}) pre JOIN ({_snapshot_sql("_post")}) post USING (table_name)
"""

DIFFERING_TABLES = f"""
SELECT * FROM (SELECT * FROM ({TABLE_COMPARISON}) WHERE pre_md5 IS DISTINCT FROM post_md5)
    report(tablename, premigrationcount, postmigrationcount,
           premigrationtablemd5, postmigrationtablemd5)
"""

TABLE_STATUSES = f"""
SELECT *, if(pre_md5 IS DISTINCT FROM post_md5, 'changed', 'same') AS change_status
FROM ({TABLE_COMPARISON})
"""
