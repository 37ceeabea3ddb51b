"""DuckDB SQL for the export and export audit queries."""

from workferry.operators.links import LINK_LISTS
from workferry.plans.duckdb_sql import (
    ASSIGNEES_SQL,
    COUNTED_ITEMS_SQL,
    LIVE_ITEMS_SQL,
    MISSION_STATS_SQL,
    with_migrated_tables_sql,
    union_all_sql,
)
from workferry.plans.export.audits import FREE_TEXT_COLUMNS
from workferry.plans.export.rows import EXPORT_COLUMNS
from workferry.plans.folders.duckdb_sql import FOLDER_PATHS

ITEM_LINK_LISTS = """
WITH link AS (
    SELECT origin_id AS a, target_id AS b, liaison_type_name AS type FROM liaison
    WHERE NOT is_deleted AND a IS NOT NULL AND b IS NOT NULL
), entry(id, far, list) AS (
    SELECT a, b, 'after' FROM link WHERE type = 'assignmentDependency'
    UNION ALL SELECT b, a, 'before' FROM link WHERE type = 'assignmentDependency'
    UNION ALL SELECT unnest([a, b]), unnest([b, a]), 'beside' FROM link WHERE type = 'Generic'
)
SELECT id AS assignment_id,
       string_agg(far, ',' ORDER BY far) FILTER (list = 'after') AS successors,
       string_agg(far, ',' ORDER BY far) FILTER (list = 'before') AS predecessors,
       string_agg(far, ',' ORDER BY far) FILTER (list = 'beside') AS associations,
       count(far) AS entry_count
FROM work_item LEFT JOIN entry USING (id) GROUP BY id
"""

ITEM_EXPORT = f"""
SELECT item.mission_id, item.id AS assignment_id, priority, title,
       if(regexp_matches(description, '[^ ]'), description, title) AS description,
       nullif(assignee.full_name, 'nobody') AS assigned_to, status,
       strftime(start_date, '%m/%d/%Y') AS start_date, strftime(end_date, '%m/%d/%Y') AS end_date,
       percent_complete, estimated_hours,
       strftime(estimation_start, '%m/%d/%Y %I:%M:%S') AS created_date,
       creator.full_name AS created_by, planned, accomplishments, issues,
       required_hours AS actual_hours,
       if(include_weekends, '7 Day(Include weekends)', '5 Day') AS calendar,
       path AS folder_hierarchy, successors, predecessors, associations
FROM ({COUNTED_ITEMS_SQL}) item
JOIN user_info creator ON creator.id = item.created_by_id
JOIN ({FOLDER_PATHS}) USING (folder_id)
JOIN ({ITEM_LINK_LISTS}) lists ON lists.assignment_id = item.id
LEFT JOIN ({ASSIGNEES_SQL}) assignee ON assignee.id = item.id
"""

_ITEMS_ONCE = f"SELECT DISTINCT * EXCLUDE (assigned_to) FROM ({ITEM_EXPORT})"

SORTABLE_EXPORT = f"""
SELECT export.*, estimation_start, id[5:]::BIGINT AS key
FROM ({ITEM_EXPORT}) export JOIN work_item ON id = assignment_id
"""

RECORD_ORDER = "estimation_start NULLS LAST, key, assignment_id, assigned_to NULLS LAST"


def planned_files_sql(max_rows: int) -> str:
    """Return SQL listing the planned export files and their key ranges for a row limit."""
    return f"""
    SELECT mission_id || '_assignmentExport.csv' AS file_name, mission_id,
           min_key AS key_from, max_key AS key_to
    FROM ({MISSION_STATS_SQL}) WHERE item_count < {max_rows}
    UNION ALL
    SELECT mission_id || '_assignmentExportPart' || first || '.csv', mission_id,
           first, first + {max_rows}
    FROM (SELECT mission_id, unnest(generate_series(min_key, max_key, {max_rows + 1})) AS first
          FROM ({MISSION_STATS_SQL}) WHERE item_count >= {max_rows})
    """


def files_with_items_sql(rows: str, max_rows: int) -> str:
    """Return SQL that left-joins each planned ``file`` to the ``item`` rows in its key range."""
    return f"""({planned_files_sql(max_rows)}) file LEFT JOIN ({rows}) item
    ON item.mission_id = file.mission_id AND key BETWEEN key_from AND key_to"""


EXPORT_MANIFEST = f"""
SELECT file.*, count(key) AS row_count,
       first(assignment_id ORDER BY {RECORD_ORDER}) AS first_id,
       last(assignment_id ORDER BY {RECORD_ORDER}) AS last_id
FROM {files_with_items_sql(SORTABLE_EXPORT, 4500)} GROUP BY ALL
"""

EXPORT_FOLDER_CONTENTS = f"""
SELECT file.mission_id, count(DISTINCT file_name) AS file_count, count(key) AS row_count,
       count(DISTINCT assignment_id) AS item_count
FROM {files_with_items_sql(SORTABLE_EXPORT, 4500)} GROUP BY ALL
"""

EXPORT_STRICT_ROW_LIMIT = f"""
SELECT mission_id, before // 400 + 1 AS file_no, before % 400 + 1 AS record_no,
       assignment_id, assigned_to
FROM (SELECT *, row_number() OVER (PARTITION BY mission_id ORDER BY {RECORD_ORDER}) - 1 AS before
      FROM ({SORTABLE_EXPORT}))
"""

_BOTH_EXPORTS = f"""
SELECT *, 1 AS pre, 0 AS post FROM ({ITEM_EXPORT})
UNION ALL SELECT *, 0, 1 FROM ({with_migrated_tables_sql(ITEM_EXPORT)})
"""

EXPORT_CHANGED_MISSIONS = f"""
SELECT mission_id,
       CASE WHEN sum(pre) = 0 THEN 'created' WHEN sum(post) = 0 THEN 'removed'
            WHEN bool_and(pre = post) THEN 'kept' ELSE 'rewritten' END AS action,
       sum(pre)::BIGINT AS pre_rows, sum(post)::BIGINT AS post_rows
FROM (SELECT * EXCLUDE (pre, post), sum(pre) AS pre, sum(post) AS post
      FROM ({_BOTH_EXPORTS}) GROUP BY ALL)
GROUP BY mission_id
"""

_DIFFERING = ", ".join(
    (
        f"if(list_sort(list({name}) FILTER (pre))"
        f" IS DISTINCT FROM list_sort(list({name}) FILTER (post)),"
        f" '{name}', NULL)"
        if name == "assigned_to"
        else f"if(max({name}) FILTER (pre) IS DISTINCT FROM max({name}) FILTER (post), '{name}', NULL)"
    )
    for name in sorted(set(EXPORT_COLUMNS) - {"assignment_id"})
)

EXPORT_MIGRATION_DIFF = f"""
SELECT assignment_id,
       CASE WHEN pre_rows = 0 THEN 'added' WHEN post_rows = 0 THEN 'removed'
            ELSE 'changed' END AS change,
       pre_rows, post_rows, if(change = 'changed', differing, NULL) AS changed_columns
FROM (SELECT assignment_id, sum(pre)::BIGINT AS pre_rows, sum(post)::BIGINT AS post_rows,
             concat_ws(',', {_DIFFERING}) AS differing
      FROM ({_BOTH_EXPORTS}) GROUP BY assignment_id)
WHERE differing <> ''
"""

EXPORT_READ_BACK = f"""
WITH item AS (
    SELECT assignment_id, mission_id, count(*) AS records,
           string_agg(DISTINCT assigned_to, '; ' ORDER BY assigned_to) AS assignees,
           title, export.description, export.priority, export.percent_complete,
           w.start_date::DATE AS start_date, w.end_date::DATE AS end_date,
           estimation_start::DATE AS created_day
    FROM ({ITEM_EXPORT}) export JOIN work_item w ON id = assignment_id GROUP BY ALL
)
SELECT *, CASE WHEN NOT regexp_matches(coalesce(title, ''), '[^ ]') THEN 'no_title'
               WHEN end_date < start_date THEN 'ends_before_start'
               WHEN percent_complete NOT BETWEEN 0 AND 100 THEN 'bad_percent' END AS problem
FROM item
"""

MISSION_EXPORT_SIZING = f"""
SELECT stats.*, item_count - count(DISTINCT assignment_id) AS unknown_creator_items,
       count(assignment_id) AS export_rows, item_count >= 4500 AS is_split
FROM ({MISSION_STATS_SQL}) stats LEFT JOIN ({ITEM_EXPORT}) USING (mission_id)
GROUP BY mission_id, item_count, min_key, max_key
"""

EXPORT_FILE_PLAN = union_all_sql(
    f"SELECT {max_rows} AS max_rows, file.*, count(key) AS item_count "
    f"FROM {files_with_items_sql(COUNTED_ITEMS_SQL, max_rows)} GROUP BY ALL"
    for max_rows in (400, 4500)
)

EXPORT_EXCLUSION_AUDIT = """
WITH link_end AS (
    SELECT unnest([origin_id, nullif(target_id, origin_id)]) AS id FROM liaison WHERE NOT is_deleted
)
SELECT w.id AS assignment_id,
       CASE WHEN a.id IS NULL THEN 'no_article' WHEN a.is_deleted THEN 'deleted'
            WHEN a.is_deleted IS NULL THEN 'unknown_flag' WHEN f.id IS NULL THEN 'no_folder'
            WHEN f.mission_id IS NULL THEN 'no_mission' WHEN u.id IS NULL THEN 'no_creator'
       END AS reason,
       f.mission_id, (SELECT count(*) FROM link_end WHERE link_end.id = w.id) AS live_links
FROM work_item w
LEFT JOIN article a ON a.id = w.id
LEFT JOIN folder f ON f.id = a.folder_id
LEFT JOIN user_info u ON u.id = a.created_by_id
WHERE reason IS NOT NULL
"""

EXPORT_LINK_RECOVERY = f"""
WITH item AS (SELECT assignment_id AS id, * FROM ({_ITEMS_ONCE})),
link(link_type, origin_id, target_id) AS (
    SELECT 'assignmentDependency', id, unnest(split(successors, ',')) FROM item
    UNION ALL SELECT 'assignmentDependency', unnest(split(predecessors, ',')), id FROM item
    UNION ALL SELECT 'Generic', least(id, far), greatest(id, far)
              FROM (SELECT id, unnest(split(associations, ',')) AS far FROM item)
)
SELECT *, origin_id IN (SELECT id FROM item) AND target_id IN (SELECT id FROM item) AS restorable
FROM (SELECT *, count(*) AS mentions FROM link GROUP BY ALL)
"""

EXPORT_CROSS_FILE_DEPENDENCIES = f"""
WITH place AS (
    SELECT DISTINCT assignment_id AS id, file.* FROM {files_with_items_sql(SORTABLE_EXPORT, 400)}
)
SELECT origin_id, target_id, o.file_name AS origin_file, t.file_name AS target_file,
       CASE WHEN o.id IS NULL OR t.id IS NULL THEN 'not_exported'
            WHEN o.mission_id <> t.mission_id THEN 'other_mission' ELSE 'other_file' END AS kind,
       count(*) AS link_rows
FROM liaison LEFT JOIN place o ON o.id = origin_id LEFT JOIN place t ON t.id = target_id
WHERE liaison_type_name = 'assignmentDependency' AND NOT is_deleted
  AND origin_id IS NOT NULL AND target_id IS NOT NULL AND o.file_name IS DISTINCT FROM t.file_name
GROUP BY ALL
"""

EXPORT_OVERSIZE_FIELDS = f"""
SELECT assignment_id, column_name, mission_id, strlen(text) AS byte_length,
       length(text) AS char_length
FROM ({_ITEMS_ONCE}) UNPIVOT (text FOR column_name IN ({", ".join(FREE_TEXT_COLUMNS + LINK_LISTS)}))
WHERE byte_length > 4000
"""

AMBIGUOUS_USER_NAMES = f"""
WITH named AS (
    SELECT id AS user_id, translate(trim(full_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                    'abcdefghijklmnopqrstuvwxyz') AS name_key
    FROM user_info
), item AS ({LIVE_ITEMS_SQL})
SELECT *, count(*) OVER (PARTITION BY name_key) AS namesakes,
       (SELECT count(*) FROM item WHERE created_by_id = named.user_id) AS created_items,
       (SELECT count(DISTINCT id) FROM ({ASSIGNEES_SQL}) link JOIN item USING (id)
        WHERE link.user_id = named.user_id) AS assigned_items
FROM named WHERE name_key <> '' QUALIFY namesakes > 1
"""
