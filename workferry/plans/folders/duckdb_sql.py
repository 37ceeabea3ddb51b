"""DuckDB SQL for the folder reports."""

from workferry.plans.duckdb_sql import LIVE_ITEMS_SQL, with_migrated_tables_sql

FOLDER_ANCESTORS = """
WITH RECURSIVE climb(folder_id, level, ancestor_id) AS (
    SELECT id, 0, id FROM folder WHERE NOT is_deleted
    UNION ALL
    SELECT climb.folder_id, climb.level + 1, up.id
    FROM climb
    JOIN folder here ON here.id = climb.ancestor_id
    JOIN folder up ON up.id = here.parent_folder_id
    WHERE NOT up.is_deleted AND starts_with(up.id, 'assignmentgrp')
)
SELECT climb.*, title AS ancestor_title, level = max(level) OVER (PARTITION BY folder_id) AS is_top
FROM climb JOIN folder ON id = ancestor_id
"""

FOLDER_PATHS = f"""
SELECT id AS folder_id, mission_id, count(level)::INT AS levels,
       string_agg(ancestor_title, ' > ' ORDER BY level DESC) AS path
FROM folder LEFT JOIN ({FOLDER_ANCESTORS}) chain ON chain.folder_id = id
GROUP BY id, mission_id
"""

ITEMS_PER_FOLDER = (
    f"SELECT folder_id, count(*) AS items FROM ({LIVE_ITEMS_SQL}) GROUP BY ALL"
)

AMBIGUOUS_FOLDER_PATHS = f"""
SELECT mission_id, path, count(*) AS folder_count,
       string_agg(folder_id, ',' ORDER BY folder_id) AS folder_ids,
       coalesce(sum(items), 0)::BIGINT AS item_count
FROM ({FOLDER_PATHS}) LEFT JOIN ({ITEMS_PER_FOLDER}) USING (folder_id)
WHERE mission_id IS NOT NULL AND path IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

_DESCRIBED = f"""
SELECT folder_id, path, (parent_folder_id, title, is_deleted) AS own
FROM ({FOLDER_PATHS}) JOIN folder ON id = folder_id
"""

FOLDER_PATH_CHANGES = f"""
SELECT folder_id, pre.path AS pre_path, post.path AS post_path,
       pre.own IS DISTINCT FROM post.own AS own_change, coalesce(items, 0) AS item_count
FROM ({_DESCRIBED}) pre
LEFT JOIN ({with_migrated_tables_sql(_DESCRIBED)}) post USING (folder_id)
LEFT JOIN ({ITEMS_PER_FOLDER}) USING (folder_id)
WHERE pre.path IS DISTINCT FROM post.path
"""

FOLDERS_REACHED = """
WITH RECURSIVE reach(id, reached) AS (
    SELECT f.id, up.id FROM folder f JOIN folder up ON up.id = f.parent_folder_id
    UNION
    SELECT reach.id, up.id
    FROM reach JOIN folder f ON f.id = reached JOIN folder up ON up.id = f.parent_folder_id
)
SELECT * FROM reach
"""

FOLDER_TREE_AUDIT = f"""
WITH reach AS ({FOLDERS_REACHED}),
member AS (
    SELECT f.*, up.id IS NULL AS is_last, f.mission_id <> up.mission_id AS foreign_parent,
           f.id IN (SELECT id FROM reach WHERE id = reached) AS on_loop
    FROM folder f LEFT JOIN folder up ON up.id = f.parent_folder_id
)
SELECT walk.id AS folder_id,
       CASE WHEN bool_or(parent_folder_id IS NULL) THEN 'rooted'
            WHEN bool_or(is_last) THEN 'dangling'
            WHEN bool_and(on_loop) THEN 'in_loop' ELSE 'below_loop' END AS state,
       min(reached) FILTER (is_last OR on_loop) AS top_id,
       CASE WHEN bool_or(is_last) THEN count(*) - 1 END::INT AS depth,
       count(*) FILTER (is_deleted AND reached <> walk.id) > 0 AS under_deleted,
       count(*) FILTER (foreign_parent AND reached = walk.id) > 0 AS foreign_parent
FROM (FROM reach UNION SELECT id, id FROM folder) walk JOIN member ON member.id = reached
GROUP BY walk.id
"""

FOLDER_SUBTREE_TOTALS = f"""
WITH RECURSIVE live AS (FROM folder WHERE NOT is_deleted),
subtree(top, member) AS (
    SELECT id, id FROM live
    UNION
    SELECT top, live.id FROM subtree JOIN live ON live.parent_folder_id = member
)
SELECT top AS folder_id, count(DISTINCT member) AS folder_count,
       count(item.id) FILTER (member = top) AS direct_items, count(item.id) AS subtree_items,
       coalesce(sum(item.estimated_hours), 0)::BIGINT AS estimated_hours,
       coalesce(sum(item.required_hours), 0)::BIGINT AS actual_hours
FROM subtree LEFT JOIN ({LIVE_ITEMS_SQL}) item ON item.folder_id = member
GROUP BY top
"""
