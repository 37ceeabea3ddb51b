"""DuckDB reference queries for the streaming jobs' results once all input has been processed."""

from workferry.plans.duckdb_sql import (
    MISSION_STATS_SQL,
    accepted_changes_sql,
    keyed_rows_sql,
)
from workferry.plans.export.duckdb_sql import ITEM_LINK_LISTS

MISSION_SIZES = f"""
SELECT *, if(item_count < 400, 1, (max_key - min_key) // 401 + 1) AS file_count
FROM ({MISSION_STATS_SQL})
"""

LINKED_ITEM_LISTS = (
    f"SELECT * EXCLUDE (entry_count) FROM ({ITEM_LINK_LISTS}) WHERE entry_count > 0"
)

JOINED_ITEM_ARTICLES = """
SELECT DISTINCT id, status, estimation_start, folder_id, title
FROM work_item_post JOIN article_post USING (id) WHERE NOT is_deleted
"""

ROW_VERIFICATION_STATUSES = """
SELECT id, count(b.id) AS arrivals,
       count(*) FILTER (a.id = b.id AND (a.folder_id, a.created_by_id, a.title, a.is_deleted)
           IS NOT DISTINCT FROM (b.folder_id, b.created_by_id, b.title, b.is_deleted))
           AS equal_arrivals,
       CASE WHEN arrivals = 0 THEN 'missing' WHEN count(a.id) = 0 THEN 'unexpected'
            WHEN equal_arrivals < arrivals THEN 'different' WHEN arrivals > 1 THEN 'repeated'
            ELSE 'verified' END AS verdict
FROM article a FULL JOIN article_post b USING (id) GROUP BY id
"""

MONTHLY_LOAD_PROGRESS = """
SELECT coalesce(strftime(estimation_start, '%Y-%m'), 'unknown') AS month,
       count(*) FILTER (NOT loaded) AS expected_items, count(*) FILTER (loaded) AS loaded_rows,
       count(DISTINCT id) FILTER (loaded) AS loaded_items,
       count(*) FILTER (id NOT IN (SELECT id FROM work_item_post)) AS outstanding_items
FROM (SELECT id, estimation_start, false AS loaded FROM work_item
      UNION ALL SELECT id, estimation_start, true FROM work_item_post)
GROUP BY ALL
"""

_LATEST_PER_KEY = """
QUALIFY row_number() OVER (PARTITION BY table_name, row_key
                           ORDER BY committed_at DESC NULLS LAST, change_id DESC) = 1
"""

ROWS_AFTER_CHANGES = f"""
WITH deciding AS (FROM ({accepted_changes_sql("source_change")}) {_LATEST_PER_KEY})
SELECT table_name, row_key, md5(content) AS row_md5, change_id
FROM deciding WHERE content IS NOT NULL
UNION ALL SELECT table_name, row_key, md5(content), NULL
FROM ({keyed_rows_sql()}) ANTI JOIN deciding USING (table_name, row_key)
"""

MISMATCHED_KEYS = f"""
WITH opening AS (
    SELECT table_name, row_key, NULL::TIMESTAMP AS committed_at, 0 AS change_id,
           if(min(content) = max(content), min(content), 'several') AS content
    FROM ({keyed_rows_sql()}) WHERE row_key IS NOT NULL GROUP BY table_name, row_key
), source AS (FROM opening UNION ALL ({accepted_changes_sql("source_change")})),
target AS (FROM opening UNION ALL ({accepted_changes_sql("target_change")})),
horizon AS (SELECT max(committed_at) - INTERVAL 5 MINUTE FROM (FROM source UNION ALL FROM target)),
due AS (FROM source WHERE (committed_at > (FROM horizon)) IS NOT TRUE {_LATEST_PER_KEY})
SELECT table_name, row_key,
       CASE WHEN due.content IS NOT DISTINCT FROM held OR EXISTS (
                FROM source s WHERE s.table_name = pair.table_name AND s.row_key = pair.row_key
                AND s.committed_at > (FROM horizon) AND s.content IS NOT DISTINCT FROM held)
            THEN 'lagging' WHEN held IS NULL THEN 'missing' WHEN wanted IS NULL THEN 'unexpected'
            ELSE 'different' END AS verdict, source_changed_at, target_changed_at
FROM (SELECT table_name, row_key, s.content AS wanted, t.content AS held,
             s.committed_at AS source_changed_at, t.committed_at AS target_changed_at
      FROM (FROM source {_LATEST_PER_KEY}) s
      FULL JOIN (FROM target {_LATEST_PER_KEY}) t USING (table_name, row_key)) pair
LEFT JOIN due USING (table_name, row_key) WHERE wanted IS DISTINCT FROM held
"""
