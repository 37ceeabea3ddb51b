"""DuckDB SQL queries that reproduce the results of the maintenance jobs."""

from workferry.model import NUMBERED_TABLES
from workferry.plans.duckdb_sql import column_list_sql, union_all_sql
from workferry.plans.folders.duckdb_sql import FOLDERS_REACHED
from workferry.plans.reconcile.duckdb_sql import RENUMBERED_ITEM_MATCHES

DUPLICATE_KEY_CLEANUP = union_all_sql(f"""
    WITH original AS (FROM {table}_post INTERSECT SELECT {column_list_sql(table)} FROM {table}),
    repeated AS (
        SELECT id, count(*) AS copies, count(DISTINCT ({column_list_sql(table)})) AS versions
        FROM {table}_post GROUP BY id HAVING copies > 1
    )
    SELECT '{table}_post' AS table_name, repeated.*,
           CASE WHEN versions = 1 THEN 'identical' WHEN original.id IS NOT NULL THEN 'source_match'
                ELSE 'quarantined' END AS resolution,
           copies - (resolution <> 'quarantined')::INT AS removed_rows
    FROM repeated LEFT JOIN original ON original.id = repeated.id
    """ for table in NUMBERED_TABLES)

MIGRATION_REPAIR_MERGE = f"""
WITH source AS (SELECT {column_list_sql("article")} FROM article),
single AS (FROM article_post QUALIFY count(*) OVER (PARTITION BY id) = 1)
SELECT *, CASE WHEN id NOT IN (SELECT id FROM article_post) THEN 'inserted'
               WHEN id IN (SELECT id FROM (FROM source INTERSECT FROM single)) THEN 'kept'
               ELSE 'replaced' END AS action
FROM source
UNION ALL
SELECT *, 'post_only' FROM article_post ANTI JOIN source USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY {column_list_sql("article")}) = 1
"""

RENUMBERED_LINK_REPAIR = f"""
SELECT old_id, new_id, count(id) AS repaired_ends
FROM ({RENUMBERED_ITEM_MATCHES})
LEFT JOIN (SELECT unnest([origin_id, target_id]) AS id FROM liaison_post) ON id = old_id
WHERE unambiguous GROUP BY ALL
"""

_DELETED = "(SELECT id FROM article WHERE is_deleted)"
_IN_USE = """(SELECT id FROM folder WHERE is_deleted IS NOT TRUE
    OR id IN (SELECT folder_id FROM article WHERE is_deleted IS NOT TRUE))"""
_ARCHIVED = {
    "work_item": f"id IN {_DELETED}",
    "article": "is_deleted",
    "folder": f"""id NOT IN {_IN_USE}
        AND id NOT IN (SELECT reached FROM ({FOLDERS_REACHED}) WHERE id IN {_IN_USE})""",
    "liaison": f"is_deleted OR origin_id IN {_DELETED} OR target_id IN {_DELETED}",
    "field_value": f"article_id IN {_DELETED}",
}

PURGE_DELETED_ROWS = union_all_sql(
    f"""SELECT '{table}' AS table_name, count(*) AS source_rows,
        count(*) FILTER (gone IS NOT TRUE) AS kept_rows, count(*) FILTER (gone) AS archived_rows
        FROM (SELECT {condition} AS gone FROM {table})"""
    for table, condition in _ARCHIVED.items()
)
