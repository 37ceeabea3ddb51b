"""DuckDB SQL for the sampled row check and for the exact values the other estimates approximate."""

from workferry.model import KEYED_TABLES, SCHEMAS
from workferry.plans.duckdb_sql import COUNTED_ITEMS_SQL, column_list_sql, union_all_sql

SAMPLED_ROW_CHECK = union_all_sql(f"""
    WITH drawn AS (
        FROM (SELECT id FROM {table} UNION SELECT id FROM {table}_post) WHERE md5(id) LIKE '0%'
    ), whole AS (
        SELECT {column_list_sql(table)} FROM {table}
        INTERSECT (FROM {table}_post QUALIFY count(*) OVER (PARTITION BY id) = 1)
    )
    SELECT '{table}' AS table_name, count(*) AS sampled_ids,
           count(*) - count(whole.id) AS damaged_ids,
           damaged_ids / nullif(sampled_ids, 0) AS damage_rate,
           sqrt(damage_rate * (1 - damage_rate) / sampled_ids) AS standard_error
    FROM drawn LEFT JOIN whole ON whole.id = drawn.id
    """ for table in KEYED_TABLES)

EXACT_DISTINCT_VALUES = union_all_sql(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name,
        (SELECT count({name}) FROM {table}) AS pre_filled,
        (SELECT count({name}) FROM {table}_post) AS post_filled,
        (SELECT count(DISTINCT {name}) FROM {table}) AS pre_distinct,
        (SELECT count(DISTINCT {name}) FROM {table}_post) AS post_distinct"""
    for table, schema in SCHEMAS.items()
    for name in schema.names
)

SORTED_TEXT_SIZES = f"""
SELECT mission_id,
       list_sort(list(strlen(concat(description, planned, accomplishments, issues, title))))
           AS sizes
FROM ({COUNTED_ITEMS_SQL}) GROUP BY ALL
"""

EXACT_DEGREES = """
SELECT id, count(*) AS degree
FROM (SELECT unnest([origin_id, target_id]) AS id FROM liaison WHERE NOT is_deleted)
WHERE id IS NOT NULL GROUP BY id
"""

EXACT_LOST_LINKS = f"""
SELECT {column_list_sql("liaison")}, count(*) AS pre_copies
FROM (SELECT *, false AS post FROM liaison UNION ALL SELECT *, true FROM liaison_post)
GROUP BY ALL HAVING NOT bool_or(post)
"""
