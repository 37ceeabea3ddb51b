"""DuckDB SQL versions of the reconciliation queries, excluding the Spark-specific table digests."""

from itertools import combinations

from workferry.model import (
    KEYED_TABLES,
    MIGRATED_SCHEMAS,
    NUMBERED_TABLES,
    SCHEMAS,
    TRACKER_TABLES,
)
from workferry.plans.duckdb_sql import (
    ASSIGNEES_SQL,
    LIVE_ITEMS_SQL,
    accepted_changes_sql,
    column_list_sql,
    with_migrated_tables_sql,
    encode_record_sql,
    record_text_sql,
    multiset_equals_sql,
    union_all_sql,
)
from workferry.plans.reconcile.integrity import FOREIGN_KEYS

BASELINE_COUNTS = union_all_sql(
    f"SELECT '{table}' AS table_name, count(*) AS premig_cnt, 1::BIGINT AS marker_rows FROM {table}"
    for table in (*TRACKER_TABLES, "field_value")
)

TABLE_VERDICTS = union_all_sql(
    f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS premig_cnt,
        (SELECT count(*) FROM {table}_post) AS pstmig_cnt,
        {multiset_equals_sql(f"SELECT {column_list_sql(table)} FROM {table}", f"FROM {table}_post")} AS matches"""
    for table in TRACKER_TABLES
)

REPORTED_COUNTS = f"""
SELECT table_name AS tablename, premig_cnt AS premigrationcount, pstmig_cnt AS postmigrationcount
FROM ({TABLE_VERDICTS}) WHERE NOT matches
UNION ALL SELECT 'field_value', count(*), NULL FROM field_value HAVING count(*) > 0
UNION ALL SELECT 'custom_field', NULL, count(*) FROM field_value HAVING count(*) > 0
"""


def row_digests_sql(tables: tuple[str, ...], suffix: str = "") -> str:
    """Return SQL selecting ``table_name, row_key, digest`` for each source or migrated row."""
    return union_all_sql(
        f"SELECT '{table}' AS table_name, id AS row_key, md5({record_text_sql(table)}) AS digest "
        f"FROM {table}{suffix}"
        for table in tables
    )


ROW_DIGEST_BASELINE = (
    f"SELECT * RENAME (digest AS pre_md5) FROM ({row_digests_sql(KEYED_TABLES)})"
)

_CHOICES_TEXT = r"""'{' || array_to_string(list_transform(choices, lambda c:
    CASE WHEN c IS NULL THEN 'NULL'
         WHEN lower(c) = 'null' OR regexp_matches(c, '^$|[\t\n\v\f\r ,{}"\\]')
         THEN '"' || regexp_replace(c, '(["\\])', '\\\1', 'g') || '"' ELSE c END), ',') || '}'"""
_EDIT_TEXT = encode_record_sql(["last_edit.user_id", "last_edit.edited_at::VARCHAR"])
_FIELD_TEXTS = [
    *(f"{name}::VARCHAR" for name in ("id", "article_id", "field_name", "text_value")),
    "number_value::VARCHAR",
    "date_value::VARCHAR",
    "(flag_value::VARCHAR)[1]",
    _CHOICES_TEXT,
    r"'\x' || lower(hex(raw_value))",
    f"if(last_edit IS NULL, NULL, {_EDIT_TEXT})",
]

ROW_DIGESTS_ALL_TYPES = f"""
SELECT *, md5(row_text) AS row_md5
FROM (SELECT id, {encode_record_sql(_FIELD_TEXTS)} AS row_text FROM field_value)
"""

ROW_DIFF = f"""
WITH post AS (
    SELECT table_name, row_key, count(*) AS copies,
           if(copies = 1, min(digest), md5(string_agg(digest, '' ORDER BY digest))) AS post_md5
    FROM ({row_digests_sql(KEYED_TABLES, "_post")}) GROUP BY table_name, row_key
)
SELECT table_name, row_key,
       CASE WHEN pre_md5 IS NULL THEN 'added' WHEN copies IS NULL THEN 'removed'
            WHEN copies > 1 THEN 'repeated' ELSE 'changed' END AS change,
       pre_md5, post_md5, coalesce(copies, 0) AS post_rows
FROM ({ROW_DIGEST_BASELINE}) FULL JOIN post USING (table_name, row_key)
WHERE pre_md5 IS DISTINCT FROM post_md5
"""


def _copies(pre: str, post: str) -> str:
    return f"""
    SELECT * EXCLUDE (side), count(*) FILTER (side = 0) AS pre_copies,
           count(*) FILTER (side = 1) AS post_copies
    FROM (SELECT *, 0 AS side FROM ({pre}) UNION ALL SELECT *, 1 FROM ({post})) GROUP BY ALL
    """


def _numeric_key_sql(id_col: str, fallback: int) -> str:
    return f"if(regexp_full_match({id_col}[5:], '[0-9]{{1,18}}'), {id_col}[5:]::BIGINT, {fallback})"


LINK_MULTISET_DIFF = f"""
SELECT *, CASE WHEN pre_copies = 0 THEN 'added' WHEN post_copies = 0 THEN 'removed'
               WHEN post_copies > pre_copies THEN 'more' ELSE 'fewer' END AS change
FROM ({_copies("FROM liaison", "FROM liaison_post")}) WHERE pre_copies <> post_copies
"""

_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

LINK_CHANGE_CAUSES = f"""
WITH changed AS (
    SELECT *, origin_id AS o, target_id AS t, liaison_type_name AS type, is_deleted AS flag,
           {_LOWER.format("trim(type, ' ')")} AS plain, post_copies < pre_copies AS lost
    FROM ({LINK_MULTISET_DIFF})
)
SELECT {column_list_sql("liaison")}, pre_copies, post_copies,
       CASE WHEN EXISTS (FROM changed b WHERE (b.o, b.t, b.type, b.lost)
                         IS NOT DISTINCT FROM (a.o, a.t, a.type, NOT a.lost)) THEN 'flag_changed'
            WHEN EXISTS (FROM changed b WHERE (b.t, b.o, b.type, b.flag, b.lost)
                         IS NOT DISTINCT FROM (a.o, a.t, a.type, a.flag, NOT a.lost))
            THEN 'reversed'
            WHEN EXISTS (FROM changed b WHERE (b.o, b.t, b.plain, b.flag, b.lost)
                         IS NOT DISTINCT FROM (a.o, a.t, a.plain, a.flag, NOT a.lost))
            THEN 'type_respelt'
            WHEN lost THEN 'lost' WHEN pre_copies > 0 THEN 'doubled' ELSE 'new' END AS cause
FROM changed a
"""

_FORGIVEN = {
    "string": "nullif(rtrim(replace({}, chr(13), ''), ' '), '')",
    "timestamp_ntz": "date_trunc('second', {})",
}


def _match_count_sql(table: str, normalizers: dict[str, str]) -> str:
    select_list = ", ".join(
        normalizers.get(field.dataType.typeName(), "{}").format(field.name)
        for field in SCHEMAS[table]
    )
    return f"""(SELECT count(*) FROM
        (SELECT {select_list} FROM {table} INTERSECT ALL SELECT {select_list} FROM {table}_post))"""


_MATCH_COUNTS = union_all_sql(
    f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS pre_rows,
        (SELECT count(*) FROM {table}_post) AS post_rows, {_match_count_sql(table, {})} AS exact_matches,
        {_match_count_sql(table, _FORGIVEN)} AS tolerant_matches"""
    for table in TRACKER_TABLES
)

TOLERANT_RECONCILIATION = f"""
SELECT *, pre_rows - tolerant_matches AS pre_unmatched,
       post_rows - tolerant_matches AS post_unmatched
FROM ({_MATCH_COUNTS})
"""


def _agree(one: str, other: str, columns: list[str]) -> str:
    return " AND ".join(
        f"{one}.{name} IS NOT DISTINCT FROM {other}.{name}" for name in columns
    )


RENUMBERED_ITEM_MATCHES = f"""
SELECT *, count(*) OVER (PARTITION BY old_id) = 1 AND count(*) OVER (PARTITION BY new_id) = 1
    AS unambiguous
FROM (
    SELECT o.id AS old_id, n.id AS new_id,
           bool_or({_agree("o", "n", SCHEMAS["work_item"].names[1:])}) AS identical
    FROM (FROM work_item ANTI JOIN work_item_post USING (id)) o
    JOIN (FROM work_item_post ANTI JOIN work_item USING (id)) n
      ON date_trunc('second', o.estimation_start) = date_trunc('second', n.estimation_start)
     AND {_agree("o", "n", ["priority", "start_date", "end_date", "estimated_hours"])}
    GROUP BY ALL
)
"""

KEY_RANGE_DIGESTS = f"""
WITH digested AS (
    SELECT *, false AS post FROM ({row_digests_sql(NUMBERED_TABLES)})
    UNION ALL SELECT *, true FROM ({row_digests_sql(NUMBERED_TABLES, "_post")})
)
SELECT table_name, if(key < 0, -1, key // 400 * 400) AS range_start,
       count(*) FILTER (NOT post) AS pre_rows, count(*) FILTER (post) AS post_rows,
       md5(string_agg(digest, '' ORDER BY key, digest) FILTER (NOT post)) AS pre_md5,
       md5(string_agg(digest, '' ORDER BY key, digest) FILTER (post)) AS post_md5,
       coalesce(pre_md5 = post_md5, false) AS matches
FROM (SELECT *, {_numeric_key_sql("row_key", -1)} AS key FROM digested) GROUP BY table_name, range_start
"""

RECOPY_KEY_SPANS = f"""
SELECT table_name, min(range_start) AS key_from,
       max(if(range_start < 0, -1, range_start + 399)) AS key_to,
       sum(pre_rows)::BIGINT AS pre_rows, sum(post_rows)::BIGINT AS post_rows
FROM (SELECT *, count(*) FILTER (gap > 400) OVER in_order AS span
      FROM (SELECT *, range_start - lag(if(range_start < 0, -400, range_start)) OVER in_order AS gap
            FROM ({KEY_RANGE_DIGESTS}) WHERE NOT matches
            WINDOW in_order AS (PARTITION BY table_name ORDER BY range_start))
      WINDOW in_order AS (PARTITION BY table_name ORDER BY range_start))
GROUP BY table_name, span
"""

DIGEST_DRILLDOWN = f"""
SELECT level::INT AS level, key >> (4 * level) << (4 * level) AS range_start,
       sum(pre_copies)::BIGINT AS pre_rows, sum(post_copies)::BIGINT AS post_rows,
       (count(DISTINCT key >> (4 * level - 4)) FILTER (pre_copies <> post_copies))::INT
           AS differing_children
FROM (SELECT *, {_numeric_key_sql("id", 0)} AS key, unnest(range(1, 9)) AS level
      FROM ({_copies("FROM work_item", "FROM work_item_post")}))
GROUP BY ALL HAVING differing_children > 0
"""

LOST_KEY_RUNS = union_all_sql(f"""
    SELECT '{table}' AS table_name, first(id ORDER BY key, id) AS first_id,
           last(id ORDER BY key, id) AS last_id, min(key) AS first_key, max(key) AS last_key,
           count(*) AS lost_rows
    FROM (SELECT *, count(*) FILTER (survived) OVER (ORDER BY key, id) AS run
          FROM (SELECT id, id[5:]::BIGINT AS key, id IN (SELECT id FROM {table}_post) AS survived
                FROM {table}))
    WHERE NOT survived GROUP BY run
    """ for table in NUMBERED_TABLES)

_CAUSES = {
    "string": rf"""
        WHEN trim(old, ' ') = trim(new, ' ') THEN 'trimmed'
        WHEN replace(old, chr(13), '') = replace(new, chr(13), '') THEN 'line_ends'
        WHEN starts_with(old, new) THEN 'truncated'
        WHEN regexp_replace(old, '[^\x00-\x7f]', '?', 'g') = new THEN 'encoding'
        WHEN {_LOWER.format("old")} = {_LOWER.format("new")} THEN 'case'""",
    "timestamp_ntz": """
        WHEN date_trunc('second', old) = new THEN 'fraction_cut'
        WHEN (epoch_us(new) - epoch_us(old)) % 3600000000 = 0 THEN 'hour_shift'""",
}


def _changed_cells_sql(name: str, kind: str) -> str:
    cast_template = (
        "strftime({}, '%Y-%m-%d %H:%M:%S.%f')"
        if kind == "timestamp_ntz"
        else "{}::VARCHAR"
    )
    return f"""
    SELECT DISTINCT id, '{name}' AS column_name, {cast_template.format("old")} AS pre_value,
           {cast_template.format("new")} AS post_value,
           CASE WHEN new IS NULL THEN 'nulled' WHEN old IS NULL THEN 'filled'
                {_CAUSES.get(kind, "")} ELSE 'other' END AS cause
    FROM (SELECT id, a.{name} AS old, b.{name} AS new
          FROM work_item a JOIN work_item_post b USING (id))
    WHERE old IS DISTINCT FROM new
    """


CELL_CHANGES = union_all_sql(
    _changed_cells_sql(field.name, field.dataType.typeName())
    for field in SCHEMAS["work_item"][1:]
)

SWAPPED_COLUMNS = union_all_sql(
    f"""SELECT DISTINCT id, '{x.name}' AS one_column, '{y.name}' AS other_column
        FROM work_item a JOIN work_item_post b USING (id)
        WHERE a.{x.name} IS DISTINCT FROM a.{y.name}
          AND (a.{x.name}, a.{y.name}) IS NOT DISTINCT FROM (b.{y.name}, b.{x.name})"""
    for x, y in combinations(SCHEMAS["work_item"][1:], 2)
    if x.dataType == y.dataType
)


def _column_profile_sql(table: str, name: str) -> str:
    pre_type, post_type = (
        schemas[table][name].dataType.simpleString()
        for schemas in (SCHEMAS, MIGRATED_SCHEMAS)
    )
    length_expr = f"length({name})" if pre_type == "string" else "NULL::BIGINT"
    return f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name,
           '{pre_type}' AS pre_type, '{post_type}' AS post_type,
           coalesce(max(pre_copies) FILTER ({name} IS NULL), 0) AS pre_nulls,
           coalesce(max(post_copies) FILTER ({name} IS NULL), 0) AS post_nulls,
           count({name}) FILTER (pre_copies > 0) AS pre_distinct,
           count({name}) FILTER (post_copies > 0) AS post_distinct,
           max({length_expr}) FILTER (pre_copies > 0) AS pre_max_length,
           max({length_expr}) FILTER (post_copies > 0) AS post_max_length,
           count(*) FILTER (pre_copies <> post_copies) = 0 AS same_values
    FROM ({_copies(f"SELECT {name} FROM {table}", f"SELECT {name} FROM {table}_post")})
    """


COLUMN_PROFILE_COMPARE = union_all_sql(
    [
        _column_profile_sql(table, name)
        for table, schema in SCHEMAS.items()
        for name in schema.names
    ]
    + [
        f"SELECT '{table}', 'oid', 'bigint', NULL, count(*) - count(oid), NULL, "
        f"count(DISTINCT oid), NULL, NULL, NULL, false FROM {table}"
        for table in ("article", "folder")
    ]
)

_PLACED_ITEMS = """
SELECT f.mission_id, w.*, a.folder_id, a.created_by_id, a.title, a.is_deleted
FROM work_item w JOIN article a ON a.id = w.id JOIN folder f ON f.id = a.folder_id
WHERE f.mission_id IS NOT NULL
"""

MISSION_RECONCILIATION = f"""
SELECT mission_id, count(*) FILTER (pre) AS pre_items, count(*) FILTER (post) AS post_items,
       count(*) FILTER (NOT post) AS left_items, count(*) FILTER (NOT pre) AS arrived_items,
       count(*) FILTER (versions > 1) AS changed_items,
       left_items + arrived_items + changed_items = 0 AS intact
FROM (SELECT mission_id, id, sum(pre_copies) > 0 AS pre, sum(post_copies) > 0 AS post,
             count(*) AS versions
      FROM ({_copies(_PLACED_ITEMS, with_migrated_tables_sql(_PLACED_ITEMS))}) GROUP BY ALL)
GROUP BY mission_id
"""

_WORKLOAD = f"""
SELECT DISTINCT user_id, id, coalesce(estimated_hours, 0) AS hours
FROM ({ASSIGNEES_SQL}) JOIN ({LIVE_ITEMS_SQL}) USING (id) WHERE full_name IS DISTINCT FROM 'nobody'
"""

ASSIGNEE_WORKLOAD_COMPARE = f"""
SELECT user_id, count(pre.hours) AS pre_items, count(post.hours) AS post_items,
       coalesce(sum(pre.hours), 0)::BIGINT AS pre_hours,
       coalesce(sum(post.hours), 0)::BIGINT AS post_hours,
       count(*) - post_items AS lost_items, count(*) - pre_items AS gained_items
FROM ({_WORKLOAD}) pre FULL JOIN ({with_migrated_tables_sql(_WORKLOAD)}) post USING (user_id, id)
GROUP BY user_id
"""


def _orphans_sql(table: str, name: str, suffix: str) -> str:
    target_ids = union_all_sql(
        f"SELECT id FROM {target}{suffix}" for target in FOREIGN_KEYS[table, name]
    )
    return f"SELECT {name} FROM {table}{suffix} WHERE {name} IS NOT NULL AND {name} NOT IN ({target_ids})"


REFERENCE_INTEGRITY_COMPARE = union_all_sql(f"""
    WITH pre AS ({_orphans_sql(table, name, "")}), post AS ({_orphans_sql(table, name, "_post")})
    SELECT '{table}.{name}' AS reference_name,
           (SELECT count(*) FROM {table} WHERE {name} IS NULL) AS pre_nulls,
           (SELECT count(*) FROM {table}_post WHERE {name} IS NULL) AS post_nulls,
           (SELECT count(*) FROM pre) AS pre_orphans, (SELECT count(*) FROM post) AS post_orphans,
           (SELECT count(*) FROM (FROM post EXCEPT FROM pre)) AS newly_broken
    """ for table, name in FOREIGN_KEYS)

LINK_QUALITY_AUDIT = """
WITH known AS (SELECT id FROM article UNION SELECT id FROM user_info),
deleted AS (SELECT id FROM article WHERE is_deleted),
link AS (
    SELECT liaison_type_name, origin_id AS a, target_id AS b, NOT is_deleted AS live,
           live AND a IS NOT NULL AND b IS NOT NULL AS whole
    FROM liaison
), judged AS (
    SELECT *, a NOT IN (FROM known) OR b NOT IN (FROM known) AS dangling,
           a IN (FROM deleted) OR b IN (FROM deleted) AS dead,
           EXISTS (FROM link back WHERE back.whole AND back.a = link.b AND back.b = link.a
                   AND back.liaison_type_name IS NOT DISTINCT FROM link.liaison_type_name) AS mutual
    FROM link
)
SELECT liaison_type_name, count(*) AS link_rows, count(*) FILTER (live) AS live_rows,
       count(*) FILTER (live AND NOT whole) AS null_end_rows,
       count(*) FILTER (whole AND a = b) AS self_links,
       count(*) FILTER (whole) - count(DISTINCT (a, b)) FILTER (whole) AS repeated_rows,
       count(DISTINCT (a, b)) FILTER (whole AND mutual AND a < b) AS reciprocal_pairs,
       count(*) FILTER (whole AND dangling) AS dangling_rows,
       count(*) FILTER (whole AND dead) AS deleted_end_rows
FROM judged GROUP BY ALL
"""

REPLICATION_LAG_REPORT = f"""
WITH trip AS (
    SELECT s.table_name, s.committed_at AS sent, min(t.committed_at) AS landed
    FROM ({accepted_changes_sql("source_change")}) s LEFT JOIN ({accepted_changes_sql("target_change")}) t
      ON s.table_name = t.table_name AND s.row_key = t.row_key AND t.committed_at >= s.committed_at
     AND s.content IS NOT DISTINCT FROM t.content
    GROUP BY s.table_name, s.committed_at, s.change_id
), hours AS (
    SELECT table_name, date_trunc('hour', sent) AS hour_start, count(*) AS changes,
           count(landed) AS arrived, list_sort(list(epoch_us(landed) - epoch_us(sent))) AS lags,
           list_distinct(list_append(list(sent), hour_start)) AS instants
    FROM trip GROUP BY table_name, hour_start
), under_way AS (
    SELECT moment.table_name, hour_start, count(landed) AS in_flight
    FROM (SELECT table_name, hour_start, unnest(instants) AS instant FROM hours) moment
    LEFT JOIN trip ON trip.table_name = moment.table_name AND sent <= instant AND instant < landed
    GROUP BY moment.table_name, hour_start, instant
)
SELECT table_name, hour_start, changes, arrived, lags[(arrived + 1) // 2] AS p50_lag_us,
       lags[(99 * arrived + 99) // 100] AS p99_lag_us, lags[arrived] AS max_lag_us, peak_in_flight
FROM hours NATURAL JOIN (
    SELECT table_name, hour_start, max(in_flight) AS peak_in_flight FROM under_way GROUP BY ALL)
"""
