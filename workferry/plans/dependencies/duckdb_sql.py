"""DuckDB SQL for the link graph reports. The naive recursive CTEs only suit small graphs."""

from workferry.plans.duckdb_sql import COUNTED_ITEMS_SQL, MISSION_STATS_SQL


def _edges_sql(link_type: str) -> str:
    return f"""
    SELECT DISTINCT origin_id AS src, target_id AS dst FROM liaison
    WHERE liaison_type_name = '{link_type}' AND NOT is_deleted AND src <> dst
      AND src IN (SELECT id FROM work_item) AND dst IN (SELECT id FROM work_item)
    """


_DEPENDENCIES = _edges_sql("assignmentDependency")

_WITH_REACH = f"""
WITH RECURSIVE edge AS ({_DEPENDENCIES}),
reach(src, dst) AS (
    FROM edge UNION SELECT reach.src, edge.dst FROM reach JOIN edge ON edge.src = reach.dst
),
free AS (
    SELECT id, greatest(estimated_hours, 0)::BIGINT AS hours FROM work_item
    WHERE id NOT IN (SELECT dst FROM reach WHERE src IN (SELECT src FROM reach WHERE src = dst))
)
"""

DEPENDENCY_DATE_CONFLICTS = f"""
SELECT * EXCLUDE (all_week), predecessor_end - successor_start AS overlap_days,
       len(list_filter(range(successor_start, predecessor_end, INTERVAL 1 DAY),
                       lambda day: all_week OR isodow(day) <= 5)) AS overlap_working_days
FROM (SELECT src AS predecessor_id, dst AS successor_id, p.end_date::DATE AS predecessor_end,
             s.start_date::DATE AS successor_start, s.include_weekends AS all_week
      FROM ({_DEPENDENCIES}) JOIN work_item p ON p.id = src JOIN work_item s ON s.id = dst)
WHERE successor_start < predecessor_end
"""

DEPENDENCY_IMPORT_ORDER = f"""{_WITH_REACH},
chain(id, length) AS (
    SELECT id, 0 FROM free
    UNION SELECT dst, length + 1 FROM chain JOIN edge ON src = chain.id JOIN free ON free.id = dst
)
SELECT id AS assignment_id, (SELECT count(*) FROM edge WHERE dst = id) AS predecessor_count,
       wave IS NULL AS blocked, wave
FROM work_item LEFT JOIN (SELECT id, max(length) AS wave FROM chain GROUP BY id) USING (id)
"""

DEPENDENCY_CRITICAL_PATH = f"""{_WITH_REACH},
ending(id, total) AS (
    FROM free
    UNION SELECT dst, total + hours
          FROM ending JOIN edge ON src = ending.id JOIN free ON free.id = dst
),
starting(id, total) AS (
    FROM free
    UNION SELECT src, total + hours
          FROM starting JOIN edge ON dst = starting.id JOIN free ON free.id = src
),
finish AS (SELECT id, max(total) AS finish FROM ending GROUP BY id),
rest AS (SELECT id, max(total) AS rest FROM starting GROUP BY id),
driven AS (
    SELECT dst AS id, first(src ORDER BY finish DESC, src) AS driving_predecessor
    FROM edge JOIN finish ON id = src GROUP BY dst
)
SELECT id AS assignment_id, finish - hours AS earliest_start, finish AS earliest_finish,
       driving_predecessor, finish + rest - hours AS chain_hours
FROM free JOIN finish USING (id) JOIN rest USING (id) LEFT JOIN driven USING (id)
"""

DEPENDENCY_CYCLES = f"""{_WITH_REACH},
member AS (
    SELECT src AS id, min(dst) AS group_id, count(*) AS group_items
    FROM (FROM reach INTERSECT SELECT dst, src FROM reach) GROUP BY src
),
inside AS (
    SELECT a.group_id, count(*) AS group_links
    FROM edge JOIN member a ON a.id = src JOIN member b ON b.id = dst AND b.group_id = a.group_id
    GROUP BY ALL
)
SELECT id AS assignment_id, group_id, group_items, group_links
FROM member JOIN inside USING (group_id)
"""

LOST_ITEM_IMPACT = f"""
WITH RECURSIVE edge AS ({_DEPENDENCIES}),
nearest(id, hops, lost_id) USING KEY (id) AS (
    SELECT id, 0, id FROM work_item ANTI JOIN work_item_post USING (id)
    UNION ALL
    SELECT dst, min(hops) + 1, min(lost_id) FROM nearest JOIN edge ON src = id
    WHERE dst NOT IN (SELECT id FROM recurring.nearest) GROUP BY dst
)
SELECT id AS assignment_id, hops, lost_id AS nearest_lost_id FROM nearest WHERE hops > 0
"""

_GROUPS = """
both_ways AS (SELECT unnest([src, dst]) AS near, unnest([dst, src]) AS far FROM edge),
label(id, seen) AS (
    SELECT id, id FROM node
    UNION SELECT far, seen FROM label JOIN both_ways ON near = id WHERE seen < far
),
grouped AS (SELECT id, min(seen) AS group_id FROM label GROUP BY id)
"""

ASSOCIATION_GROUPS = f"""
WITH RECURSIVE node AS (FROM work_item), edge AS ({_edges_sql("Generic")}), {_GROUPS}
SELECT id AS assignment_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_items,
       (SELECT count(DISTINCT far) FROM both_ways WHERE near = id) AS neighbours
FROM grouped
"""

MISSION_MOVE_GROUPS = f"""
WITH RECURSIVE node AS (SELECT mission_id AS id, item_count FROM ({MISSION_STATS_SQL})),
item AS ({COUNTED_ITEMS_SQL}),
edge AS (
    SELECT a.mission_id AS src, b.mission_id AS dst
    FROM liaison JOIN item a ON a.id = origin_id JOIN item b ON b.id = target_id
    WHERE liaison_type_name IN ('assignmentDependency', 'Generic') AND NOT is_deleted AND src <> dst
), {_GROUPS}
SELECT id AS mission_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_missions,
       (sum(item_count) OVER (PARTITION BY group_id))::BIGINT AS group_items,
       (SELECT count(*) FROM both_ways WHERE near = id) AS crossing_links
FROM grouped JOIN node USING (id)
"""
