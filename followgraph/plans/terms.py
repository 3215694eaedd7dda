"""Common table expressions (CTEs) shared by the DuckDB versions of the queries."""

_DERIVED_CTES = """
simple AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst),
ends AS (
    SELECT src AS vertex, dst AS neighbor, 'out' AS direction FROM edges
    UNION ALL SELECT dst, src, 'in' FROM edges),
degrees AS (
    SELECT vertex, count(*) FILTER (direction = 'in') AS in_degree, count(*) FILTER (direction = 'out') AS out_degree
    FROM ends GROUP BY vertex),
neighbors AS (SELECT src AS vertex, dst AS neighbor FROM simple UNION SELECT dst, src FROM simple),
accounts AS (
    SELECT vertex, count(*) FILTER (followed) AS n_followers, count(*) FILTER (NOT followed) AS n_followees
    FROM (SELECT dst AS vertex, true AS followed FROM simple UNION ALL SELECT src, false FROM simple)
    GROUP BY vertex),
paths AS (SELECT a.src AS x, a.dst AS y, b.dst AS z FROM edges a JOIN edges b ON a.dst = b.src),
closed AS (SELECT * FROM paths SEMI JOIN edges ON src = z AND dst = x WHERE x <> z),
simple_paths AS (
    SELECT a.src AS x, a.dst AS y, b.dst AS z FROM simple a JOIN simple b ON a.dst = b.src WHERE a.src <> b.dst),
rotations AS (SELECT x, y, z FROM simple_paths JOIN simple ON src = z AND dst = x),
triangles AS (SELECT * FROM rotations WHERE x < y AND x < z)"""


def build_graph_ctes(edge_table: str, cap: int | None = None) -> str:
    """Build the ``edges``, ``paths``, ``triangles`` and intermediate CTEs for an edge table and optional id cap."""
    predicate = (
        "src IS NOT NULL AND dst IS NOT NULL"
        if cap is None
        else f"src < {cap} AND dst < {cap}"
    )
    return f"edges AS (SELECT src, dst FROM {edge_table} WHERE {predicate}),{_DERIVED_CTES}"


def _parse_id_sql(column: str, position: int) -> str:
    field = f"split_part({column}, ',', {position})"
    return f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN try_cast({field} AS BIGINT) END"


GRAPH = build_graph_ctes("follow_edges")

CAPS = "caps AS (SELECT DISTINCT cap FROM cap_candidates WHERE cap IS NOT NULL)"

CSV_RECORDS = f"""
csv_records AS (
    SELECT {_parse_id_sql("record", 1)} AS src, {_parse_id_sql("record", 2)} AS dst
    FROM (SELECT trim(line_text, ' ' || chr(9)) AS record FROM edge_lines))"""

TOKEN_RECORDS = rf"""
token_records AS (
    SELECT file_name, record, {_parse_id_sql("record", 1)} AS src, {_parse_id_sql("record", 2)} AS dst
    FROM (SELECT file_name, unnest(regexp_split_to_array(line_text, '[ \t\r\n\f]')) AS record FROM edge_token_lines))"""

PATH_RECORDS = rf"""
path_records AS (
    SELECT file_name, {_parse_id_sql("record", 1)} AS x, {_parse_id_sql("record", 2)} AS y, {_parse_id_sql("record", 3)} AS z
    FROM (
        SELECT file_name, regexp_replace(trim(line_text, ' ' || chr(9)), '^2HopPaths\t', '') AS record
        FROM path_lines)
    WHERE len(string_split(record, ',')) = 3 AND x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL)"""

EVENTS = """
valid AS (
    SELECT DISTINCT * FROM follow_events
    WHERE src <> dst AND kind IN ('follow', 'unfollow') AND event_time IS NOT NULL),
follows AS (SELECT * FROM valid WHERE kind = 'follow'),
timely AS (SELECT * FROM follows WHERE epoch_us(received_at) - epoch_us(event_time) <= 86400000000)"""

CHANGED_GRAPH = f"""{GRAPH},{EVENTS},
decided AS (
    SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY event_time DESC, event_id DESC) = 1),
merged AS (
    SELECT src, dst, event_time AS followed_at FROM simple FULL JOIN decided USING (src, dst)
    WHERE kind IS DISTINCT FROM 'unfollow'),
new_edges AS (
    SELECT src, dst, min(event_time) AS event_time, min(received_at) AS received_at
    FROM follows ANTI JOIN simple USING (src, dst) GROUP BY src, dst),
grown AS (SELECT * FROM new_edges UNION ALL BY NAME SELECT * FROM simple),
new_triangles AS (
    SELECT a.src AS x, b.src AS y, c.src AS z,
        greatest(a.event_time, b.event_time, c.event_time) AS completed_at,
        greatest(a.received_at, b.received_at, c.received_at) AS seen_at
    FROM grown a JOIN grown b ON a.dst = b.src JOIN grown c ON b.dst = c.src AND c.dst = a.src
    WHERE x < y AND x < z AND seen_at IS NOT NULL)"""
