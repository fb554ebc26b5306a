"""DuckDB reference SQL for the ingestion queries."""

from clicksieve.plans.shared_sql import (
    FIELDS,
    VALID_SCORE_LINES,
    VALID_TRAIN_LINES,
    IS_DATA_LINE,
    VALIDATED_LINES,
    number,
    time,
)

PARSE_TRAIN_FILES = f"""
    SELECT upload_id, line_no, ip, app, device, os, channel, click_time, attributed_time,
        is_attributed::INT AS is_attributed
    FROM {VALID_TRAIN_LINES}"""

PARSE_SCORE_FILES = f"""
    SELECT upload_id, line_no, click_id, ip, app, device, os, channel, click_time FROM {VALID_SCORE_LINES}"""

REJECTED_LINES = f"SELECT * FROM {VALIDATED_LINES} WHERE reason IS NOT NULL"

CSV_LOAD_DETECT_TYPES = f"""
    WITH lines AS (SELECT *, {FIELDS} AS f FROM (SELECT * FROM train_lines UNION ALL SELECT * FROM score_lines)),
    cells AS (SELECT *, len(f) AS width, generate_subscripts(f, 1) AS column_no, unnest(f) AS field FROM lines),
    headers AS (SELECT upload_id, width, column_no, field AS column_name FROM cells WHERE line_no = 1),
    tallies AS (
        SELECT upload_id, column_no, column_name, count(field) AS loaded_rows,
            count(*) FILTER (field <> '') AS filled,
            count({number("field")}) AS numbers, count({time("field")}) AS times
        FROM headers LEFT JOIN (SELECT * FROM cells WHERE {IS_DATA_LINE}) USING (upload_id, width, column_no)
        GROUP BY ALL)
    SELECT upload_id, column_no::INT AS column_no, column_name,
        CASE filled WHEN 0 THEN 'string' WHEN numbers THEN 'bigint' WHEN times THEN 'timestamp_ntz' ELSE 'string' END
            AS detected_type,
        loaded_rows, loaded_rows - filled AS empty_fields
    FROM tallies"""

UPLOAD_APPEND_EXPORT = f"""
    WITH files AS (
        SELECT upload_id, 'train' AS layout FROM train_lines UNION SELECT upload_id, 'score' FROM score_lines),
    loads AS (
        SELECT upload_id, layout, table_name, count(line) - count(reason) AS loaded_rows, count(reason) AS rejected_rows
        FROM files JOIN uploads USING (upload_id) LEFT JOIN {VALIDATED_LINES} USING (upload_id, layout)
        WHERE table_name <> '' GROUP BY ALL)
    SELECT *, (sum(loaded_rows) OVER (PARTITION BY layout, table_name ORDER BY upload_id))::BIGINT AS table_rows
    FROM loads"""

WAREHOUSE_CONTENTS = f"""
    WITH files AS (
        SELECT upload_id, 'train' AS layout FROM train_lines UNION SELECT upload_id, 'score' FROM score_lines),
    loads AS (SELECT upload_id, layout, table_name FROM files JOIN uploads USING (upload_id) WHERE table_name <> ''),
    sizes AS (
        SELECT layout, table_name, count(line) - count(reason) AS loaded_rows, count(reason) AS rejected_rows
        FROM loads LEFT JOIN {VALIDATED_LINES} USING (upload_id, layout) GROUP BY ALL),
    addresses AS (
        SELECT layout, table_name, ip, count(*) AS clicks, min(click_time) AS earliest, max(click_time) AS latest
        FROM loads JOIN (FROM {VALID_TRAIN_LINES} UNION ALL BY NAME FROM {VALID_SCORE_LINES}) USING (upload_id)
        GROUP BY ALL)
    SELECT layout, table_name, loaded_rows, rejected_rows, min(earliest) AS first_click, max(latest) AS last_click,
        count(ip) AS ips, first(ip ORDER BY clicks DESC, ip) AS top_ip, coalesce(max(clicks), 0) AS top_ip_clicks
    FROM sizes LEFT JOIN addresses USING (layout, table_name) GROUP BY ALL"""

TABLE_EXPORT_CSV = """
    SELECT *, concat(ip, ',', app, ',', device, ',', os, ',', channel, ',',
        strftime(click_time, '%Y-%m-%d %H:%M:%S.%f'), ',', strftime(attributed_time, '%Y-%m-%d %H:%M:%S.%f'), ',',
        is_attributed) AS line
    FROM train_clicks"""
