"""Shared DuckDB SQL fragments used to build the reference SQL for the queries.

They favour readability and share no logic with the Spark code, so the two implementations validate each other.
"""

FEATURE_LIST = """app, device, os, channel, hour, dow, doy, ip_clicks, app_clicks, os_clicks, device_clicks,
    app_device_comb_clicks, ip_app_comb_clicks, app_os_comb_clicks"""

HAS_KEYS = "ip IS NOT NULL AND app IS NOT NULL AND device IS NOT NULL AND os IS NOT NULL AND click_time IS NOT NULL"

COUNTABLE_CLICKS = f"(SELECT * FROM train_clicks WHERE {HAS_KEYS})"
LABELLED_CLICKS = f"(SELECT * FROM train_clicks WHERE {HAS_KEYS} AND channel IS NOT NULL AND is_attributed IN (0, 1))"
UNLABELLED_CLICKS = f"(SELECT * FROM score_clicks WHERE {HAS_KEYS} AND channel IS NOT NULL AND click_id IS NOT NULL)"

CALENDAR = "hour(click_time) AS hour, isodow(click_time) - 1 AS dow, dayofyear(click_time) AS doy"

OUTCOME_COUNTS = """
    count(*) FILTER (is_attributed = 1 AND prediction = 1) AS tp,
    count(*) FILTER (is_attributed = 0 AND prediction = 1) AS fp,
    count(*) FILTER (is_attributed = 0 AND prediction = 0) AS tn,
    count(*) FILTER (is_attributed = 1 AND prediction = 0) AS fn"""

FIELDS = """list_transform(string_split(line, ','), lambda field: trim(field, ' "' || chr(13)))"""
IS_DATA_LINE = "line_no > 1 AND trim(line, ' ' || chr(13)) <> ''"


def with_features(
    clicks_sql: str, per_upload: bool = False, to_date: bool = False
) -> str:
    """Return a subquery that adds the model features, counting over all clicks, per upload, or cumulatively."""
    window_suffix = (
        ", upload_id" if per_upload else " ORDER BY upload_id" if to_date else ""
    )
    return f"""(
        SELECT *, {CALENDAR},
            count(*) OVER (PARTITION BY ip{window_suffix}) AS ip_clicks,
            count(*) OVER (PARTITION BY app{window_suffix}) AS app_clicks,
            count(*) OVER (PARTITION BY os{window_suffix}) AS os_clicks,
            count(*) OVER (PARTITION BY device{window_suffix}) AS device_clicks,
            count(*) OVER (PARTITION BY app, device{window_suffix}) AS app_device_comb_clicks,
            count(*) OVER (PARTITION BY ip, app{window_suffix}) AS ip_app_comb_clicks,
            count(*) OVER (PARTITION BY app, os{window_suffix}) AS app_os_comb_clicks
        FROM {clicks_sql})"""


def with_predictions(features_sql: str) -> str:
    """Return a subquery that adds the saved forest's probability and prediction by traversing every tree."""
    when_clauses = " ".join(
        f"WHEN '{name.strip()}' THEN {name.strip()}" for name in FEATURE_LIST.split(",")
    )
    return f"""(
        WITH RECURSIVE numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM {features_sql}),
        walk AS (
            SELECT row_no, unnest((SELECT list(DISTINCT tree_no) FROM saved_forest)) AS tree_no, 1::BIGINT AS node_no
            FROM numbered
            UNION ALL
            SELECT row_no, tree_no, 2 * node_no + (CASE feature {when_clauses} END > threshold)::INT
            FROM walk JOIN saved_forest USING (tree_no, node_no) JOIN numbered USING (row_no)
            WHERE feature <> 'leaf'),
        votes AS (
            SELECT row_no, sum(download_share) / count(*) AS probability
            FROM walk JOIN saved_forest USING (tree_no, node_no) WHERE feature = 'leaf' GROUP BY row_no)
        SELECT *, (probability > 0.5)::DOUBLE AS prediction FROM numbered JOIN votes USING (row_no))"""


def with_count_keys(clicks_sql: str) -> str:
    """Return a subquery that explodes each click into seven rows, one per count feature with its grouping key."""
    return f"""(
        SELECT *,
            unnest(['ip_clicks', 'app_clicks', 'os_clicks', 'device_clicks',
                    'app_device_comb_clicks', 'ip_app_comb_clicks', 'app_os_comb_clicks']) AS feature,
            unnest([ip, app, os, device, app, ip, app]) AS key_a,
            unnest([NULL, NULL, NULL, NULL, device, app, os]) AS key_b
        FROM {clicks_sql})"""


def number(field: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, '[0-9]{{1,18}}') THEN try_cast({field} AS BIGINT) END"


def time(field: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?( UTC)?"
    return f"""CASE WHEN regexp_full_match({field}, '{pattern}') AND {field} NOT LIKE '0000%'
        THEN try_cast(replace({field}, ' UTC', '') AS TIMESTAMP) END"""


PARSED_TRAIN_LINES = f"""(
    SELECT *, CASE
        WHEN len(f) <> 8 THEN 'field_count' WHEN ip IS NULL THEN 'ip' WHEN app IS NULL THEN 'app'
        WHEN device IS NULL THEN 'device' WHEN os IS NULL THEN 'os' WHEN channel IS NULL THEN 'channel'
        WHEN click_time IS NULL THEN 'click_time'
        WHEN is_attributed IS NULL OR is_attributed > 1 THEN 'is_attributed' END AS reason
    FROM (
        SELECT *, {number("f[1]")} AS ip, {number("f[2]")} AS app, {number("f[3]")} AS device,
            {number("f[4]")} AS os, {number("f[5]")} AS channel, {time("f[6]")} AS click_time,
            {time("f[7]")} AS attributed_time, {number("f[8]")} AS is_attributed
        FROM (SELECT *, {FIELDS} AS f FROM train_lines WHERE {IS_DATA_LINE})))"""

PARSED_SCORE_LINES = f"""(
    SELECT *, CASE
        WHEN len(f) <> 7 THEN 'field_count' WHEN click_id IS NULL THEN 'click_id' WHEN ip IS NULL THEN 'ip'
        WHEN app IS NULL THEN 'app' WHEN device IS NULL THEN 'device' WHEN os IS NULL THEN 'os'
        WHEN channel IS NULL THEN 'channel' WHEN click_time IS NULL THEN 'click_time' END AS reason
    FROM (
        SELECT *, {number("f[1]")} AS click_id, {number("f[2]")} AS ip, {number("f[3]")} AS app,
            {number("f[4]")} AS device, {number("f[5]")} AS os, {number("f[6]")} AS channel,
            {time("f[7]")} AS click_time
        FROM (SELECT *, {FIELDS} AS f FROM score_lines WHERE {IS_DATA_LINE})))"""

VALIDATED_LINES = f"""(
    SELECT upload_id, line_no, 'train' AS layout, reason, line FROM {PARSED_TRAIN_LINES}
    UNION ALL SELECT upload_id, line_no, 'score', reason, line FROM {PARSED_SCORE_LINES})"""

VALID_TRAIN_LINES = f"(SELECT * FROM {PARSED_TRAIN_LINES} WHERE reason IS NULL)"
VALID_SCORE_LINES = f"(SELECT * FROM {PARSED_SCORE_LINES} WHERE reason IS NULL)"

SCORED_UPLOADS = with_predictions(with_features(UNLABELLED_CLICKS, per_upload=True))
SCORED_LOG = with_predictions(with_features(LABELLED_CLICKS))
