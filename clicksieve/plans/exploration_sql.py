"""DuckDB reference SQL for the exploration queries."""

from clicksieve.plans.shared_sql import (
    FEATURE_LIST,
    HAS_KEYS,
    LABELLED_CLICKS,
    UNLABELLED_CLICKS,
    with_features,
)

_LABELLED_COLUMNS = (
    "ip app device os channel click_time attributed_time is_attributed".split()
)
_UNLABELLED_COLUMNS = "click_id ip app device os channel click_time upload_id".split()
_COLUMNS = {
    "train_clicks": _LABELLED_COLUMNS,
    "train_sample": _LABELLED_COLUMNS,
    "score_clicks": _UNLABELLED_COLUMNS,
}
_TYPES = {
    "click_time": "timestamp_ntz",
    "attributed_time": "timestamp_ntz",
    "is_attributed": "int",
}

CLICK_TABLE_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column_no} AS column_no,
            '{_TYPES.get(column, "bigint")}' AS data_type, count(*) AS n_rows,
            count(*) - count({column}) AS n_null, count(DISTINCT {column}) AS n_distinct
        FROM {table}"""
    for table, columns in _COLUMNS.items()
    for column_no, column in enumerate(columns, start=1)
)

_COMMON_VIOLATIONS = {
    "null_key": f"count(*) FILTER (NOT ({HAS_KEYS}))",
    "null_channel": "count(*) - count(channel)",
    "too_wide": "count(*) FILTER (greatest(app, device, os, channel) > 65535 OR least(app, device, os, channel) < 0)",
    "repeated": "count(*) - count(DISTINCT clicks)",
}
_LABELLED_VIOLATIONS = _COMMON_VIOLATIONS | {
    "bad_label": "count(*) - count(*) FILTER (is_attributed IN (0, 1))",
    "time_mismatch": """count(*) FILTER (CASE is_attributed
        WHEN 1 THEN attributed_time IS NULL OR attributed_time < click_time
        WHEN 0 THEN attributed_time IS NOT NULL END)""",
}
_UNLABELLED_VIOLATIONS = _COMMON_VIOLATIONS | {
    "null_click_id": "count(*) - count(click_id)",
    "reused_click_id": "count(click_id) - count(DISTINCT click_id)",
}

CLICK_VALIDATION_REPORT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{rule}' AS rule, {violations} AS violations, count(*) AS n_rows
        FROM {table} AS clicks"""
    for table in _COLUMNS
    for rule, violations in (
        _UNLABELLED_VIOLATIONS if table == "score_clicks" else _LABELLED_VIOLATIONS
    ).items()
)

CLASS_COUNTS = """
    SELECT table_name, is_attributed, count(*) AS clicks,
        count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS share
    FROM (SELECT 'train_clicks' AS table_name, * FROM train_clicks UNION ALL SELECT 'train_sample', * FROM train_sample)
    WHERE is_attributed IS NOT NULL GROUP BY table_name, is_attributed"""

_TRAINING_VALUES = f"(UNPIVOT {with_features(LABELLED_CLICKS)} ON {FEATURE_LIST} INTO NAME feature VALUE value)"
_UPLOAD_VALUES = f"""(
    UNPIVOT {with_features(UNLABELLED_CLICKS, per_upload=True)} ON {FEATURE_LIST} INTO NAME feature VALUE value)"""

DOWNLOAD_RATE_BY_FEATURE = f"""
    SELECT feature, CASE WHEN feature LIKE '%clicks' THEN (2 ** floor(log2(value)))::BIGINT ELSE value END AS bucket,
        count(*) AS clicks, sum(is_attributed)::BIGINT AS downloads, avg(is_attributed) AS download_rate
    FROM {_TRAINING_VALUES} GROUP BY ALL"""

FEATURE_DRIFT = f"""
    WITH sides AS (
        SELECT unnest((SELECT list(DISTINCT upload_id) FROM {UNLABELLED_CLICKS})) AS upload_id, *, 0 AS batch
        FROM (SELECT feature, value, count(*) AS train FROM {_TRAINING_VALUES} GROUP BY ALL)
        UNION ALL SELECT upload_id, feature, value, 0, 1 FROM {_UPLOAD_VALUES}),
    gaps AS (
        SELECT *, abs(sum(train) OVER up_to / nullif(sum(train) OVER whole, 0)
            - sum(batch) OVER up_to / sum(batch) OVER whole) AS gap
        FROM sides WINDOW whole AS (PARTITION BY upload_id, feature), up_to AS (whole ORDER BY value))
    SELECT upload_id, feature, sum(value::DOUBLE * train) / nullif(sum(train), 0) AS train_mean,
        sum(value::DOUBLE * batch) / sum(batch) AS batch_mean, batch_mean / nullif(train_mean, 0) AS mean_ratio,
        max(gap) AS max_gap
    FROM gaps GROUP BY upload_id, feature"""

_DELAY_PERCENTILES = ", ".join(
    f"min(delay) FILTER (delay >= 0 AND 100 * at_or_below >= {percentile} * all_timed) AS delay_p{percentile}"
    for percentile in (10, 50, 90, 99)
)

DOWNLOAD_DELAY_BY_CHANNEL = f"""
    WITH delays AS (
        SELECT unnest([channel, NULL]) AS channel, is_attributed,
            if(is_attributed = 1, (epoch_us(attributed_time) - epoch_us(click_time)) / 1e6, NULL) AS delay
        FROM {LABELLED_CLICKS}),
    ranked AS (
        SELECT *, count(*) FILTER (delay >= 0) OVER (PARTITION BY channel ORDER BY delay) AS at_or_below,
            count(*) FILTER (delay >= 0) OVER (PARTITION BY channel) AS all_timed
        FROM (FROM delays UNION ALL SELECT NULL, NULL, NULL))
    SELECT channel, count(is_attributed) AS clicks, count(*) FILTER (is_attributed = 1) AS downloads,
        downloads - count(delay) AS untimed, count(*) FILTER (delay < 0) AS early,
        count(*) FILTER (delay >= 0) AS timed, {_DELAY_PERCENTILES}
    FROM ranked GROUP BY channel"""
