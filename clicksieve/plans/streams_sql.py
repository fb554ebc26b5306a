"""DuckDB reference SQL for the streaming queries, expressing each final table as a batch query."""

from clicksieve.plans.shared_sql import (
    FEATURE_LIST,
    VALID_SCORE_LINES,
    VALID_TRAIN_LINES,
    OUTCOME_COUNTS,
    PARSED_TRAIN_LINES,
    SCORED_UPLOADS,
    UNLABELLED_CLICKS,
    with_count_keys,
    with_features,
    with_predictions,
)

STREAM_COUNT_TABLES = f"""
    SELECT feature, key_a, key_b, count(*) AS clicks FROM {with_count_keys(UNLABELLED_CLICKS)} GROUP BY ALL"""

STREAM_IP_HOUR_COUNTS = """
    SELECT ip, day(click_time) AS day, hour(click_time) AS hour, count(channel) AS ip_tcount, count(*) AS clicks
    FROM train_clicks WHERE ip IS NOT NULL AND click_time IS NOT NULL GROUP BY ALL"""

STREAM_LOAD_TRAINING_FILES = f"""
    SELECT upload_id, count(*) FILTER (reason IS NULL) AS loaded_rows, count(reason) AS rejected_rows,
        count(*) FILTER (reason IS NULL AND is_attributed = 1) AS downloads,
        min(click_time) FILTER (reason IS NULL) AS first_click, max(click_time) FILTER (reason IS NULL) AS last_click
    FROM {PARSED_TRAIN_LINES} GROUP BY upload_id"""

STREAM_SCORE_FILES = f"""
    SELECT upload_id, line_no, click_id, ip, {FEATURE_LIST}, click_time, prediction
    FROM {with_predictions(with_features(VALID_SCORE_LINES, per_upload=True))}"""

STREAM_DAILY_QUALITY = f"""
    SELECT click_time::DATE AS click_date, {OUTCOME_COUNTS},
        (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS hard_auc
    FROM {with_predictions(with_features(VALID_TRAIN_LINES, per_upload=True))} GROUP BY click_date"""

STREAM_CUMULATIVE_FEATURES = f"""
    SELECT upload_id, click_id, ip, {FEATURE_LIST}, click_time, prediction
    FROM {with_predictions(with_features(UNLABELLED_CLICKS, to_date=True))}"""

STREAM_BLOCK_LIST = f"""
    WITH running AS (
        SELECT ip, upload_id, count(*) OVER to_date AS seen, (sum(1 - prediction) OVER to_date)::BIGINT AS suspect
        FROM {SCORED_UPLOADS} WINDOW to_date AS (PARTITION BY ip ORDER BY upload_id))
    SELECT ip, max(seen) AS clicks, max(suspect) AS flagged, clicks >= 20 AND 10 * flagged >= 9 * clicks AS blocked,
        min(upload_id) FILTER (seen >= 20 AND 10 * suspect >= 9 * seen) AS first_blocked_upload_id
    FROM running GROUP BY ip"""
