"""DuckDB reference SQL for the feature queries."""

from clicksieve.plans.shared_sql import (
    COUNTABLE_CLICKS,
    FEATURE_LIST,
    LABELLED_CLICKS,
    UNLABELLED_CLICKS,
    with_count_keys,
    with_features,
)

TRAIN_FEATURES = f"SELECT {FEATURE_LIST}, is_attributed::DOUBLE AS is_attributed FROM {with_features(COUNTABLE_CLICKS)}"

TRAIN_FEATURES_WRAP16 = f"""
    SELECT app, device, os, channel, hour, dow, doy, COLUMNS('_clicks$') % 65536,
        is_attributed::DOUBLE AS is_attributed,
        len(list_filter([*COLUMNS('_clicks$')], lambda clicks: clicks >= 65536))::INT AS wrapped_counts
    FROM {with_features(LABELLED_CLICKS)}"""

SCORE_FEATURES = f"""
    SELECT upload_id, click_id, ip, {FEATURE_LIST}, click_time
    FROM {with_features(UNLABELLED_CLICKS, per_upload=True)}"""

ALT_FEATURES = f"""
    SELECT app, device, os, channel, day(click_time) AS day, hour(click_time) AS hour,
        minute(click_time) AS minute, second(click_time) AS second,
        count(channel) OVER (PARTITION BY ip) AS ip_clickcount,
        count(channel) OVER (PARTITION BY ip, day(click_time), hour(click_time)) AS ip_tcount,
        count(channel) OVER (PARTITION BY ip, app) AS ip_app_count,
        count(channel) OVER (PARTITION BY ip, app, os) AS ip_app_os_count,
        is_attributed
    FROM {COUNTABLE_CLICKS}"""

COUNT_TABLES = f"SELECT feature, key_a, key_b, count(*) AS clicks FROM {with_count_keys(LABELLED_CLICKS)} GROUP BY ALL"

_ALL_CLICKS = f"({LABELLED_CLICKS} UNION ALL BY NAME {UNLABELLED_CLICKS})"

COUNT_TABLES_MERGE = f"""
    SELECT feature, key_a, key_b, count(*) AS clicks, max(upload_id) AS last_upload_id
    FROM {with_count_keys(_ALL_CLICKS)} GROUP BY ALL"""
