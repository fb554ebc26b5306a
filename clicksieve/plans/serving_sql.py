"""DuckDB reference SQL for the scoring and reporting queries."""

from clicksieve.plans.shared_sql import (
    CALENDAR,
    FEATURE_LIST,
    VALID_SCORE_LINES,
    LABELLED_CLICKS,
    SCORED_UPLOADS,
    UNLABELLED_CLICKS,
    with_features,
    with_predictions,
)

ONLINE_SCORE_JOB = f"""
    SELECT click_id, ip, {FEATURE_LIST}, click_time, prediction
    FROM {with_predictions(with_features(VALID_SCORE_LINES))}"""

_ALL_UNLABELLED_CLICKS = (
    f"(FROM {UNLABELLED_CLICKS} UNION ALL BY NAME FROM {VALID_SCORE_LINES})"
)
_WRAPPED_FEATURES = f"""(
    SELECT click_id, ip, app, device, os, channel, hour, dow, doy, columns('.*_clicks$') % 65536 AS '\\0', click_time
    FROM {with_features(_ALL_UNLABELLED_CLICKS)})"""

SCORE_WITH_WRAPPED_COUNTS = f"""
    SELECT click_id, ip, {FEATURE_LIST}, click_time, prediction FROM {with_predictions(_WRAPPED_FEATURES)}"""

_FEATURE_NAMES = [name.strip() for name in FEATURE_LIST.split(",")]
_FEATURE_CONTRIBUTIONS = ", ".join(
    f"coalesce(sum(credit) FILTER (tested = '{name}'), 0) / trees"
    for name in _FEATURE_NAMES
)

PREDICTION_REASONS = f"""
    WITH RECURSIVE clicks AS MATERIALIZED (
        SELECT *, row_number() OVER () AS row_no FROM {with_features(UNLABELLED_CLICKS, per_upload=True)}),
    roots AS (SELECT count(*) AS trees, avg(download_share) AS base_probability FROM saved_forest WHERE node_no = 1),
    walk AS (
        SELECT row_no, saved_forest.*, NULL::VARCHAR AS tested, 0::DOUBLE AS credit
        FROM clicks JOIN saved_forest ON node_no = 1
        UNION ALL
        SELECT row_no, child.*, walk.feature, child.download_share - walk.download_share
        FROM walk JOIN clicks USING (row_no) JOIN saved_forest AS child ON child.tree_no = walk.tree_no
            AND child.node_no = 2 * walk.node_no
                + ([{FEATURE_LIST}][list_position({_FEATURE_NAMES}, walk.feature)] > walk.threshold)::INT),
    sums AS (
        SELECT row_no, avg(download_share) FILTER (feature = 'leaf') AS probability, base_probability,
            [{_FEATURE_CONTRIBUTIONS}] AS contributions
        FROM walk, roots GROUP BY row_no, trees, base_probability)
    SELECT upload_id, click_id, ip, click_time, probability, (probability > 0.5)::DOUBLE AS prediction,
        base_probability, contributions,
        CASE WHEN list_min(contributions) < 0
            THEN {_FEATURE_NAMES}[list_position(contributions, list_min(contributions))] END AS main_reason
    FROM clicks JOIN sums USING (row_no)"""

PREDICTIONS_REPLACE = f"""
    SELECT upload_id, count(*) AS table_rows, count(DISTINCT click_id) AS click_ids,
        sum(prediction)::BIGINT AS predicted_downloads, min(click_time) AS first_click, max(click_time) AS last_click
    FROM {SCORED_UPLOADS} GROUP BY upload_id"""

PREDICTIONS_UPSERT = f"""
    SELECT click_id, ip, app, device, os, channel, click_time, upload_id, prediction,
        count(*) OVER (PARTITION BY click_id) AS times_sent
    FROM {SCORED_UPLOADS}
    QUALIFY row_number() OVER (
        PARTITION BY click_id ORDER BY (upload_id, click_time, ip, app, device, os, channel) DESC) = 1"""

_WITH_TRAINING_COUNTS = f"""(
    WITH log AS {LABELLED_CLICKS}
    SELECT *, {CALENDAR},
        (SELECT count(*) FROM log WHERE log.ip = click.ip) AS ip_clicks,
        (SELECT count(*) FROM log WHERE log.app = click.app) AS app_clicks,
        (SELECT count(*) FROM log WHERE log.os = click.os) AS os_clicks,
        (SELECT count(*) FROM log WHERE log.device = click.device) AS device_clicks,
        (SELECT count(*) FROM log WHERE log.app = click.app AND log.device = click.device) AS app_device_comb_clicks,
        (SELECT count(*) FROM log WHERE log.ip = click.ip AND log.app = click.app) AS ip_app_comb_clicks,
        (SELECT count(*) FROM log WHERE log.app = click.app AND log.os = click.os) AS app_os_comb_clicks
    FROM {UNLABELLED_CLICKS} AS click)"""

SCORE_WITH_TRAINING_COUNTS = f"""
    SELECT upload_id, click_id, ip, {FEATURE_LIST}, click_time, prediction
    FROM {with_predictions(_WITH_TRAINING_COUNTS)}"""

_RANKED_IPS = f"""(
    SELECT ip, row_number() OVER (ORDER BY flagged DESC, clicks, ip) AS rank_no, clicks, flagged,
        flagged / clicks AS flagged_share
    FROM (SELECT ip, count(*) AS clicks, count(*) FILTER (prediction = 0) AS flagged FROM {SCORED_UPLOADS} GROUP BY ip)
    WHERE flagged > 0)"""

IP_BLOCK_REPORT = f"SELECT * FROM {_RANKED_IPS} WHERE rank_no <= 100"

BLOCK_LIST_IMPACT = f"""
    WITH ranks AS MATERIALIZED {_RANKED_IPS},
    log AS (SELECT * FROM {LABELLED_CLICKS} LEFT JOIN ranks USING (ip)),
    lists AS (
        SELECT list_size::BIGINT AS list_size, (SELECT count(*) FROM ranks WHERE rank_no <= list_size) AS listed_ips,
            (SELECT count(*) FROM log WHERE rank_no <= list_size) AS blocked_clicks,
            (SELECT count(*) FROM log WHERE rank_no <= list_size AND is_attributed = 1) AS lost_downloads
        FROM (VALUES (10), (100), (1000), (10000)) AS sizes(list_size))
    SELECT *, blocked_clicks / nullif((SELECT count(*) FROM log), 0) AS blocked_share,
        lost_downloads / nullif((SELECT sum(is_attributed) FROM log), 0) AS lost_share
    FROM lists"""

PREDICTION_DASHBOARD = f"""
    SELECT dimension, dimension_value, count(*) AS clicks, count(DISTINCT ip) AS ips,
        count(*) FILTER (prediction = 0) AS flagged, avg(1 - prediction) AS flagged_share,
        avg(probability) AS mean_probability
    FROM (
        UNPIVOT {SCORED_UPLOADS} ON app, device, os, channel, hour, upload_id INTO NAME dimension VALUE dimension_value)
    GROUP BY ALL"""
