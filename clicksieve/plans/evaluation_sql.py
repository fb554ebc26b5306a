"""DuckDB SQL reference implementations of the evaluation queries."""

from clicksieve.plans.shared_sql import SCORED_LOG, with_predictions

CONFUSION_MATRIX = f"""
    WITH cells AS (
        SELECT cell.is_attributed, cell.prediction, count(probability) AS clicks
        FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cell(is_attributed, prediction)
        LEFT JOIN {SCORED_LOG} USING (is_attributed, prediction) GROUP BY ALL)
    SELECT *, clicks / nullif(sum(clicks) OVER (PARTITION BY is_attributed), 0) AS share_of_label,
        clicks / nullif(sum(clicks) OVER (PARTITION BY prediction), 0) AS share_of_prediction
    FROM cells"""

MODEL_AUC = f"""
    WITH ranked AS (
        SELECT *, (rank() OVER (ORDER BY probability) + count(*) OVER (ORDER BY probability)) / 2 AS mid_rank
        FROM {SCORED_LOG})
    SELECT count(*) FILTER (is_attributed = 1) AS positives, count(*) FILTER (is_attributed = 0) AS negatives,
        avg(prediction) FILTER (is_attributed = 1) AS tpr, avg(1 - prediction) FILTER (is_attributed = 0) AS tnr,
        (tpr + tnr) / 2 AS hard_auc,
        (sum(mid_rank * is_attributed) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS soft_auc
    FROM ranked"""

ROC_CURVE = f"""
    WITH steps AS (
        SELECT probability AS threshold, sum(is_attributed) AS positives, sum(1 - is_attributed) AS negatives
        FROM {SCORED_LOG} GROUP BY ALL),
    points AS (
        SELECT *, row_number() OVER falling AS point_no,
            (sum(positives) OVER falling)::BIGINT AS tp, (sum(negatives) OVER falling)::BIGINT AS fp
        FROM steps WINDOW falling AS (ORDER BY threshold DESC))
    SELECT point_no, threshold, tp, fp, tp / nullif(max(tp) OVER (), 0) AS tpr, fp / nullif(max(fp) OVER (), 0) AS fpr,
        tp / (tp + fp) AS download_rate
    FROM points"""

_WRAPPED_LOG = f"""(
    SELECT app, device, os, channel, hour, dow, doy, COLUMNS('_clicks$') % 65536, is_attributed, prediction AS whole,
        len(list_filter([*COLUMNS('_clicks$')], lambda clicks: clicks >= 65536))::INT AS wrapped_counts
    FROM {SCORED_LOG})"""

COUNT_WRAPPING_IMPACT = f"""
    SELECT wrapped_counts, count(*) AS clicks, count(*) FILTER (is_attributed = 1) AS downloads,
        count(*) FILTER (whole <> prediction) AS changed_predictions,
        count(*) FILTER (whole = is_attributed) AS right_if_whole,
        count(*) FILTER (prediction = is_attributed) AS right_if_wrapped
    FROM {with_predictions(_WRAPPED_LOG)} GROUP BY wrapped_counts"""
