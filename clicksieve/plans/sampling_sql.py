"""DuckDB reference SQL for the SMOTE neighbours query, using a brute-force exact nearest-neighbour search."""

from clicksieve.plans.shared_sql import LABELLED_CLICKS

SMOTE_NEIGHBOURS = f"""
    WITH downloads AS MATERIALIZED (
        SELECT app, device, os, channel, row_number() OVER () AS row_no FROM {LABELLED_CLICKS} WHERE is_attributed = 1),
    points AS (SELECT app, device, os, channel, count(*) AS copies, min(row_no) AS row_no FROM downloads GROUP BY ALL),
    pairs AS (
        SELECT p.*, d.app AS n_app, d.device AS n_device, d.os AS n_os, d.channel AS n_channel,
            (p.app - d.app)::HUGEINT * (p.app - d.app) + (p.device - d.device)::HUGEINT * (p.device - d.device)
            + (p.os - d.os)::HUGEINT * (p.os - d.os) + (p.channel - d.channel)::HUGEINT * (p.channel - d.channel)
            AS squared
        FROM points AS p JOIN downloads AS d ON p.row_no <> d.row_no)
    SELECT app, device, os, channel,
        (row_number() OVER (PARTITION BY row_no ORDER BY squared, n_app, n_device, n_os, n_channel))::INT
            AS neighbour_no,
        copies, n_app, n_device, n_os, n_channel, sqrt(squared) AS distance
    FROM pairs QUALIFY neighbour_no <= 5"""
