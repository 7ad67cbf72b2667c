"""DuckDB reference queries for the streaming output tables after all input is processed."""

from shelfmark.jobs.loading_sql import CSV_RECORDS, ROWS_FROM_FILES, TABLE_COUNTS
from shelfmark.jobs.shared_sql import (
    CATEGORISED_REVIEWS,
    DISTINCT_EDITS,
    DISTINCT_READS,
    price_spreads_sql,
)

ROWS_PER_FILE = f"""
    SELECT file_id, {TABLE_COUNTS}, count(*) FILTER (table_name IS NULL) AS n_quarantined
    FROM (SELECT record_no AS file_id, table_name FROM {ROWS_FROM_FILES}
          UNION ALL SELECT file_id, NULL FROM {CSV_RECORDS} WHERE malformed)
    GROUP BY file_id"""

PRICE_SPREADS = f"SELECT * FROM {price_spreads_sql('vendeurs')} WHERE ecart > 0"

DAILY_REVIEW_SCORES = f"""
    SELECT category, date_clean, count(*) AS n_reviews, count(note) AS n_scored,
           avg(note) AS mean_note
    FROM {CATEGORISED_REVIEWS} WHERE date_clean IS NOT NULL GROUP BY ALL"""

LOW_SCORE_ALERTS = """
    SELECT uniq_id, window_start, count(*) AS n_scored, count(*) FILTER (note <= 2) AS n_low
    FROM (SELECT uniq_id, note, date_clean - CAST(unnest(range(28)) AS INTEGER) AS window_start
          FROM reviews WHERE note IS NOT NULL)
    WHERE dayname(window_start) = 'Monday'
    GROUP BY ALL HAVING n_low >= 2 AND 2 * n_low >= n_scored"""

HOURLY_TRAFFIC = f"""
    SELECT route, date_trunc('hour', sent_at) AS hour_start, count(*) AS n_requests,
           count(*) FILTER (logged_at > sent_at + INTERVAL 10 MINUTES) AS n_late
    FROM {DISTINCT_READS} GROUP BY ALL"""

EDIT_SESSIONS = f"""
    WITH calls AS (
        SELECT id_prod, sent_at, sent_at - INTERVAL 30 MINUTES
                   > lag(sent_at) OVER (PARTITION BY id_prod ORDER BY sent_at) AS opens
        FROM {DISTINCT_EDITS} WHERE route = 'update' AND id_prod IS NOT NULL)
    SELECT id_prod, min(sent_at) AS first_at, max(sent_at) AS last_at, count(*) AS n_edits
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY id_prod ORDER BY sent_at) AS number
          FROM calls)
    GROUP BY id_prod, number"""

READS_AFTER_DELETE = f"""
    SELECT request_id, edit_id, id_prod, d.sent_at AS deleted_at, r.sent_at AS read_at
    FROM {DISTINCT_READS} r JOIN {DISTINCT_EDITS} d USING (id_prod)
    WHERE r.route = 'product' AND d.route = 'delete'
      AND r.sent_at BETWEEN d.sent_at AND d.sent_at + INTERVAL 24 HOURS"""
