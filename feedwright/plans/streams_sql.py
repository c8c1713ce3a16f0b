"""DuckDB reference SQL for the expected final results of the streaming jobs."""

from feedwright.plans.feeds_sql import FEED_OUTAGES
from feedwright.plans.log_sql import ASSIGN_OFFSETS, AUDIT_COMMIT_ORDER
from feedwright.plans.rsvps_sql import RSVPS

STREAM_ASSIGN_OFFSETS = ASSIGN_OFFSETS

STREAM_LATEST_OFFSET = """
SELECT feed, seq AS latest_seq, ts AS latest_ts FROM feed_log WHERE seq >= 0
QUALIFY row_number() OVER (PARTITION BY feed ORDER BY seq DESC, ts DESC NULLS LAST) = 1"""

STREAM_COMMIT_GUARD = f"""
SELECT feed, greatest(-1, max(seq) FILTER (in_order)) AS committed, count(*) FILTER (in_order) AS n_accepted,
       count(*) FILTER (NOT in_order) AS n_rejected, min(commit_no) FILTER (NOT in_order) AS first_rejected_no
FROM ({AUDIT_COMMIT_ORDER}) GROUP BY feed"""

STREAM_BATCH_COMMIT_MATCH = """
SELECT b.batch_id, b.feed, min(c.committed_at) AS committed_at, min(c.committed_at) IS NULL AS timed_out
FROM feed_batches b LEFT JOIN feed_commits c
  ON c.feed = b.feed AND c.seq = b.end_seq AND epoch_us(c.committed_at) - epoch_us(b.planned_at) BETWEEN 0 AND 300000000
WHERE b.end_seq IS NOT NULL AND b.planned_at IS NOT NULL GROUP BY b.batch_id, b.feed"""

STREAM_FEED_THROUGHPUT = r"""
SELECT feed, time_bucket(INTERVAL 10 MINUTES, received_at) AS window_start, count(*) AS n_lines,
       count(*) FILTER (rsvp IS NULL OR regexp_full_match(rsvp, '[ \t]*')) AS n_blank,
       coalesce(sum(strlen(rsvp)), 0)::BIGINT AS n_bytes
FROM feed_lines WHERE received_at IS NOT NULL GROUP BY 1, 2"""

STREAM_FEED_SESSIONS = """
WITH gaps AS (
  SELECT *, epoch_us(received_at) - lag(epoch_us(received_at)) OVER (PARTITION BY feed ORDER BY received_at) AS gap
  FROM (SELECT DISTINCT line_id, feed, received_at FROM feed_lines WHERE received_at IS NOT NULL)),
numbered AS (SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY feed ORDER BY received_at) AS n FROM gaps)
SELECT feed, min(received_at) AS session_start, max(received_at) AS session_end, count(*) AS n_lines
FROM numbered GROUP BY feed, n"""

STREAM_STALL_ALERTS = f"""
SELECT feed, silent_from, silent_from + INTERVAL 1 HOUR AS raised_at, silent_until AS cleared_at, ongoing AS active
FROM ({FEED_OUTAGES})"""

STREAM_RSVP_UPSERT = f"""
WITH {RSVPS}
SELECT rsvp_id, modified_at, line_id, response, guests, member_id, event_id FROM newest"""

STREAM_TRENDING_EVENTS = f"""
WITH {RSVPS}
SELECT event_id, time_bucket(INTERVAL 15 MINUTES, modified_at) - to_minutes(15 * n) AS window_start,
       count(DISTINCT rsvp_id) AS n_rsvps
FROM rsvps, range(4) t(n) WHERE response = 'yes' AND event_id IS NOT NULL GROUP BY 1, 2 HAVING n_rsvps >= 3"""

STREAM_LOG_RETENTION = """
SELECT feed, seq, ts, payload
FROM feed_log LEFT JOIN (SELECT feed, max(seq) AS committed FROM feed_commits GROUP BY feed) USING (feed)
WHERE seq > greatest(committed, -1)"""
