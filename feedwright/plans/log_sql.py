"""DuckDB reference SQL for the log queries."""

_BACKLOG_OFFSETS = """
backlog AS (
  SELECT DISTINCT feed, seq, coalesce(committed, -1) AS committed
  FROM feed_log LEFT JOIN feed_positions USING (feed)
  WHERE seq > coalesce(committed, -1))"""

_SETTLED_RECORDS = """
settled AS (
  SELECT r.*, (SELECT min(committed_at) FROM feed_commits c WHERE c.feed = r.feed AND c.seq >= r.seq) AS settled_at
  FROM (SELECT DISTINCT * FROM feed_log WHERE ts IS NOT NULL) r)"""

ASSIGN_OFFSETS = """
SELECT line_id, feed, row_number() OVER (PARTITION BY feed ORDER BY received_at NULLS LAST, line_id) - 1 AS seq
FROM (SELECT DISTINCT line_id, feed, received_at FROM feed_lines)"""

OFFSET_RANGE_READ = """
SELECT b.batch_id, l.feed, l.seq, l.ts, l.payload
FROM feed_batches b JOIN feed_log l ON l.feed = b.feed AND l.seq > coalesce(b.start_seq, -1) AND l.seq <= b.end_seq"""

LATEST_OFFSET = """
SELECT feed, max(seq) AS latest_seq
FROM (SELECT feed, seq FROM feed_log UNION ALL SELECT feed, committed FROM feed_positions)
WHERE seq >= 0 GROUP BY feed"""

OFFSET_SEEK_BY_TIME = """
WITH seeks AS (
  SELECT feed, seek_at, min(seq) FILTER (ts >= seek_at) AS first_seq
  FROM feed_log, (SELECT to_timestamp(epoch(DATE '2024-03-01') + 86400 * n) AS seek_at FROM range(8) t(n))
  GROUP BY ALL)
SELECT *, (SELECT count(DISTINCT seq) FROM feed_log l WHERE l.feed = s.feed AND l.seq >= s.first_seq) AS n_replayed
FROM seeks s"""

TRIM_COMMITTED = """
SELECT feed, seq, ts, payload FROM feed_log LEFT JOIN feed_positions USING (feed) WHERE seq > coalesce(committed, -1)"""

LOG_APPEND = f"""
SELECT line_id, feed, seq + coalesce(latest_seq, -1) + 1 AS seq,
       date_trunc('second', received_at) AS ts, rsvp AS payload
FROM ({ASSIGN_OFFSETS})
JOIN (SELECT DISTINCT line_id, received_at, rsvp FROM feed_lines) USING (line_id)
LEFT JOIN ({LATEST_OFFSET}) USING (feed)"""

POSITIONS_UPSERT = """
SELECT coalesce(p.feed, c.feed) AS feed, coalesce(p.committed, -1) AS old_committed,
       greatest(coalesce(p.committed, -1), c.seq) AS committed,
       CASE WHEN p.feed IS NULL THEN 'inserted' WHEN c.seq > coalesce(p.committed, -1) THEN 'advanced'
            ELSE 'unchanged' END AS action
FROM feed_positions p FULL JOIN (SELECT feed, max(seq) AS seq FROM feed_commits GROUP BY feed) c ON p.feed = c.feed"""

FEED_CONSUME_CYCLE = """
SELECT feed, coalesce(committed, -1) AS start_seq, greatest(coalesce(committed, -1), max(seq)) AS end_seq,
       count(*) FILTER (seq > coalesce(committed, -1)) AS n_delivered,
       coalesce(sum(strlen(payload)) FILTER (seq > coalesce(committed, -1)), 0)::BIGINT AS n_bytes,
       count(seq) AS n_trimmed
FROM feed_log FULL JOIN feed_positions USING (feed) GROUP BY feed, committed"""

CONSUMER_LAG = """
WITH log AS (
  SELECT l.*, greatest(-1, p.committed, c.seq) AS committed
  FROM (SELECT DISTINCT * FROM feed_log) l
  LEFT JOIN feed_positions p USING (feed)
  LEFT JOIN (SELECT feed, max(seq) AS seq FROM feed_commits GROUP BY feed) c USING (feed))
SELECT feed, committed, max(seq) AS latest_seq, greatest(max(seq) - committed, 0) AS lag_offsets,
       count(*) FILTER (seq > committed) AS n_waiting,
       coalesce(sum(strlen(payload)) FILTER (seq > committed), 0)::BIGINT AS n_bytes,
       min(ts) FILTER (seq > committed) AS oldest_ts
FROM log GROUP BY feed, committed"""

LOG_GAP_AUDIT = f"""
WITH {_BACKLOG_OFFSETS}
SELECT feed, previous + 1 AS first_missing, seq - 1 AS last_missing, seq - previous - 1 AS n_missing
FROM (SELECT *, coalesce(lag(seq) OVER (PARTITION BY feed ORDER BY seq), committed) AS previous FROM backlog)
WHERE seq > previous + 1"""

LOG_OFFSET_REUSE = """
SELECT feed, seq, count(DISTINCT {'ts': ts, 'payload': payload}) AS n_variants, count(*) AS n_rows,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM feed_log GROUP BY feed, seq HAVING n_variants > 1"""

BACKLOG_BATCH_PLAN = f"""
WITH {_BACKLOG_OFFSETS},
cut AS (
  SELECT feed, committed, batch_no, max(seq) AS end_seq, count(*) AS n_offsets
  FROM (SELECT *, (row_number() OVER (PARTITION BY feed ORDER BY seq) - 1) // 100 AS batch_no FROM backlog)
  GROUP BY ALL)
SELECT feed, batch_no, coalesce(lag(end_seq) OVER (PARTITION BY feed ORDER BY batch_no), committed) AS start_seq,
       end_seq, n_offsets
FROM cut"""

AUDIT_COMMIT_ORDER = """
SELECT *, coalesce(seq >= prev_seq, false) AS in_order
FROM (
  SELECT *, greatest(-1, max(seq) OVER (PARTITION BY feed ORDER BY commit_no
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS prev_seq
  FROM (SELECT DISTINCT feed, commit_no, seq FROM feed_commits))"""

COMMIT_OVERRUN_AUDIT = """
SELECT c.feed, c.commit_no, c.seq AS committed_seq, max(l.seq) AS latest_seq, c.seq - max(l.seq) AS n_ahead
FROM feed_commits c JOIN feed_log l ON l.feed = c.feed AND l.ts <= c.committed_at
GROUP BY c.feed, c.commit_no, c.seq HAVING c.seq > max(l.seq)"""

COMMIT_LATENCY = f"""
WITH {_SETTLED_RECORDS},
feeds AS (
  SELECT feed, count(settled_at) AS n_settled, count(*) - count(settled_at) AS n_pending,
         list_sort(list(greatest(epoch_us(settled_at) - epoch_us(ts), 0)) FILTER (settled_at IS NOT NULL)) AS waits
  FROM settled GROUP BY feed)
SELECT feed, n_settled, n_pending, waits[(n_settled + 1) // 2] AS median_us,
       waits[(95 * n_settled + 99) // 100] AS p95_us, waits[n_settled] AS max_us
FROM feeds"""

BACKLOG_PEAK = f"""
WITH {_SETTLED_RECORDS},
levels AS (
  SELECT i.feed, i.ts, count(s.feed) AS n_held, coalesce(sum(strlen(s.payload)), 0)::BIGINT AS n_bytes
  FROM (SELECT DISTINCT feed, ts FROM settled) i
  LEFT JOIN settled s ON s.feed = i.feed AND s.ts <= i.ts AND i.ts < coalesce(s.settled_at, 'infinity')
  GROUP BY ALL)
SELECT feed, max(n_held) AS peak_records,
       CASE WHEN max(n_held) > 0 THEN first(ts ORDER BY n_held DESC, ts) END AS peak_at, max(n_bytes) AS peak_bytes
FROM levels GROUP BY feed"""

BATCH_TILING_AUDIT = """
WITH ranges AS (SELECT batch_id, feed, coalesce(start_seq, -1) AS low, end_seq FROM feed_batches),
reached AS (
  SELECT *, max(CASE WHEN end_seq > low THEN end_seq END) OVER (
    PARTITION BY feed ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached_seq
  FROM ranges)
SELECT batch_id, feed, reached_seq,
       CASE WHEN end_seq IS NULL OR end_seq < low THEN 'invalid' WHEN end_seq = low THEN 'empty'
            WHEN reached_seq IS NULL THEN 'first' WHEN low > reached_seq THEN 'gap'
            WHEN low < reached_seq THEN 'overlap' ELSE 'ok' END AS verdict,
       CASE verdict WHEN 'gap' THEN low - reached_seq WHEN 'overlap' THEN least(end_seq, reached_seq) - low
            ELSE 0 END AS n_offsets
FROM reached"""

BATCH_CHAIN_REACH = """
WITH RECURSIVE links AS (
  SELECT DISTINCT feed, coalesce(start_seq, -1) AS low, end_seq FROM feed_batches
  WHERE end_seq > coalesce(start_seq, -1)),
extents AS (SELECT feed, min(low) AS first_start, max(end_seq) AS last_end FROM links GROUP BY feed),
walk(feed, seq, hops) AS (
  SELECT feed, first_start, 0::BIGINT FROM extents
  UNION
  SELECT w.feed, l.end_seq, w.hops + 1 FROM walk w JOIN links l ON l.feed = w.feed AND l.low = w.seq)
SELECT feed, first_start, max(seq) AS reach_seq, first(hops ORDER BY seq DESC, hops) AS n_batches,
       max(seq) = last_end AS complete
FROM walk JOIN extents USING (feed) GROUP BY feed, first_start, last_end"""

LOG_SEGMENT_RETENTION = """
SELECT feed, seq >> 8 AS segment_no,
       CASE WHEN NOT bool_or(stays) THEN 'dropped' WHEN bool_and(stays) THEN 'kept' ELSE 'cut' END AS action,
       count(*) FILTER (NOT stays) AS n_removed, count(*) FILTER (stays) AS n_rows,
       min(seq) FILTER (stays) AS first_seq, max(seq) FILTER (stays) AS last_seq
FROM (SELECT feed, seq, seq > coalesce(committed, -1) AS stays FROM feed_log LEFT JOIN feed_positions USING (feed))
GROUP BY ALL"""

SEGMENT_RANGE_READ = OFFSET_RANGE_READ

SEGMENT_BACKLOG = TRIM_COMMITTED

_SEGMENT_TOTALS = """
SELECT feed, seq >> 8 AS segment_no, count(*) AS n, min(seq) AS lowest, max(seq) AS highest, max(ts) AS last_ts
FROM feed_log GROUP BY ALL"""

SEGMENT_CONSUME_CYCLES = f"""
WITH waiting AS (
  SELECT feed, segment_no, n, sum(n) OVER (PARTITION BY feed ORDER BY segment_no) AS n_through
  FROM ({_SEGMENT_TOTALS}) LEFT JOIN feed_positions USING (feed) WHERE highest > coalesce(committed, -1)
), cycles AS (
  SELECT feed, segment_no, CAST(2 * (n_through - n) >= max(n_through) OVER () AS BIGINT) AS cycle_no FROM waiting)
SELECT b.*, cycle_no FROM ({TRIM_COMMITTED}) b JOIN cycles c ON c.feed = b.feed AND c.segment_no = (b.seq >> 8)"""

SEGMENT_PERIOD_READ = """
SELECT feed, seq, ts, payload FROM feed_log
WHERE ts >= TIMESTAMPTZ '2024-03-03 00:00:00+00' AND ts < TIMESTAMPTZ '2024-03-06 00:00:00+00'"""

SEGMENT_EXPIRY = f"""
WITH marked AS (
  SELECT *, bool_and(coalesce(last_ts < TIMESTAMPTZ '2024-03-06 00:00:00+00', false))
              OVER (PARTITION BY feed ORDER BY segment_no) AS expired
  FROM ({_SEGMENT_TOTALS}))
SELECT feed, segment_no, if(expired, 'dropped', 'kept') AS action, if(expired, n, 0) AS n_removed,
       if(expired, 0, n) AS n_rows, if(expired, NULL, lowest) AS first_seq, if(expired, NULL, highest) AS last_seq
FROM marked"""

STREAM_LOG_CATCH_UP = f"""
SELECT (entry_no - 1) // ((max(entry_no) OVER () + 7) // 8) AS batch_no, feed, seq, ts, payload
FROM (SELECT *, dense_rank() OVER (ORDER BY feed, seq) AS entry_no FROM ({TRIM_COMMITTED}))"""

FEED_ROLLBACK = """
WITH ranges AS (
  SELECT feed, greatest(max(seq), -1) AS from_seq,
         greatest(max(seq) FILTER (committed_at <= TIMESTAMPTZ '2024-03-05 00:00:00+00'), -1) AS to_seq
  FROM (FROM feed_commits UNION ALL BY NAME SELECT feed FROM archive_manifest) GROUP BY feed
), withdrawn AS (
  SELECT DISTINCT file_id, feed FROM archive_manifest WHERE listed_at > TIMESTAMPTZ '2024-03-05 00:00:00+00'
), counted AS (
  SELECT *, (SELECT count(*) FROM withdrawn w WHERE w.feed = r.feed) AS n_files,
         (SELECT count(*) FROM withdrawn w JOIN archive_lines USING (file_id) WHERE w.feed = r.feed) AS n_lines,
         (SELECT count(DISTINCT seq) FROM feed_log l WHERE l.feed = r.feed AND seq > to_seq AND seq <= from_seq)
           AS n_replayable
  FROM ranges r)
SELECT *, try(from_seq - n_replayable - to_seq) AS n_missing FROM counted"""
