"""DuckDB reference SQL for the archive queries."""

_VALIDATED = r"""
objects AS (
  SELECT *, CASE WHEN json_valid(json_line) AND json_type(json_line) = 'OBJECT' THEN json_line::JSON END AS j
  FROM archive_lines),
validated AS (
  SELECT file_id, line_no, feed,
         CASE WHEN regexp_full_match(j->>'timestamp',
                     '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}(Z|[+-](0\d|1[0-8]):[0-5]\d)')
              THEN try_cast(j->>'timestamp' AS TIMESTAMPTZ) END AS written,
         CASE WHEN json_type(j, '$.rsvp') = 'VARCHAR' THEN j->>'rsvp' END AS rsvp,
         CASE WHEN j IS NULL THEN 'not_json' WHEN written IS NULL THEN 'bad_timestamp'
              WHEN rsvp IS NULL THEN 'no_rsvp' ELSE 'ok' END AS verdict
  FROM objects),
records AS (
  SELECT file_id, line_no, feed, rsvp, year(written) = 1970 AS repaired,
         CASE WHEN repaired THEN make_timestamptz(epoch_us(written) * 1000) ELSE written END AS instant
  FROM validated WHERE verdict = 'ok'),
listed AS (SELECT * FROM records WHERE file_id IN (SELECT file_id FROM archive_manifest))"""

ARCHIVE_READ = f"""
WITH {_VALIDATED}
SELECT file_id, line_no, verdict, CASE WHEN verdict = 'ok' THEN written END AS "timestamp",
       CASE WHEN verdict = 'ok' THEN rsvp END AS rsvp
FROM validated"""

ARCHIVE_TIMESTAMP_REPAIR = f"""
WITH {_VALIDATED}
SELECT file_id, line_no, instant AS "timestamp", rsvp, repaired FROM records"""

ARCHIVE_FILE_AUDIT = """
SELECT file_id,
       CASE WHEN listed IS NULL THEN 'orphan' WHEN count(line_no) = 0 THEN 'missing' ELSE 'complete' END AS state,
       count(line_no) AS n_lines, (coalesce(sum(strlen(json_line)), 0) + count(line_no))::BIGINT AS n_bytes
FROM archive_lines FULL JOIN (SELECT DISTINCT file_id, true AS listed FROM archive_manifest) USING (file_id)
GROUP BY file_id, listed"""

ARCHIVE_COMPACTION = f"""
WITH {_VALIDATED}
SELECT instant::DATE AS day, feed, count(*) AS n_records, sum(strlen(rsvp))::BIGINT AS n_bytes,
       min(instant) AS first_ts, max(instant) AS last_ts
FROM listed GROUP BY ALL"""

ARCHIVE_RECONCILE = f"""
WITH {_VALIDATED},
logged AS (
  SELECT feed, ts, payload, min(seq) AS first_seq, count(DISTINCT seq) AS n_logged FROM feed_log
  WHERE ts IS NOT NULL AND payload IS NOT NULL AND feed IN (SELECT feed FROM archive_manifest) GROUP BY ALL)
SELECT l.*, count(a.file_id) AS n_archived
FROM logged l LEFT JOIN listed a ON a.feed = l.feed AND a.instant = l.ts AND a.rsvp = l.payload
GROUP BY ALL HAVING n_archived <> n_logged"""

ARCHIVE_BACKFILL = f"""
WITH {_VALIDATED},
logged AS (
  SELECT feed, date_trunc('second', ts) AS instant, payload AS rsvp,
         row_number() OVER (PARTITION BY feed, instant, payload) AS copy_no
  FROM (SELECT DISTINCT * FROM feed_log)
  WHERE ts IS NOT NULL AND payload IS NOT NULL AND feed IN (SELECT feed FROM archive_manifest)),
archived AS (SELECT feed, instant, rsvp, count(*) AS n_archived FROM listed GROUP BY ALL)
SELECT feed, instant AS "timestamp", rsvp, copy_no > coalesce(n_archived, 0) AS restored
FROM logged LEFT JOIN archived USING (feed, instant, rsvp)
UNION ALL
SELECT feed, instant, rsvp, false FROM listed ANTI JOIN logged USING (feed, instant, rsvp)"""
