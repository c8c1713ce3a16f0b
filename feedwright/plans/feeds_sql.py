"""DuckDB reference SQL for the capture, framing and health queries."""

TYPED_RSVP_VIEW = (
    """SELECT date_trunc('second', received_at) AS "timestamp", rsvp FROM feed_lines"""
)

RSVP_FEED_TO_JSON = RSVP_FEED_TO_ORC = RSVP_FEED_TO_CSV = TYPED_RSVP_VIEW

INGEST_TIMESTAMP = """SELECT line_id, date_trunc('second', received_at) AS "timestamp" FROM feed_lines"""

SPLIT_LINES = r"""
SELECT response_id, generate_subscripts(lines, 1) - 1 AS line_no, unnest(lines) AS line
FROM (
  SELECT response_id,
         string_split(regexp_replace(regexp_replace(body, '\r\n?', chr(10), 'g'), '\n\z', ''), chr(10)) AS lines
  FROM feed_responses WHERE body <> '')"""

HTTP_FEED_TO_JSON = f"""
SELECT date_trunc('second', received_at) AS "timestamp", line AS rsvp
FROM ({SPLIT_LINES}) JOIN feed_responses USING (response_id) WHERE http_status BETWEEN 200 AND 299"""

CONNECTION_AUDIT = """
WITH chunks AS (
  SELECT DISTINCT connection_id, chunk_no, coalesce(octet_length(chunk), 0) AS size, right(hex(chunk), 2) AS last_byte
  FROM feed_chunks WHERE chunk_no >= 0),
holes AS (
  SELECT connection_id, min(chunk_no) AS hole
  FROM (SELECT connection_id, unnest([0, chunk_no + 1]) AS chunk_no FROM chunks)
  ANTI JOIN chunks USING (connection_id, chunk_no) GROUP BY connection_id)
SELECT connection_id, count(*) AS n_chunks, sum(size)::BIGINT AS n_bytes,
       min(hole) FILTER (chunk_no > hole) AS first_missing_no, count(*) FILTER (chunk_no > hole) AS n_stranded_chunks,
       coalesce(sum(size) FILTER (chunk_no > hole), 0)::BIGINT AS n_stranded_bytes,
       coalesce(arg_max(last_byte, chunk_no) FILTER (chunk_no < hole AND size > 0) NOT IN ('0A', '0D'), false)
         AS ends_mid_line
FROM chunks JOIN holes USING (connection_id) GROUP BY connection_id"""

ERROR_PAGE_AUDIT = rf"""
SELECT response_id, feed, received_at, http_status, count(*) AS n_lines
FROM ({SPLIT_LINES}) JOIN feed_responses USING (response_id)
WHERE http_status BETWEEN 200 AND 299 AND NOT regexp_full_match(line, '[ \t]*')
GROUP BY ALL HAVING NOT bool_or(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END)"""

ENDPOINT_HEALTH = r"""
WITH outcomes AS (
  SELECT *, coalesce(http_status BETWEEN 200 AND 299, false) AS ok,
         row_number() OVER (PARTITION BY feed ORDER BY received_at NULLS LAST, response_id) AS place
  FROM feed_responses),
runs AS (
  SELECT *, place - coalesce(max(CASE WHEN ok THEN place END) OVER (PARTITION BY feed ORDER BY place), 0) AS run
  FROM outcomes)
SELECT feed, count(*) AS n_responses, count(*) FILTER (NOT ok) AS n_failed,
       count(*) FILTER (ok AND (body IS NULL OR regexp_full_match(body, '[\r\n]*'))) AS n_empty,
       max(run) AS longest_failure_run, max(received_at) FILTER (ok) AS last_success_at
FROM runs GROUP BY feed"""

FEED_OUTAGES = """
SELECT *, silent_until IS NULL AS ongoing
FROM (
  SELECT feed, received_at AS silent_from,
         lead(received_at) OVER (PARTITION BY feed ORDER BY received_at) AS silent_until
  FROM (SELECT DISTINCT feed, received_at FROM feed_lines WHERE received_at IS NOT NULL))
WHERE epoch_us(coalesce(silent_until, (SELECT max(received_at) FROM feed_lines)))
      - epoch_us(silent_from) > 3600000000"""
