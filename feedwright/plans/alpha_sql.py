"""DuckDB reference SQL for the random source queries."""

_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def _seeded_string_sql(key: str, length: str) -> str:
    hash_sql = f"('0x' || md5('42:' || {key} || ':' || i)[1:8])::BIGINT"
    return f"coalesce(array_to_string(['{_ALPHABET}'[{hash_sql} % 62 + 1] FOR i IN range({length})], ''), '')"


NAMED_FORMAT_READ = """
WITH specs AS (
  SELECT *, lower(source_format) AS name,
         CASE WHEN regexp_full_match(len_option, '[+-]?[0-9]+') THEN try_cast(len_option AS INT) END AS length
  FROM source_specs)
SELECT spec_id,
       CASE WHEN name IS NULL OR name NOT IN ('random_alpha', 'rsvp_feed') THEN 'unknown_format'
            WHEN name = 'random_alpha' AND len_option IS NULL THEN 'missing_len'
            WHEN user_schema IS NOT NULL THEN 'user_schema'
            WHEN name = 'random_alpha' AND coalesce(length, -1) < 0 THEN 'bad_len' ELSE 'ok' END AS verdict,
       CASE WHEN verdict = 'ok' THEN ['timestamp', if(name = 'rsvp_feed', 'rsvp', 'value')] END AS field_names,
       CASE WHEN verdict = 'ok' AND name = 'random_alpha' THEN length END AS value_length
FROM specs"""

# The records requested by the specs. Values are omitted because DuckDB lacks the hash function that generates them.
REQUESTED_RECORDS = f"""
SELECT spec_id, seq, date_trunc('second', started_at + to_milliseconds(2 * seq)) AS "timestamp", value_length
FROM (
  SELECT spec_id, started_at, value_length, unnest(range(n_records)) AS seq
  FROM source_specs JOIN ({NAMED_FORMAT_READ}) USING (spec_id) WHERE value_length IS NOT NULL)"""

TYPED_ALPHA_VIEW = """
SELECT epoch_us(date_trunc('second', ts)) // 1000000 AS "timestamp", alpha AS value FROM alpha_records"""

RANDOM_ALPHANUMERIC = f"""
SELECT line_id, {_seeded_string_sql("line_id", "5")} AS value FROM (SELECT DISTINCT line_id FROM feed_lines)"""

ALPHA_RUN_AUDIT = rf"""
WITH judged AS (
  SELECT spec_id, CASE WHEN regexp_full_match(alpha, '[0-9A-Za-z]*') AND length(alpha) = coalesce(
           CASE WHEN regexp_full_match(len_option, '\+?[0-9]{{1,9}}') THEN len_option::INT END, length(alpha))
         THEN alpha END AS value
  FROM alpha_records LEFT JOIN source_specs USING (spec_id)),
runs AS (
  SELECT spec_id, count(*) AS n_records, count(*) - count(value) AS n_malformed,
         count(value) - count(DISTINCT value) AS n_repeats, nullif(string_agg(value, ''), '') AS drawn
  FROM judged GROUP BY spec_id)
SELECT spec_id, n_records, n_malformed, n_repeats,
       list_sum([(length(drawn) - length(replace(drawn, c, '')) - length(drawn) / 62) ** 2 / (length(drawn) / 62)
                 FOR c IN string_split('{_ALPHABET}', '')]) AS chi_square
FROM runs"""
