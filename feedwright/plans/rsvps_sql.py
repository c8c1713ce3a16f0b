"""DuckDB reference SQL for the expected results of the RSVP queries."""


def _integer(path: str) -> str:
    return f"CASE WHEN json_type(j, '$.{path}') IN ('BIGINT', 'UBIGINT') THEN try_cast(j->>'$.{path}' AS BIGINT) END"


def _json_string_sql(path: str) -> str:
    return f"CASE WHEN json_type(j, '$.{path}') = 'VARCHAR' THEN j->>'$.{path}' END"


def _json_number_sql(path: str) -> str:
    return f"CASE WHEN json_type(j, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (j->>'$.{path}')::DOUBLE END"


def _json_timestamp_sql(path: str) -> str:
    millis = _integer(path)
    return f"CASE WHEN {millis} BETWEEN 0 AND 253402300799999 THEN make_timestamptz({millis} * 1000) END"


RSVPS = f"""
objects AS (
  SELECT line_id, feed, received_at, CASE WHEN json_valid(rsvp) THEN rsvp::JSON END AS j
  FROM feed_lines WHERE json_type(j) = 'OBJECT'),
fields AS (
  SELECT line_id, feed, received_at, {_integer("rsvp_id")} AS rsvp_id, {_json_timestamp_sql("mtime")} AS modified_at,
         {_json_string_sql("response")} AS response, {_integer("guests")} AS guests,
         {_integer("member.member_id")} AS member_id, {_integer("event.event_id")} AS event_id,
         {_json_string_sql("event.event_name")} AS event_name, {_json_timestamp_sql("event.time")} AS event_at,
         {_integer("group.group_id")} AS group_id, {_json_string_sql("group.group_name")} AS group_name,
         {_json_string_sql("group.group_city")} AS city, {_json_string_sql("group.group_country")} AS country,
         CASE WHEN json_type(j, '$.group.group_topics') = 'ARRAY' THEN
           [CASE WHEN json_type(t) = 'VARCHAR' THEN t->>'$' END FOR t IN json_extract(j, '$.group.group_topics[*]')]
         END AS topics,
         {_json_string_sql("member.member_name")} AS member_name, {_integer("venue.venue_id")} AS venue_id,
         {_json_string_sql("venue.venue_name")} AS venue_name, {_json_number_sql("venue.lat")} AS lat,
         {_json_number_sql("venue.lon")} AS lon
  FROM objects),
rsvps AS (SELECT * FROM fields WHERE rsvp_id IS NOT NULL AND modified_at IS NOT NULL),
newest AS (
  SELECT * FROM rsvps QUALIFY row_number() OVER (PARTITION BY rsvp_id ORDER BY modified_at DESC, line_id DESC) = 1)"""

RSVP_PARSE = f"""
WITH {RSVPS}
SELECT DISTINCT line_id, feed, rsvp_id, modified_at, response, guests, member_id, event_id, event_at,
       group_id, group_name, topics, lat, lon
FROM rsvps"""

RSVP_SCHEMA_PROFILE = f"""
WITH RECURSIVE {RSVPS},
members(line_id, received_at, path, value) AS (
  SELECT line_id, received_at, NULL::VARCHAR, j FROM objects
  UNION ALL
  SELECT m.line_id, m.received_at, concat_ws('.', m.path, e.key), coalesce(e.value, 'null'::JSON)
  FROM members m, json_each(m.value) e WHERE json_type(m.value) = 'OBJECT')
SELECT path, CASE json_type(value) WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
                  WHEN 'DOUBLE' THEN 'number' ELSE lower(json_type(value)) END AS json_type,
       count(DISTINCT line_id) AS n_lines, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM members WHERE path IS NOT NULL GROUP BY 1, 2"""

RSVP_RESPONSE_HISTORY = f"""
WITH {RSVPS},
versions AS (
  SELECT * FROM rsvps QUALIFY row_number() OVER (PARTITION BY rsvp_id, modified_at ORDER BY line_id DESC) = 1),
starts AS (
  SELECT * FROM versions WINDOW w AS (PARTITION BY rsvp_id ORDER BY modified_at)
  QUALIFY row_number() OVER w = 1 OR response IS DISTINCT FROM lag(response) OVER w
       OR guests IS DISTINCT FROM lag(guests) OVER w)
SELECT rsvp_id, modified_at AS valid_from,
       lead(modified_at) OVER (PARTITION BY rsvp_id ORDER BY modified_at) AS valid_to, response, guests
FROM starts"""

LATE_RSVP_AUDIT = f"""
WITH {RSVPS}
SELECT line_id, feed, rsvp_id,
       max(mtime) OVER (PARTITION BY feed ORDER BY received_at NULLS LAST, line_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - mtime AS behind_ms
FROM (SELECT DISTINCT line_id, feed, received_at, rsvp_id, epoch_ms(modified_at) AS mtime FROM rsvps)
QUALIFY behind_ms > 600000"""

EVENT_ATTENDANCE = f"""
WITH {RSVPS}
SELECT event_id, first(event_name ORDER BY modified_at DESC, line_id DESC) AS event_name,
       count(*) FILTER (response = 'yes') AS n_yes, count(*) FILTER (response = 'no') AS n_no,
       count(*) FILTER (response IS NULL OR response NOT IN ('yes', 'no')) AS n_other,
       coalesce(sum(1 + greatest(guests, 0)) FILTER (response = 'yes'), 0)::BIGINT AS n_expected
FROM newest WHERE event_id IS NOT NULL GROUP BY event_id"""

RSVP_PLACE_ROLLUP = f"""
WITH {RSVPS}
SELECT CASE grouping(country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'day' END AS level,
       day, country, city, count(*) AS n_rsvps, count(DISTINCT member_id) AS n_members
FROM (SELECT *, modified_at::DATE AS day FROM newest WHERE response = 'yes')
GROUP BY day, ROLLUP (country, city)"""

TOPIC_TRENDS = f"""
WITH {RSVPS},
counts AS (
  SELECT modified_at::DATE AS day,
         translate(trim(raw, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS topic,
         count(DISTINCT rsvp_id) AS n_rsvps
  FROM newest, unnest(topics) t(raw) WHERE response = 'yes' AND trim(raw, ' ') <> '' GROUP BY 1, 2)
SELECT c.day, (row_number() OVER (PARTITION BY c.day ORDER BY c.n_rsvps DESC, c.topic))::INT AS place,
       c.topic, c.n_rsvps, coalesce(b.n_rsvps, 0) AS n_day_before
FROM counts c LEFT JOIN counts b ON b.day = c.day - 1 AND b.topic = c.topic
QUALIFY place <= 10"""

FEED_OVERLAP = f"""
WITH {RSVPS},
carried AS (
  SELECT *, count(*) OVER (PARTITION BY feed) AS n FROM (SELECT DISTINCT feed, rsvp_id, modified_at FROM rsvps))
SELECT a.feed AS feed_a, b.feed AS feed_b, count(*) AS n_shared, a.n AS n_a, b.n AS n_b,
       count(*) / (a.n + b.n - count(*)) AS jaccard
FROM carried a JOIN carried b ON a.rsvp_id = b.rsvp_id AND a.modified_at = b.modified_at AND a.feed < b.feed
GROUP BY a.feed, b.feed, a.n, b.n"""

GROUP_CIRCLES = f"""
WITH RECURSIVE {RSVPS},
links AS (
  SELECT DISTINCT member_id, group_id FROM newest
  WHERE response = 'yes' AND member_id IS NOT NULL AND group_id IS NOT NULL),
ties AS (SELECT DISTINCT a.group_id AS a, b.group_id AS b FROM links a JOIN links b USING (member_id)),
labels(group_id, circle_id) USING KEY (group_id) AS (
  SELECT DISTINCT group_id, group_id FROM links
  UNION ALL
  SELECT t.b, min(l.circle_id) FROM labels l JOIN ties t ON t.a = l.group_id
  JOIN recurring.labels known ON known.group_id = t.b AND l.circle_id < known.circle_id GROUP BY t.b),
sizes AS (
  SELECT circle_id, count(DISTINCT group_id) AS n_groups, count(DISTINCT member_id) AS n_members
  FROM labels JOIN links USING (group_id) GROUP BY circle_id)
SELECT group_id, circle_id, n_groups, n_members FROM labels JOIN sizes USING (circle_id)"""


def _latest_name_sql(kind: str) -> str:
    return f"""{kind}_id, (SELECT {kind}_name FROM rsvps WHERE rsvps.{kind}_id = newest.{kind}_id
                   ORDER BY modified_at DESC, line_id DESC LIMIT 1) AS {kind}_name"""


RSVP_WAREHOUSE_LOAD = f"""
WITH {RSVPS}
SELECT rsvp_id, response, guests, {", ".join(map(_latest_name_sql, ["member", "event", "group", "venue"]))}
FROM newest"""
