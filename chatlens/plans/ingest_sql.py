"""Expected-result SQL (DuckDB dialect) stating what the ingestion jobs return.

Each constant is a complete query over the datasets registered as views under
their own names; the test suite runs them in DuckDB and compares the results
with the Spark jobs.
"""

# Accepted send time: UTC wall time, space or T, optional 1-6 digit fraction.
ACCEPTED_TIME = r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?"

# Earliest-ingested copy of every landed message key.
FIRST_COPY = """
first_copy AS (
  SELECT archive_id, channel_id, num, raw_id, raw_ts, contents, raw_attachments
  FROM (SELECT *, row_number() OVER (PARTITION BY archive_id, channel_id, num
                                     ORDER BY ingested_at, raw_ts, raw_id, raw_attachments NULLS FIRST,
                                              contents NULLS FIRST) AS rn
        FROM chat_messages)
  WHERE rn = 1
)"""


def clean_cte(raw: str, name: str = "clean") -> str:
    """CTE cleaning raw rows (one per key) of archives listed in exports."""
    return f"""
{name} AS (
  SELECT r.archive_id, r.channel_id, CAST(r.num AS INTEGER) AS num,
         regexp_replace(r.raw_id, '^0+(.)', '\\1') AS message_id,
         r.ts_utc,
         CAST(timezone(e.zone, timezone('UTC', r.ts_utc)) AS TIMESTAMP) AS ts_local,
         r.contents,
         nullif(r.raw_attachments, '') AS attachments
  FROM (SELECT *, CASE WHEN regexp_full_match(raw_ts, '{ACCEPTED_TIME}')
                       THEN TRY_CAST(replace(raw_ts, 'T', ' ') AS TIMESTAMP) END AS ts_utc
        FROM {raw}) r
  JOIN exports e ON e.archive_id = r.archive_id
  WHERE r.ts_utc IS NOT NULL
)"""


# Cleaned landed messages without names (M of the per-archive analyses).
LANDED_CTE = f"WITH {FIRST_COPY.strip()},{clean_cte('first_copy', 'm')}"

CLEAN_MESSAGES = f"""
WITH {FIRST_COPY.strip()},{clean_cte('first_copy', 'm')},
names AS (SELECT archive_id, channel_id, any_value(channel_name) AS channel_name
          FROM channel_names GROUP BY archive_id, channel_id)
SELECT m.*, n.channel_name
FROM m LEFT JOIN names n ON n.archive_id = m.archive_id AND n.channel_id = m.channel_id
"""

TIMESTAMP_QUARANTINE = f"""
WITH {FIRST_COPY.strip()}
SELECT archive_id, channel_id, CAST(num AS INTEGER) AS num, raw_ts,
       CASE WHEN regexp_full_match(raw_ts, '({ACCEPTED_TIME})(Z|[+-]\\d{{2}}:\\d{{2}})')
                 AND TRY_CAST(replace(regexp_extract(raw_ts, '^({ACCEPTED_TIME})', 1), 'T', ' ')
                              AS TIMESTAMP) IS NOT NULL
            THEN 'offset' ELSE 'unparseable' END AS reason
FROM first_copy
WHERE NOT coalesce(regexp_full_match(raw_ts, '{ACCEPTED_TIME}')
                   AND TRY_CAST(replace(raw_ts, 'T', ' ') AS TIMESTAMP) IS NOT NULL, false)
"""

ARCHIVE_MEMBER_LISTING = """
SELECT archive_id, member_path, kind,
       CASE WHEN kind = 'messages' THEN substr(member_path, 11, greatest(length(member_path) - 24, 0)) END
         AS channel_id,
       CAST(length(body) AS BIGINT) AS body_chars
FROM (SELECT *, CASE WHEN starts_with(member_path, 'Messages') AND ends_with(member_path, 'messages.json')
                     THEN 'messages' WHEN member_path = 'Messages/index.json' THEN 'index' END AS kind
      FROM export_members)
WHERE kind IS NOT NULL
"""

_MEMBER_KIND = """CASE WHEN starts_with(member_path, 'Messages') AND ends_with(member_path, 'messages.json')
                     THEN 'messages' WHEN member_path = 'Messages/index.json' THEN 'index' END"""

# Selected members with a validity flag: message files must be arrays of
# objects, the index an object of strings or nulls.
MEMBERS_CTE = f"""
sel AS (SELECT archive_id, member_path, body, {_MEMBER_KIND} AS kind FROM export_members),
chk AS (
  SELECT *, coalesce(CASE
      WHEN NOT json_valid(body) THEN false
      WHEN kind = 'messages' THEN json_type(body) = 'ARRAY' AND
           coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'),
                                                 lambda x: json_type(x) = 'OBJECT')), true)
      ELSE json_type(body) = 'OBJECT' AND
           coalesce(list_bool_and(list_transform(json_extract(body, '$.*'),
               lambda v: json_type(v) IN ('VARCHAR', 'NULL'))), true)
    END, false) AS valid
  FROM sel WHERE kind IS NOT NULL),
elems AS (
  SELECT archive_id, substr(member_path, 11, greatest(length(member_path) - 24, 0)) AS channel_id,
         unnest(json_extract(body, '$[*]')) AS el,
         CAST(generate_subscripts(json_extract(body, '$[*]'), 1) - 1 AS INTEGER) AS num
  FROM chk WHERE kind = 'messages' AND valid),
raw_members AS (
  SELECT archive_id, channel_id, num, json_extract_string(el, '$.ID') AS raw_id,
         json_extract_string(el, '$.Timestamp') AS raw_ts,
         json_extract_string(el, '$.Contents') AS contents,
         json_extract_string(el, '$.Attachments') AS raw_attachments
  FROM elems),
member_index AS (
  SELECT archive_id, unnest(json_keys(body)) AS channel_id,
         unnest(json_extract_string(body, '$.*')) AS channel_name
  FROM chk WHERE kind = 'index' AND valid)"""

PARSE_MESSAGE_MEMBERS = f"""WITH {MEMBERS_CTE.strip()}
SELECT * FROM raw_members
"""

PARSE_CHANNEL_INDEX = f"""WITH {MEMBERS_CTE.strip()}
SELECT * FROM member_index
"""

MALFORMED_MEMBERS = f"""WITH {MEMBERS_CTE.strip()}
SELECT archive_id, member_path, kind, CAST(length(body) AS BIGINT) AS body_chars FROM chk WHERE NOT valid
"""

INGEST_EXPORT_MEMBERS = f"""WITH {MEMBERS_CTE.strip()},{clean_cte('raw_members', 'mm')}
SELECT mm.*, i.channel_name
FROM mm LEFT JOIN member_index i ON i.archive_id = mm.archive_id AND i.channel_id = mm.channel_id
"""

MEMBER_ARCHIVE_REPORT = f"""WITH {MEMBERS_CTE.strip()},
per AS (SELECT archive_id, count(*) AS n_members,
               count(*) FILTER (WHERE kind = 'messages') AS message_files,
               count(*) FILTER (WHERE kind = 'index') > 0 AS has_index,
               count(*) FILTER (WHERE kind IS NULL) AS skipped
        FROM sel GROUP BY archive_id),
bad AS (SELECT archive_id, count(*) AS malformed FROM chk WHERE NOT valid GROUP BY archive_id),
msg AS (SELECT archive_id, count(*) AS messages,
               count(*) FILTER (WHERE NOT coalesce(regexp_full_match(raw_ts, '{ACCEPTED_TIME}')
                     AND TRY_CAST(replace(raw_ts, 'T', ' ') AS TIMESTAMP) IS NOT NULL, false))
                 AS bad_timestamps
        FROM raw_members GROUP BY archive_id)
SELECT p.archive_id, p.n_members, p.message_files, p.has_index, p.skipped,
       coalesce(b.malformed, 0) AS malformed, coalesce(m.messages, 0) AS messages,
       coalesce(m.bad_timestamps, 0) AS bad_timestamps,
       p.archive_id IN (SELECT archive_id FROM exports) AS in_exports
FROM per p LEFT JOIN bad b USING (archive_id) LEFT JOIN msg m USING (archive_id)
"""

# Cleaned messages of both forms, with names (input of account merging).
ALL_MESSAGES_CTE = f"""WITH {FIRST_COPY.strip()},{clean_cte('first_copy', 'm')},
names AS (SELECT archive_id, channel_id, any_value(channel_name) AS channel_name
          FROM channel_names GROUP BY archive_id, channel_id),
{MEMBERS_CTE.strip()},{clean_cte('raw_members', 'mm')},
allm AS (
  SELECT m.*, n.channel_name FROM m LEFT JOIN names n USING (archive_id, channel_id)
  UNION ALL
  SELECT mm.*, i.channel_name FROM mm LEFT JOIN member_index i USING (archive_id, channel_id)),
a AS (
  SELECT account_id, message_id, archive_id, first_archive_id, CAST(n_archives AS INTEGER) AS n_archives,
         channel_id, ts_utc, ts_local, contents, attachments, channel_name
  FROM (SELECT x.*, e.account_id,
               row_number() OVER (PARTITION BY e.account_id, x.message_id
                                  ORDER BY e.requested_at DESC, x.archive_id DESC, x.channel_id, x.num) AS rn,
               first_value(x.archive_id) OVER (PARTITION BY e.account_id, x.message_id
                                  ORDER BY e.requested_at, x.archive_id) AS first_archive_id,
               count(DISTINCT x.archive_id) OVER (PARTITION BY e.account_id, x.message_id) AS n_archives
        FROM allm x JOIN exports e USING (archive_id))
  WHERE rn = 1)"""

MERGE_ACCOUNT_MESSAGES = f"""{ALL_MESSAGES_CTE}
SELECT * FROM a
"""
