"""Expected-result SQL (DuckDB dialect) for the load-quality and lineage jobs."""

from chatlens.plans.ingest_sql import (ACCEPTED_TIME, ALL_MESSAGES_CTE, FIRST_COPY, LANDED_CTE,
                                       MEMBERS_CTE)

_OK_TIME = (f"coalesce(regexp_full_match(raw_ts, '{ACCEPTED_TIME}') AND "
            f"TRY_CAST(replace(raw_ts, 'T', ' ') AS TIMESTAMP) IS NOT NULL, false)")

ARCHIVE_VALIDATION_REPORT = f"""WITH {FIRST_COPY.strip()},
rows_ AS (SELECT archive_id, count(*) AS n_rows, min(ingested_at) AS first_ingested_at,
                 max(ingested_at) AS last_ingested_at FROM chat_messages GROUP BY archive_id),
keys AS (SELECT f.archive_id, count(*) AS messages,
                count(*) FILTER (WHERE NOT {_OK_TIME.replace('raw_ts', 'f.raw_ts')}) AS bad_timestamps,
                count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM channel_names n
                                                   WHERE n.archive_id = f.archive_id
                                                     AND n.channel_id = f.channel_id)) AS unlisted_messages
         FROM first_copy f GROUP BY f.archive_id),
idx AS (SELECT archive_id, count(*) AS index_entries FROM channel_names GROUP BY archive_id)
SELECT r.archive_id, r.n_rows, k.messages, r.n_rows - k.messages AS duplicate_rows, k.bad_timestamps,
       k.unlisted_messages, coalesce(i.index_entries, 0) AS index_entries,
       r.archive_id IN (SELECT archive_id FROM exports) AS in_exports,
       r.first_ingested_at, r.last_ingested_at
FROM rows_ r JOIN keys k USING (archive_id) LEFT JOIN idx i USING (archive_id)
"""

DUPLICATE_DELIVERIES = """
SELECT archive_id, channel_id, CAST(num AS INTEGER) AS num, count(*) AS copies,
       count(DISTINCT ingested_at) AS landings,
       count(DISTINCT (raw_id, raw_ts, contents, raw_attachments)) = 1 AS identical,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM chat_messages GROUP BY archive_id, channel_id, num HAVING count(*) > 1
"""

UNLISTED_CHANNELS = """
SELECT archive_id, channel_id, count(DISTINCT num) AS n_messages
FROM chat_messages c
WHERE NOT EXISTS (SELECT 1 FROM channel_names n WHERE n.archive_id = c.archive_id
                                                  AND n.channel_id = c.channel_id)
GROUP BY archive_id, channel_id
"""

UNUSED_INDEX_ENTRIES = """
SELECT archive_id, channel_id, channel_name FROM channel_names n
WHERE NOT EXISTS (SELECT 1 FROM chat_messages c WHERE c.archive_id = n.archive_id
                                                  AND c.channel_id = n.channel_id)
"""

CHANNEL_ACTIVITY = f"""{LANDED_CTE},
names AS (SELECT archive_id, channel_id, any_value(channel_name) AS channel_name
          FROM channel_names GROUP BY archive_id, channel_id)
SELECT m.archive_id, m.channel_id, any_value(n.channel_name) AS channel_name, count(*) AS n_messages,
       count(m.attachments) AS n_with_attachments, min(m.ts_local) AS first_ts_local,
       max(m.ts_local) AS last_ts_local, min(m.ts_utc) AS first_ts_utc
FROM m LEFT JOIN names n USING (archive_id, channel_id)
GROUP BY m.archive_id, m.channel_id
"""

ACCOUNT_ZONE_CHANGES = """
SELECT account_id, CAST(count(DISTINCT zone) AS INTEGER) AS n_zones, CAST(count(*) AS INTEGER) AS n_archives,
       arg_max(zone, (requested_at, archive_id)) AS latest_zone
FROM exports GROUP BY account_id HAVING count(DISTINCT zone) > 1
"""

EXPORT_DELTA = f"""{ALL_MESSAGES_CTE},
ids AS (SELECT DISTINCT archive_id, message_id FROM allm),
seq AS (SELECT archive_id, account_id,
               lag(archive_id) OVER (PARTITION BY account_id ORDER BY requested_at, archive_id)
                 AS previous_archive_id
        FROM exports),
cnt AS (SELECT archive_id, count(*) AS n FROM ids GROUP BY archive_id),
kept AS (SELECT s.archive_id, count(*) AS k FROM seq s
         JOIN ids cur ON cur.archive_id = s.archive_id
         JOIN ids prev ON prev.archive_id = s.previous_archive_id AND prev.message_id = cur.message_id
         GROUP BY s.archive_id)
SELECT s.archive_id, s.account_id, s.previous_archive_id, coalesce(c.n, 0) AS n_messages,
       coalesce(c.n, 0) - coalesce(k.k, 0) AS n_new, coalesce(k.k, 0) AS n_kept,
       coalesce(p.n, 0) - coalesce(k.k, 0) AS n_gone
FROM seq s LEFT JOIN cnt c ON c.archive_id = s.archive_id
LEFT JOIN kept k ON k.archive_id = s.archive_id
LEFT JOIN cnt p ON p.archive_id = s.previous_archive_id
"""

CHANNEL_DIMENSION_UPSERT = f"""WITH {MEMBERS_CTE.strip()},
entries AS (SELECT archive_id, channel_id, channel_name FROM channel_names
            UNION ALL SELECT archive_id, channel_id, channel_name FROM member_index),
t AS (SELECT e.*, x.account_id, x.requested_at FROM entries e JOIN exports x USING (archive_id))
SELECT account_id, channel_id,
       arg_max(channel_name, (requested_at, archive_id)) FILTER (WHERE channel_name IS NOT NULL)
         AS channel_name,
       coalesce(arg_max(archive_id, (requested_at, archive_id)) FILTER (WHERE channel_name IS NOT NULL),
                arg_max(archive_id, (requested_at, archive_id))) AS archive_id,
       CAST(count(DISTINCT channel_name) AS INTEGER) AS names_seen
FROM t GROUP BY account_id, channel_id
"""
