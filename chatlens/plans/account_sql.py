"""Expected-result SQL (DuckDB dialect) for the account and corpus analyses.

``a`` is the merged account message table (see ``MERGE_ACCOUNT_MESSAGES``).
"""

from chatlens.plans.archive_sql import (_book, _retyping, _sending, hour_label, month_label,
                                        tokens, ulower)
from chatlens.plans.ingest_sql import ALL_MESSAGES_CTE

ACCOUNT_MESSAGE_SUMMARY = f"""{ALL_MESSAGES_CTE},
t AS (SELECT account_id, count(*) AS n_messages, count(attachments) AS n_with_attachments,
             CAST(coalesce(sum(length({ulower('contents')})), 0) AS BIGINT) AS n_chars,
             CAST(coalesce(sum(len({tokens('contents')})), 0) AS BIGINT) AS n_words,
             min(ts_utc) AS first_ts_utc, max(ts_utc) AS last_ts_utc
      FROM a GROUP BY account_id),
acc AS (SELECT account_id, CAST(count(*) AS INTEGER) AS n_archives FROM exports GROUP BY account_id)
SELECT acc.account_id, acc.n_archives, coalesce(t.n_messages, 0) AS n_messages,
       coalesce(t.n_with_attachments, 0) AS n_with_attachments, coalesce(t.n_chars, 0) AS n_chars,
       coalesce(t.n_words, 0) AS n_words, t.first_ts_utc, t.last_ts_utc
FROM acc LEFT JOIN t USING (account_id)
"""

_CAL = f"""{ALL_MESSAGES_CTE},
c AS (SELECT *, CAST(year(ts_local) AS INTEGER) AS year, CAST(month(ts_local) AS INTEGER) AS month,
             CAST(hour(ts_local) AS INTEGER) AS hour, length(contents) AS len FROM a)"""

ACCOUNT_MESSAGES_BY_HOUR = f"""{_CAL},
hours AS (SELECT DISTINCT account_id, CAST(unnest(range(0, 24)) AS INTEGER) AS hour FROM c),
h AS (SELECT s.account_id, s.hour, count(c.account_id) AS n
      FROM hours s LEFT JOIN c ON c.account_id = s.account_id AND c.hour = s.hour GROUP BY ALL)
SELECT account_id, hour, {hour_label('hour')} AS hour_label, n,
       n / sum(n) OVER (PARTITION BY account_id) AS share
FROM h
"""

ACCOUNT_MESSAGES_BY_MONTH = f"""{_CAL},
months AS (SELECT DISTINCT account_id, year, CAST(unnest(range(1, 13)) AS INTEGER) AS month FROM c)
SELECT s.account_id, s.year, s.month, {month_label('s.year', 's.month')} AS month_label,
       count(c.account_id) AS n
FROM months s LEFT JOIN c ON c.account_id = s.account_id AND c.year = s.year AND c.month = s.month
GROUP BY ALL
"""

CORPUS_MESSAGES_BY_MONTH = f"""{_CAL},
months AS (SELECT DISTINCT year, CAST(unnest(range(1, 13)) AS INTEGER) AS month FROM c)
SELECT s.year, s.month, {month_label('s.year', 's.month')} AS month_label, count(c.account_id) AS n
FROM months s LEFT JOIN c ON c.year = s.year AND c.month = s.month
GROUP BY ALL
"""

CORPUS_MESSAGES_BY_HOUR = f"""{_CAL},
hours AS (SELECT CAST(unnest(range(0, 24)) AS INTEGER) AS hour)
SELECT s.hour, {hour_label('s.hour')} AS hour_label, count(c.account_id) AS n,
       coalesce(avg(c.len), 0.0) AS mean_length
FROM hours s LEFT JOIN c ON c.hour = s.hour
GROUP BY ALL
"""

CORPUS_SUMMARY = f"""{ALL_MESSAGES_CTE},
t AS (SELECT count(*) AS n, count(attachments) AS na,
             CAST(coalesce(sum(length({ulower('contents')})), 0) AS BIGINT) AS c,
             CAST(coalesce(sum(len({tokens('contents')})), 0) AS BIGINT) AS w
      FROM a)
SELECT n_messages, n_with_attachments, n_without_attachments, n_chars, n_words,
       send_value, send_unit, drives, films, copies, book, hours, work_value, work_unit
FROM (SELECT n AS n_messages, na AS n_with_attachments, n - na AS n_without_attachments,
             c AS n_chars, w AS n_words, {_sending('n')}, {_book('c')}, {_retyping('w')}
      FROM t)
"""

CORPUS_CHARACTER_COUNTS = f"""{ALL_MESSAGES_CTE}
SELECT ch, count(*) AS n
FROM (SELECT unnest(regexp_extract_all({ulower('contents')}, '(?s).')) AS ch FROM a)
GROUP BY ch
"""

CORPUS_LETTER_FREQUENCY = f"""{ALL_MESSAGES_CTE},
l AS (SELECT letter, count(*) AS n
      FROM (SELECT unnest(regexp_extract_all({ulower('contents')}, '[a-z]')) AS letter FROM a)
      GROUP BY letter)
SELECT l.letter, l.n, l.n / sum(l.n) OVER () AS share, b.share AS control_share,
       CAST(row_number() OVER (ORDER BY l.n DESC, l.letter) AS INTEGER) AS position
FROM l LEFT JOIN letter_baseline b ON b.letter = l.letter
"""


def _words(by: str) -> str:
    keys = f"{by}, " if by else ""
    part = f"PARTITION BY {by}" if by else ""
    return f"""{ALL_MESSAGES_CTE},
tok AS (SELECT *, {tokens('contents')} AS t FROM a),
w AS (SELECT {keys}ts_local, unnest(t) AS word FROM tok),
wc AS (SELECT {keys}word, count(*) AS n FROM w GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER ({part} ORDER BY n DESC, word) AS position,
                  count(*) OVER ({part}) AS v,
                  CAST(rank() OVER ({part} ORDER BY n DESC) AS BIGINT) AS rank_min,
                  CAST(count(*) OVER ({part} ORDER BY n DESC
                                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
                    AS rank_max
           FROM wc),
pages AS (SELECT {keys}word, CAST(position AS INTEGER) AS position,
                 CAST((position - 1) // 25 + 1 AS INTEGER) AS page
          FROM ranked WHERE position <= 25 * least(v // 25, 10)),
wm AS (SELECT {keys}word, CAST(year(ts_local) AS INTEGER) AS year,
              CAST(month(ts_local) AS INTEGER) AS month, count(*) AS n FROM w GROUP BY ALL),
axis AS (SELECT DISTINCT {keys}year, CAST(unnest(range(1, 13)) AS INTEGER) AS month FROM wm)"""


def _trends(by: str) -> str:
    keys = f"p.{by}, " if by else ""
    on_axis = f"a2.{by} = p.{by}" if by else "true"
    on_wm = f"wm.{by} = p.{by} AND " if by else ""
    return f"""{_words(by)}
SELECT {keys}p.word, p.position, p.page, a2.year, a2.month, coalesce(wm.n, 0) AS n
FROM pages p JOIN axis a2 ON {on_axis}
LEFT JOIN wm ON {on_wm}wm.word = p.word AND wm.year = a2.year AND wm.month = a2.month
"""


ACCOUNT_TOP_WORDS = f"""{_words('account_id')}
SELECT account_id, CAST(position AS INTEGER) AS position, word, n, rank_min AS rank
FROM ranked WHERE position <= 500
"""

ACCOUNT_WORD_TRENDS = _trends("account_id")

CORPUS_WORD_COUNTS = f"""{_words('')}
SELECT word, n, rank_min, rank_max FROM ranked
"""

CORPUS_TOP_WORDS = f"""{_words('')}
SELECT CAST(position AS INTEGER) AS position, word, n, rank_min AS rank FROM ranked WHERE position <= 500
"""

CORPUS_WORD_TRENDS = _trends("")

ACCOUNT_CHAT_SESSIONS = f"""{ALL_MESSAGES_CTE},
g AS (SELECT *, coalesce(ts_utc - lag(ts_utc) OVER (PARTITION BY account_id ORDER BY ts_utc)
                         > INTERVAL 30 MINUTE, true) AS starts FROM a),
s AS (SELECT *, CAST(sum(starts::INT) OVER (PARTITION BY account_id ORDER BY ts_utc
                                            RANGE UNBOUNDED PRECEDING) AS INTEGER) AS session FROM g)
SELECT account_id, session, min(ts_utc) AS start_utc, max(ts_utc) AS end_utc,
       (epoch_us(max(ts_utc)) - epoch_us(min(ts_utc))) / 1e6 AS duration_seconds,
       count(*) AS n_messages, CAST(count(DISTINCT channel_id) AS INTEGER) AS n_channels
FROM s GROUP BY account_id, session
"""

ACCOUNT_DISTINCTIVE_WORDS = f"""{_words('account_id')},
t AS (SELECT account_id, word, CAST(n AS DOUBLE) AS a, CAST(sum(n) OVER (PARTITION BY word) - n AS DOUBLE) AS b,
             CAST(sum(n) OVER (PARTITION BY account_id) AS DOUBLE) AS c,
             CAST(sum(n) OVER () - sum(n) OVER (PARTITION BY account_id) AS DOUBLE) AS d FROM wc),
scored AS (SELECT *, round(2 * (a * ln(a / (c * (a + b) / (c + d)))
                     + CASE WHEN b > 0 THEN b * ln(b / (d * (a + b) / (c + d))) ELSE 0 END), 6) AS score
           FROM t WHERE a * d > b * c)
SELECT account_id, CAST(row_number() OVER (PARTITION BY account_id ORDER BY score DESC, word) AS INTEGER) AS position,
       word, CAST(a AS BIGINT) AS n, CAST(b AS BIGINT) AS n_others, score
FROM scored QUALIFY position <= 25
"""

ACCOUNT_REPLY_TIMES = f"""{ALL_MESSAGES_CTE},
o AS (SELECT account_id, channel_id, ts_utc, lag(account_id) OVER w AS before_id, lag(ts_utc) OVER w AS before_ts
      FROM a WINDOW w AS (PARTITION BY channel_id ORDER BY ts_utc, account_id))
SELECT account_id, before_id AS replied_to_id, count(*) AS n_replies, count(DISTINCT channel_id) AS n_channels,
       median((epoch_us(ts_utc) - epoch_us(before_ts)) / 1000000) AS median_seconds
FROM o WHERE before_id <> account_id AND ts_utc <= before_ts + INTERVAL 24 HOURS
GROUP BY ALL
"""

ACCOUNT_TOP_PHRASES = f"""{ALL_MESSAGES_CTE},
w AS (SELECT account_id, {tokens('contents')} AS t FROM a),
s AS (SELECT account_id, t, unnest(range(1, len(t))) AS i FROM w),
p AS (SELECT account_id, array_to_string(t[i:i + k - 1], ' ') AS phrase, CAST(k AS INTEGER) AS n_words
      FROM s, (SELECT unnest(range(2, 6)) AS k) WHERE i + k - 1 <= len(t)),
c AS (SELECT account_id, phrase, n_words, count(*) AS n FROM p GROUP BY ALL HAVING count(*) > 1),
held AS (SELECT account_id, n, regexp_replace(phrase, '^[^ ]+ ', '') AS phrase FROM c
         UNION SELECT account_id, n, regexp_replace(phrase, ' [^ ]+$', '') FROM c),
r AS (SELECT c.*, row_number() OVER (PARTITION BY account_id ORDER BY n DESC, phrase) AS position
      FROM c ANTI JOIN held USING (account_id, n, phrase))
SELECT account_id, CAST(position AS INTEGER) AS position, phrase, n_words, n FROM r WHERE position <= 500
"""
