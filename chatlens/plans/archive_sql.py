"""Expected-result SQL (DuckDB dialect) stating what the per-archive analyses return.

Each constant is a complete query over the datasets registered as views under
their own names.  ``m`` is the cleaned landed message table.
"""

from chatlens.plans.ingest_sql import LANDED_CTE

# Words: maximal runs of letters joined by single inner hyphens, and apostrophes.
WORD_PATTERN = "(?:[a-z]+(?:-[a-z]+)*|'')+"


def rounded(num: str, den: int, k: int) -> str:
    """SQL for num / den rounded half to even at k decimals, in integers."""
    s = f"(CAST({num} AS HUGEINT) * {10 ** k})"
    q = f"({s} // {den})"
    r = f"({s} % {den})"
    up = f"CASE WHEN 2 * {r} > {den} OR (2 * {r} = {den} AND {q} % 2 = 1) THEN 1 ELSE 0 END"
    return f"(CAST({q} + {up} AS DOUBLE) / {10 ** k})"


def month_label(year: str, month: str) -> str:
    return f"(CAST({month} AS VARCHAR) || '/' || lpad(CAST({year} % 100 AS VARCHAR), 2, '0'))"


def hour_label(hour: str) -> str:
    return (f"(CAST(({hour} + 11) % 12 + 1 AS VARCHAR) || "
            f"CASE WHEN {hour} < 12 THEN 'am' ELSE 'pm' END)")


def ulower(col: str) -> str:
    """Full Unicode lower-casing as Spark applies it: capital I with dot above
    becomes i plus a combining dot, and a word-final capital sigma becomes the
    final form."""
    dotted = f"replace({col}, chr(304), 'i' || chr(775))"
    return (f"regexp_replace(lower({dotted}), '(\\pL)' || chr(963) || '([^\\pL]|$)', "
            f"'\\1' || chr(962) || '\\2', 'g')")


def tokens(col: str) -> str:
    return f"regexp_extract_all({ulower(col)}, '{WORD_PATTERN}')"


def _sending(n: str) -> str:
    return f"""
  {n} / 4.0 AS send_minutes,
  CASE WHEN {n} >= 2103840 THEN {rounded(n, 2103840, 1)} WHEN {n} >= 5760 THEN {rounded(n, 5760, 1)}
       WHEN {n} >= 240 THEN {rounded(n, 240, 1)} ELSE {rounded(n, 4, 0)} END AS send_value,
  CASE WHEN {n} >= 2103840 THEN 'years' WHEN {n} >= 5760 THEN 'days'
       WHEN {n} >= 240 THEN 'hours' ELSE 'minutes' END AS send_unit,
  CASE WHEN {n} < 50400 THEN {rounded(n, 10080, 2)} ELSE {rounded(n, 10080, 0)} END AS drives,
  CASE WHEN {n} < 1880 THEN {rounded(n, 376, 1)} ELSE {rounded(n, 376, 0)} END AS films"""


def _book(c: str) -> str:
    return f"""
  CASE WHEN {c} >= 4232659 THEN {rounded(c, 4232659, 1)} WHEN {c} >= 147323 THEN {rounded(c, 147323, 1)}
       ELSE {rounded(c, 6448, 1)} END AS copies,
  CASE WHEN {c} >= 4232659 THEN 'Bible' WHEN {c} >= 147323 THEN 'Alice in Wonderland'
       ELSE 'The Raven' END AS book"""


def _retyping(w: str) -> str:
    tenths = f"(CAST({rounded(w, 3000, 1)} * 10 AS BIGINT))"
    whole = f"(CAST({rounded(w, 3000, 0)} AS BIGINT))"
    return f"""
  CASE WHEN {w} < 300000 THEN {tenths} / 10.0 ELSE CAST({whole} AS DOUBLE) END AS hours,
  CASE WHEN {w} < 300000 THEN
         CASE WHEN {tenths} >= 20800 THEN {rounded(tenths, 20800, 1)}
              WHEN {tenths} >= 400 THEN {rounded(tenths, 400, 1)} END
       ELSE
         CASE WHEN {whole} >= 2080 THEN {rounded(whole, 2080, 1)}
              WHEN {whole} >= 40 THEN {rounded(whole, 40, 1)} END END AS work_value,
  CASE WHEN {w} < 300000 THEN
         CASE WHEN {tenths} >= 20800 THEN 'work years' WHEN {tenths} >= 400 THEN 'work weeks' END
       ELSE
         CASE WHEN {whole} >= 2080 THEN 'work years' WHEN {whole} >= 40 THEN 'work weeks' END
       END AS work_unit"""


MESSAGE_SUMMARY = f"""{LANDED_CTE},
t AS (SELECT archive_id, count(*) AS n, count(attachments) AS w FROM m GROUP BY archive_id)
SELECT archive_id, n AS n_messages, w AS n_with_attachments, n - w AS n_without_attachments,
{_sending('n')}
FROM t
"""

CHARACTER_SUMMARY = f"""{LANDED_CTE},
t AS (SELECT archive_id, CAST(coalesce(sum(length({ulower('contents')})), 0) AS BIGINT) AS c
      FROM m GROUP BY archive_id)
SELECT archive_id, c AS n_chars,
{_book('c')},
  CASE WHEN c >= 633600 THEN {rounded('c', 633600, 1)} ELSE {rounded('c', 120, 0)} END AS distance,
  CASE WHEN c >= 633600 THEN 'miles' ELSE 'feet' END AS unit,
  CASE WHEN c >= 633600 THEN {rounded('c', 36000, 1)} ELSE {rounded('c * 10', 614, 0)} END AS alt_distance,
  CASE WHEN c >= 633600 THEN 'football fields' ELSE 'dollar bills' END AS alt_unit
FROM t
"""

WORD_SUMMARY = f"""{LANDED_CTE},
t AS (SELECT archive_id, CAST(coalesce(sum(len({tokens('contents')})), 0) AS BIGINT) AS w
      FROM m GROUP BY archive_id)
SELECT archive_id, w AS n_words,
{_retyping('w')},
  w / 250.0 AS pages, w / 125000.0 AS reams,
  CASE WHEN w < 125000 THEN {rounded('w', 6250, 1)} ELSE {rounded('w', 6250, 0)} END AS pounds
FROM t
"""

CHARACTER_COUNTS = f"""{LANDED_CTE}
SELECT archive_id, ch, count(*) AS n
FROM (SELECT archive_id, unnest(regexp_extract_all({ulower('contents')}, '(?s).')) AS ch FROM m)
GROUP BY archive_id, ch
"""

_LETTERS = f"""{LANDED_CTE},
l AS (SELECT archive_id, letter, count(*) AS n
      FROM (SELECT archive_id, unnest(regexp_extract_all({ulower('contents')}, '[a-z]')) AS letter FROM m)
      GROUP BY archive_id, letter)"""

LETTER_FREQUENCY = f"""{_LETTERS}
SELECT archive_id, letter, n,
       CAST(row_number() OVER (PARTITION BY archive_id ORDER BY n DESC, letter) AS INTEGER) AS position
FROM l
"""

COMPARE_LETTER_FREQUENCY = f"""{_LETTERS},
s AS (SELECT *, n / sum(n) OVER (PARTITION BY archive_id) AS share FROM l)
SELECT s.archive_id, s.letter, s.n, s.share, b.share AS control_share,
       CAST(row_number() OVER (PARTITION BY s.archive_id ORDER BY s.share DESC, s.letter) AS INTEGER)
         AS position
FROM s JOIN letter_baseline b ON b.letter = s.letter
"""

ACTIVE_YEARS = f"""{LANDED_CTE}
SELECT DISTINCT archive_id, CAST(year(ts_local) AS INTEGER) AS year FROM m
"""

_CAL = f"""{LANDED_CTE},
c AS (SELECT *, CAST(year(ts_local) AS INTEGER) AS year, CAST(month(ts_local) AS INTEGER) AS month,
             CAST(hour(ts_local) AS INTEGER) AS hour, length(contents) AS len FROM m),
months AS (SELECT DISTINCT archive_id, year, CAST(unnest(range(1, 13)) AS INTEGER) AS month FROM c),
hours AS (SELECT DISTINCT archive_id, CAST(unnest(range(0, 24)) AS INTEGER) AS hour FROM c),
year_hours AS (SELECT DISTINCT archive_id, year, CAST(unnest(range(0, 24)) AS INTEGER) AS hour FROM c)"""

MESSAGES_BY_MONTH = f"""{_CAL}
SELECT s.archive_id, s.year, s.month, {month_label('s.year', 's.month')} AS month_label,
       count(c.archive_id) AS n
FROM months s LEFT JOIN c ON c.archive_id = s.archive_id AND c.year = s.year AND c.month = s.month
GROUP BY ALL
"""

LENGTH_BY_MONTH = f"""{_CAL}
SELECT s.archive_id, s.year, s.month, {month_label('s.year', 's.month')} AS month_label,
       coalesce(avg(c.len), 0.0) AS mean_length
FROM months s LEFT JOIN c ON c.archive_id = s.archive_id AND c.year = s.year AND c.month = s.month
GROUP BY ALL
"""

MESSAGES_BY_HOUR = f"""{_CAL}
SELECT s.archive_id, s.hour, {hour_label('s.hour')} AS hour_label, count(c.archive_id) AS n
FROM hours s LEFT JOIN c ON c.archive_id = s.archive_id AND c.hour = s.hour
GROUP BY ALL
"""

LENGTH_BY_HOUR = f"""{_CAL}
SELECT s.archive_id, s.hour, {hour_label('s.hour')} AS hour_label, coalesce(avg(c.len), 0.0) AS mean_length
FROM hours s LEFT JOIN c ON c.archive_id = s.archive_id AND c.hour = s.hour
GROUP BY ALL
"""

MESSAGES_BY_YEAR_HOUR = f"""{_CAL},
yh AS (SELECT s.archive_id, s.year, s.hour, count(c.archive_id) AS n
       FROM year_hours s LEFT JOIN c ON c.archive_id = s.archive_id AND c.year = s.year AND c.hour = s.hour
       GROUP BY ALL)
SELECT archive_id, year, hour, {hour_label('hour')} AS hour_label, n,
       CAST(sum(n) OVER (PARTITION BY archive_id, year) AS BIGINT) AS year_total
FROM yh
"""

LENGTH_BY_YEAR_HOUR = f"""{_CAL}
SELECT s.archive_id, s.year, s.hour, {hour_label('s.hour')} AS hour_label,
       coalesce(avg(c.len), 0.0) AS mean_length
FROM year_hours s LEFT JOIN c ON c.archive_id = s.archive_id AND c.year = s.year AND c.hour = s.hour
GROUP BY ALL
"""


def _crosstab(field: str, prefix: str, buckets: range, measure: str) -> str:
    if measure == "count":
        cols = ",\n  ".join(f"count(*) FILTER (WHERE {field} = {b}) AS {prefix}{b:02d}" for b in buckets)
    else:
        cols = ",\n  ".join(f"coalesce(avg(len) FILTER (WHERE {field} = {b}), 0.0) AS {prefix}{b:02d}"
                            for b in buckets)
    return f"""{_CAL}
SELECT archive_id, year,
  {cols}
FROM c GROUP BY archive_id, year
"""


MONTH_CROSSTAB_COUNTS = _crosstab("month", "m", range(1, 13), "count")
MONTH_CROSSTAB_LENGTHS = _crosstab("month", "m", range(1, 13), "length")
HOUR_CROSSTAB_COUNTS = _crosstab("hour", "h", range(0, 24), "count")
HOUR_CROSSTAB_LENGTHS = _crosstab("hour", "h", range(0, 24), "length")

_WORDS = f"""{LANDED_CTE},
tok AS (SELECT archive_id, channel_id, num, ts_local, {tokens('contents')} AS t FROM m),
w AS (SELECT archive_id, channel_id, num, ts_local, unnest(t) AS word,
             CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS word_pos FROM tok),
wc AS (SELECT archive_id, word, count(*) AS n FROM w GROUP BY archive_id, word),
ranked AS (SELECT *, row_number() OVER (PARTITION BY archive_id ORDER BY n DESC, word) AS position,
                  count(*) OVER (PARTITION BY archive_id) AS v
           FROM wc)"""

MESSAGE_WORDS = f"""{_WORDS}
SELECT archive_id, channel_id, num, word_pos, word, ts_local FROM w
"""

WORD_COUNTS = f"""{_WORDS}
SELECT archive_id, word, n,
       CAST(rank() OVER (PARTITION BY archive_id ORDER BY n DESC) AS BIGINT) AS rank_min,
       CAST(count(*) OVER (PARTITION BY archive_id ORDER BY n DESC
                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS rank_max
FROM wc
"""

WORD_COUNTS_ONLY = f"""{_WORDS}
SELECT archive_id, word, n FROM wc
"""

TOP_WORDS = f"""{_WORDS}
SELECT archive_id, CAST(position AS INTEGER) AS position, word, n,
       CAST(rank() OVER (PARTITION BY archive_id ORDER BY n DESC) AS BIGINT) AS rank
FROM ranked QUALIFY position <= 500
"""

TREND_PAGES = f"""{_WORDS}
SELECT archive_id, word, n AS total, CAST(position AS INTEGER) AS position,
       CAST((position - 1) // 25 + 1 AS INTEGER) AS page
FROM ranked WHERE position <= 25 * least(v // 25, 10)
"""

WORD_MONTH_COUNTS = f"""{_WORDS}
SELECT archive_id, word, CAST(year(ts_local) AS INTEGER) AS year, CAST(month(ts_local) AS INTEGER) AS month,
       count(*) AS n
FROM w GROUP BY ALL
"""

WORD_TRENDS = f"""{_WORDS},
pages AS (SELECT archive_id, word, CAST(position AS INTEGER) AS position,
                 CAST((position - 1) // 25 + 1 AS INTEGER) AS page
          FROM ranked WHERE position <= 25 * least(v // 25, 10)),
wm AS (SELECT archive_id, word, CAST(year(ts_local) AS INTEGER) AS year,
              CAST(month(ts_local) AS INTEGER) AS month, count(*) AS n FROM w GROUP BY ALL),
axis AS (SELECT DISTINCT archive_id, year, CAST(unnest(range(1, 13)) AS INTEGER) AS month FROM wm)
SELECT p.archive_id, p.word, p.position, p.page, a.year, a.month, coalesce(wm.n, 0) AS n
FROM pages p JOIN axis a ON a.archive_id = p.archive_id
LEFT JOIN wm ON wm.archive_id = p.archive_id AND wm.word = p.word AND wm.year = a.year AND wm.month = a.month
"""

CHANNEL_TOP_WORDS = f"""{_WORDS},
cc AS (SELECT archive_id, channel_id, word, count(*) AS n FROM w GROUP BY ALL)
SELECT archive_id, channel_id, position, word, n, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY archive_id, channel_id ORDER BY n DESC, word) AS INTEGER)
              AS position,
            CAST(rank() OVER (PARTITION BY archive_id, channel_id ORDER BY n DESC) AS BIGINT) AS rank
  FROM cc) WHERE position <= 500
"""

CHANNEL_MESSAGES_BY_MONTH = f"""{_CAL},
cm AS (SELECT DISTINCT archive_id, channel_id, year, CAST(unnest(range(1, 13)) AS INTEGER) AS month FROM c)
SELECT s.archive_id, s.channel_id, s.year, s.month, {month_label('s.year', 's.month')} AS month_label,
       count(c.archive_id) AS n
FROM cm s LEFT JOIN c ON c.archive_id = s.archive_id AND c.channel_id = s.channel_id
                     AND c.year = s.year AND c.month = s.month
GROUP BY ALL
"""
