"""Shared pieces of the DuckDB statements that state what the queries return.

The landed tables are views named ``timeline_posts``, ``price_bars``,
``quote_responses``, ``mention_queue``, ``stored_returns`` and
``watched_accounts``.  These statements join every mention to every later bar
and sort whole groups: they are plain statements of the result, written for
checking on small data, not for running at scale.
"""

# A post time: English weekday and month abbreviations, offset +0000, in UTC.
POST_TIME = (
    "CASE WHEN regexp_full_match(created_at, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "
    "(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} "
    "\\+0000 [0-9]{4}') THEN try_strptime(substr(created_at, 5), '%b %d %H:%M:%S +0000 %Y') END"
)


def clean(expr: str) -> str:
    """A symbol text trimmed of Unicode white space at both ends and upper-cased; null if empty."""
    ws = "[\\s\\x{0B}\\x{85}\\pZ]"
    return f"nullif(upper(regexp_replace({expr}, '^{ws}+|{ws}+$', '', 'g')), '')"


# Flattened symbol string of a row: non-null texts joined by ', ', list punctuation removed.
FLAT_SYMBOLS = (
    "coalesce(translate(array_to_string(list_filter(list_transform(entities.symbols, lambda s: s.text), "
    "lambda t: t IS NOT NULL), ', '), '[]''', ''), '')"
)

HAS_SYMBOL_TEXT = "coalesce(len(list_filter(entities.symbols, lambda s: s.text IS NOT NULL)) > 0, false)"

# One row per symbol entity of each landed row.
POST_SYMBOLS = f"""post_symbols AS (
  SELECT id, author, created_at, fetched_at, {POST_TIME} AS ts, s.text AS raw, {clean('s.text')} AS ticker
  FROM (SELECT id, author, created_at, fetched_at, unnest(entities.symbols) AS s FROM timeline_posts))"""

# Mentions: cleaned tickers of rows with a parseable time.
MENTIONS = f"""{POST_SYMBOLS},
mentions AS (SELECT author, id, ts, ticker FROM post_symbols WHERE ts IS NOT NULL AND ticker IS NOT NULL)"""

# First mentions: earliest timed post naming a ticker, per author.
FIRST_MENTIONS = f"""{MENTIONS},
fm AS (SELECT author, ticker, CAST(min(ts) AS DATE) AS first_mention_date FROM mentions GROUP BY ALL)"""

BARS = """bars AS (
  SELECT ticker, timezone('UTC', bar_ts) AS bar_ts, open, high, low, close FROM price_bars)"""


def returns_from(mentions: str) -> str:
    """CTEs ending in ``returns``: four returns for each row of the relation ``mentions``."""
    parts = []
    for p in ("high", "low", "close", "open"):
        parts.append(
            f"max({p}) FILTER (WHERE rf = 1) AS {p}0, max({p}) FILTER (WHERE rl = 1) AS {p}1"
        )
    ends = ",\n        ".join(parts)
    deltas = ", ".join(f"CASE WHEN {p}0 <> 0 THEN ({p}1 - {p}0) / {p}0 END AS {p}_delta" for p in ("high", "low", "close", "open"))
    return f"""{BARS},
joined AS (
  SELECT m.author, m.ticker, m.first_mention_date, b.bar_ts, b.open, b.high, b.low, b.close
  FROM {mentions} m JOIN bars b
    ON b.ticker = m.ticker AND b.bar_ts >= CAST(m.first_mention_date AS TIMESTAMP)),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY author, ticker, first_mention_date
      ORDER BY bar_ts, open NULLS FIRST, high NULLS FIRST, low NULLS FIRST, close NULLS FIRST) AS rf,
    row_number() OVER (PARTITION BY author, ticker, first_mention_date
      ORDER BY bar_ts DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
               close DESC NULLS LAST) AS rl
  FROM joined),
ends AS (
  SELECT author, ticker, first_mention_date,
        {ends}
  FROM ranked GROUP BY ALL),
returns AS (SELECT author, ticker, first_mention_date, {deltas} FROM ends)"""


RETURNS_SINCE_FIRST_MENTION = f"""WITH {FIRST_MENTIONS},
{returns_from('fm')}
SELECT author, ticker, first_mention_date, high_delta, low_delta, close_delta, open_delta FROM returns"""

# Current stored result per key: latest computed_at, ties by greatest values (nulls lowest, NaN highest).
CURRENT_STORED = """current AS (
  SELECT author, ticker, first_mention_date, high_delta, low_delta, close_delta, open_delta,
         timezone('UTC', computed_at) AS computed_at
  FROM (SELECT *, row_number() OVER (PARTITION BY author, ticker ORDER BY computed_at DESC,
          first_mention_date DESC NULLS LAST, high_delta DESC NULLS LAST, low_delta DESC NULLS LAST,
          close_delta DESC NULLS LAST, open_delta DESC NULLS LAST) AS rn
        FROM stored_returns) WHERE rn = 1)"""
