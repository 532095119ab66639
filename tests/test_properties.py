"""Random small inputs: the returns job against a plain-Python statement of the rule."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.builders import bars_df, posts_df
from tickerwake.operators.mentions import first_mentions
from tickerwake.operators.returns import returns_since_mention

DAY0 = dt.date(2021, 1, 4)
TICKERS = ["AAA", "BBB", "CCC"]
# Made-up symbol spellings: case, padding and Unicode spaces vary; some are blank or null.
SPELLINGS = st.sampled_from(["aaa", "AAA", " Aaa", "bbb\t", "　BBB", "ccc ", "", "  ", None])
PRICES = st.one_of(st.none(), st.just(0.0), st.floats(min_value=0.5, max_value=100, allow_nan=False))


def post_time(day_offset, seconds, garbled):
    t = dt.datetime.combine(DAY0, dt.time()) + dt.timedelta(days=day_offset, seconds=seconds)
    text = t.strftime("%a %b %d %H:%M:%S +0000 %Y")
    return text[4:] if garbled else text


posts_strategy = st.lists(
    st.tuples(
        st.integers(0, 30),  # id
        st.sampled_from(["a", "b"]),
        st.integers(0, 10),  # day offset
        st.integers(0, 86399),
        st.booleans(),  # time text garbled (weekday cut off)
        st.lists(SPELLINGS, max_size=3),
    ),
    max_size=12,
)
bars_strategy = st.lists(
    st.tuples(st.sampled_from(TICKERS), st.integers(0, 12), PRICES, PRICES, PRICES, PRICES), max_size=25
)


def clean(text):
    if text is None:
        return None
    stripped = text.strip()
    return stripped.upper() or None


def expected_returns(posts, bars):
    first = {}
    seen = {}
    for pid, author, day, sec, garbled, symbols in posts:
        seen.setdefault(pid, (author, day, sec, garbled, symbols))
    for pid, (author, day, sec, garbled, symbols) in seen.items():
        if garbled:
            continue
        ts = dt.datetime.combine(DAY0, dt.time()) + dt.timedelta(days=day, seconds=sec)
        for s in symbols:
            t = clean(s)
            if t is not None:
                key = (author, t)
                first[key] = min(first.get(key, ts), ts)
    out = {}

    def order_key(b):
        return (b[1],) + tuple((0, 0.0) if v is None else (1, v) for v in b[2:])

    for (author, ticker), ts in first.items():
        day = ts.date()
        since = [b for b in bars if b[0] == ticker and DAY0 + dt.timedelta(days=b[1]) >= day]
        if not since:
            continue
        lo, hi = min(since, key=order_key), max(since, key=order_key)
        deltas = []
        for i in (3, 4, 5, 2):  # high, low, close, open
            base, last = lo[i], hi[i]
            deltas.append(None if base is None or last is None or base == 0 else (last - base) / base)
        out[(author, ticker)] = (day, *deltas)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(posts=posts_strategy, bars=bars_strategy)
def test_returns_match_plain_rule(spark, posts, bars):
    # Post ids decide the post: copies of an id share the first generated content.
    canonical = {}
    for p in posts:
        canonical.setdefault(p[0], p)
    rows = []
    for pid, author, day, sec, garbled, symbols in [canonical[p[0]] for p in posts]:
        entities = {"symbols": [{"text": s, "indices": [0, 1]} for s in symbols]}
        rows.append((pid, author, post_time(day, sec, garbled), "", 0, 0, entities, dt.datetime(2024, 1, 1)))
    bar_rows = [
        (t, dt.datetime.combine(DAY0 + dt.timedelta(days=d), dt.time()), o, h, lo, c) for t, d, o, h, lo, c in bars
    ]
    got_df = returns_since_mention(first_mentions(posts_df(spark, rows)), bars_df(spark, bar_rows))
    got = {(r.author, r.ticker): (r.first_mention_date, r.high_delta, r.low_delta, r.close_delta, r.open_delta) for r in got_df.collect()}
    want = expected_returns([canonical[p[0]] for p in posts], bars)
    assert set(got) == set(want)
    for key, values in want.items():
        for a, b in zip(got[key], values):
            assert (a is None and b is None) or a == b or abs(a - b) <= 1e-12 * max(abs(a), abs(b))
