"""What an account's first mentions say about it, and why some of them have no return."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerwake.functions.prices import relative_change
from tickerwake.functions.times import utc_date, utc_midnight
from tickerwake.operators.bars import daily_extremes
from tickerwake.operators.queue import BUSY, READY
from tickerwake.operators.returns import MENTION_KEYS, bars_from_day


def hit_rate_trend(mentions: DataFrame, returns: DataFrame) -> DataFrame:
    """Per author and quarter of first mention: mentions, scored ones, and how many of these rose."""
    scored = mentions.join(returns.select("author", "ticker", "close_delta"), ["author", "ticker"], "left")
    day = F.col("first_mention_date")
    quarter = F.concat(F.year(day), F.lit("-Q"), F.quarter(day))
    rose = F.count(F.when((F.col("close_delta") > 0) & ~F.isnan("close_delta"), True))
    counts = scored.groupBy("author", quarter.alias("quarter")).agg(
        F.count(F.lit(1)).alias("n_mentions"), F.count("close_delta").alias("n_scored"), rose.alias("n_rose")
    )
    return counts.withColumn("hit_rate", F.when(F.col("n_scored") > 0, F.col("n_rose") / F.col("n_scored")))


def unpriced_reasons(unpriced: DataFrame, bars: DataFrame, listings: DataFrame) -> DataFrame:
    """``pending``, ``unknown``, ``feed_gap`` or ``not_listed`` for each mention without a bar on or after its day.

    The last day is that of the latest bar of any ticker.  A ticker is listed
    from ``listed_on`` up to the day before ``delisted_on``; a null bound is open.
    """
    last_day = bars.agg(utc_date(F.max("bar_ts")).alias("last_day"))
    known = listings.select("ticker", "listed_on", "delisted_on", F.lit(True).alias("known"))
    day = F.col("first_mention_date")
    start = F.greatest(day, F.coalesce("listed_on", day))
    listed = (start <= F.col("last_day")) & (F.col("delisted_on").isNull() | (start < F.col("delisted_on")))
    reason = (
        F.when(day > F.col("last_day"), "pending")
        .when(F.col("known").isNull(), "unknown")
        .when(listed, "feed_gap")
        .otherwise("not_listed")
    )
    facts = unpriced.join(known, "ticker", "left").join(F.broadcast(last_day))  # one row
    return facts.select(*MENTION_KEYS, reason.alias("reason"))


def traded_value_weighted_returns(mentions: DataFrame, returns: DataFrame, bars: DataFrame, volumes: DataFrame) -> DataFrame:
    """Per author, the mean close return weighted by the money traded in each stock on the base bar."""
    base = bars_from_day(bars, mentions).select(
        "ticker", "first_mention_date", F.col("base.bar_ts").alias("bar_ts"), F.col("base.prices.close").alias("close")
    )
    traded = volumes.groupBy("ticker", "bar_ts").agg(F.max("volume").alias("volume"))
    weighed = base.join(traded, ["ticker", "bar_ts"], "left").withColumn("value", F.col("close") * F.col("volume"))
    weights = weighed.select("ticker", "first_mention_date", F.when(F.col("value") > 0, F.col("value")).alias("weight"))
    scored = returns.where("close_delta is not null").join(weights, ["ticker", "first_mention_date"], "left")
    return scored.groupBy("author").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.count("weight").alias("n_weighted"),
        F.try_divide(F.sum(F.col("weight") * F.col("close_delta")), F.sum("weight")).alias("weighted_close_delta"),
    )


def sector_returns(returns: DataFrame, bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Per author and sector, the mean close return beside that of the whole sector from the same days.

    A sector's return from a day is the mean over all its listed tickers, mentioned
    or not.  It is looked up once per ticker and distinct mention day of the sector,
    so the work is bounded by tickers times calendar days, however many authors
    there are.  A sector's days stay one list until its tickers are spread out, so
    that no task makes the rows of a whole sector.  Tickers without a sector form a
    group without peers.
    """
    sectors = listings.select("ticker", "sector")
    scored = returns.where("close_delta is not null").join(sectors, "ticker", "left")
    days = scored.where("sector is not null").groupBy("sector").agg(F.collect_set("first_mention_date").alias("days"))
    # A fixed number, as the lists say little about how many rows they become.
    tasks = int(listings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = sectors.join(days, "sector").repartition(tasks, "ticker").select("ticker", F.explode("days").alias("first_mention_date"))
    lookups = bars_from_day(bars, asked)
    change = relative_change(F.col("latest.prices.close"), F.col("base.prices.close"))
    moves = lookups.select("ticker", "first_mention_date", change.alias("move")).join(sectors, "ticker")
    peers = moves.groupBy("sector", "first_mention_date").agg(F.avg("move").alias("peer_delta"))
    return scored.join(peers, ["sector", "first_mention_date"], "left").groupBy("author", "sector").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.avg("close_delta").alias("mean_close_delta"),
        F.avg("peer_delta").alias("mean_peer_delta"),
    )


# How far from a mention its sector's largest move is looked for.
MOVE_DAYS = 30


def sector_peer_moves(bars: DataFrame, listings: DataFrame, asked: DataFrame, days: int = MOVE_DAYS) -> DataFrame:
    """When the peers of a ticker moved most within ``days`` of a day: ``moved_at`` for each ``ticker, first_mention_date``.

    ``asked`` holds distinct rows ``ticker, sector, first_mention_date``.  The peers' move at a bar
    time is the mean change of their closes since the bar before, without the ticker itself.  Each
    mean is made once per ticker and time, from sums over the tickers before and after it, so no
    ticker is paired with its peers.  Equal moves count as the earliest, and peers that never moved give no row.
    """
    closes = daily_extremes(bars.where("close is not null")).select("ticker", "bar_ts", F.col("hi.close").alias("close"))
    previous = F.lag("close").over(Window.partitionBy("ticker").orderBy("bar_ts"))
    sectors = listings.select("ticker", "sector").join(asked.select("sector").distinct(), "sector", "left_semi")
    change = relative_change(F.col("close"), previous)
    changes = closes.select("ticker", "bar_ts", change.alias("change")).where("change is not null").join(sectors, "ticker")

    together = Window.partitionBy("sector", "bar_ts")
    sides = [together.orderBy(order).rowsBetween(Window.unboundedPreceding, -1) for order in (F.asc("ticker"), F.desc("ticker"))]
    total = sum(F.coalesce(F.sum("change").over(side), F.lit(0.0)) for side in sides)
    others = F.try_divide(total, sum(F.count("change").over(side) for side in sides))
    without_own = changes.select("ticker", "bar_ts", F.struct(others.alias("mean")).alias("others"))
    whole = changes.groupBy("sector", "bar_ts").agg(F.avg("change").alias("mean")).withColumn("day", utc_date("bar_ts"))

    day = F.col("first_mention_date")
    near = asked.withColumn("day", F.explode(F.sequence(F.date_sub(day, days), F.date_add(day, days))))
    seen = near.join(whole, ["sector", "day"]).join(without_own, ["ticker", "bar_ts"], "left")
    move = F.round(F.when(F.col("others").isNull(), F.col("mean")).otherwise(F.col("others.mean")), 9)
    largest = F.min(F.struct((-F.abs("move")).alias("rank"), "bar_ts"))
    moved = seen.withColumn("move", move).where("move <> 0").groupBy("ticker", "first_mention_date").agg(largest.alias("largest"))
    return moved.select("ticker", "first_mention_date", F.col("largest.bar_ts").alias("moved_at"))


def lead_over_sector(mentions: DataFrame, bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Per author and sector, the mean days from first mentions to the largest move of the ticker's peers.

    It is negative if the peers moved first.  Mentions whose ticker has no sector are left out, and
    those whose peers did not move are counted but have no lead.
    """
    named = mentions.select(*MENTION_KEYS).join(listings.where("sector is not null").select("ticker", "sector"), "ticker")
    moves = sector_peer_moves(bars, listings, named.select("ticker", "sector", "first_mention_date").distinct())
    lead = F.date_diff(utc_date("moved_at"), F.col("first_mention_date"))
    scored = named.join(moves, ["ticker", "first_mention_date"], "left").withColumn("lead", lead)
    return scored.groupBy("author", "sector").agg(
        F.count(F.lit(1)).alias("n_mentions"), F.count("lead").alias("n_scored"), F.avg("lead").alias("mean_lead_days")
    )


def numbered_days(bars: DataFrame) -> DataFrame:
    """``bar_ts, n, last``: the distinct times of all bars numbered from 1, with how many there are."""
    in_order = F.row_number().over(Window.orderBy("bar_ts"))  # a row per trading day
    days = bars.select("bar_ts").distinct()
    return days.select("bar_ts", in_order.alias("n"), F.count(F.lit(1)).over(Window.partitionBy()).alias("last"))


def closes_on_all_days(bars: DataFrame, days: DataFrame) -> DataFrame:
    """``ticker, n, close``: each ticker's last known close on every day of ``days`` since its first one.

    ``days`` is what ``numbered_days`` returns.  Each close is repeated up to the
    day before the ticker's next one.
    """
    closes = daily_extremes(bars.where("close is not null")).select("ticker", "bar_ts", F.col("hi.close").alias("close"))
    following = F.lead("n").over(Window.partitionBy("ticker").orderBy("n"))
    until = closes.join(F.broadcast(days), "bar_ts").withColumn("until", F.coalesce(following - 1, "last"))
    return until.select("ticker", "close", F.explode(F.sequence("n", F.col("until").cast("int"))).alias("n"))


# Closes of so many days, and the stakes of one of so many groups of authors, are brought together at a time.
DAYS_TOGETHER, AUTHOR_GROUPS = 32, 8


def paper_portfolio(mentions: DataFrame, bars: DataFrame) -> DataFrame:
    """Per author and trading day, the worth of equal stakes bought at the close of each mention's base bar.

    ``value`` is the mean worth of the stakes held by then, 1 being the price
    paid.  Mentions without a base bar, or whose base close is null or 0, buy
    nothing, and stakes are never sold.

    Stakes times days are many more rows than stakes or closes.  So these are
    moved as lists to where a group of authors is summed up over a stretch of
    days, and are multiplied only there.
    """
    days = numbered_days(bars)
    bought = bars_from_day(bars, mentions).select(
        "ticker", "first_mention_date", F.col("base.bar_ts").alias("bar_ts"), F.col("base.prices.close").alias("paid")
    )
    since = bought.where("paid <> 0").join(F.broadcast(days), "bar_ts").select("ticker", "first_mention_date", F.col("n").alias("since"), "paid")
    group = F.pmod(F.xxhash64("author"), F.lit(AUTHOR_GROUPS)).alias("group")
    stakes = mentions.join(since, ["ticker", "first_mention_date"]).groupBy("ticker", group).agg(
        F.collect_list(F.struct("author", "since", "paid")).alias("stakes")
    )
    traded = bars.join(mentions.select("ticker").distinct(), "ticker", "left_semi")
    stretch = F.floor(F.col("n") / DAYS_TOGETHER).alias("stretch")
    closes = closes_on_all_days(traded, days).groupBy("ticker", stretch).agg(
        F.min("n").alias("first"), F.array_sort(F.collect_list(F.struct("n", "close")))["close"].alias("closes")
    )
    held = F.filter("stakes", lambda stake: stake["since"] < F.col("first") + F.size("closes"))
    together = stakes.join(closes, "ticker").select("group", "stretch", "first", "closes", held.alias("stakes"))
    keys = ["group", "stretch"]
    by_stake = together.where(F.size("stakes") > 0).repartition(*keys).select(*keys, "first", "closes", F.explode("stakes").alias("stake"))
    by_day = by_stake.select(*keys, "first", "stake.*", F.posexplode("closes").alias("at", "close")).withColumn("n", F.col("first") + F.col("at"))
    worth = F.col("close") / F.col("paid")
    values = by_day.where("n >= since").groupBy(*keys, "author", "n").agg(F.count(F.lit(1)).alias("n_positions"), F.avg(worth).alias("value"))
    return values.join(F.broadcast(days), "n").select("author", "bar_ts", "n_positions", "value")


def recover_lost_claims(queue: DataFrame, stored: DataFrame, bars: DataFrame) -> DataFrame:
    """The queue with claimed rows that could have been priced but never were put back to ready.

    ``outcome`` tells for each busy row whether it is ``done`` (it has a stored
    result), ``lost``, or ``unpriced`` (its ticker has no bar from its day on).
    """
    done = stored.select("author", "ticker").distinct().withColumn("done", F.lit(True))
    last = bars.groupBy("ticker").agg(F.max("bar_ts").alias("last_bar"))
    facts = queue.join(done, ["author", "ticker"], "left").join(last, "ticker", "left")
    priceable = F.coalesce(F.col("last_bar") >= utc_midnight("first_mention_date"), F.lit(False))
    state = F.when(F.col("done"), "done").when(priceable, "lost").otherwise("unpriced")
    outcome = F.when(F.col("status") == BUSY, state)
    status = F.when(outcome == "lost", READY).otherwise(F.col("status"))
    return facts.select("author", "ticker", "first_mention_date", status.alias("status"), "queued_at", outcome.alias("outcome"))
