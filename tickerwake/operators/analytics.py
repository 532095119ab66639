"""Summaries over returns, mentions and accounts for reports and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerwake.functions.symbols import clean_tickers
from tickerwake.operators.queue import filter_pending

# Relative standard deviation asked of the distinct-author sketch.
APPROX_AUTHORS_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def author_scorecard(results: DataFrame) -> DataFrame:
    """Per author: tickers, scored tickers, mean and exact median close return, share that rose."""
    scored = F.col("close_delta").isNotNull()
    return results.groupBy("author").agg(
        F.count(F.lit(1)).alias("n_tickers"),
        F.count("close_delta").alias("n_scored"),
        F.avg("close_delta").alias("mean_close_delta"),
        F.percentile("close_delta", 0.5).alias("median_close_delta"),
        F.try_divide(F.count_if(scored & (F.col("close_delta") > 0)), F.count("close_delta")).alias("hit_rate"),
    )


def monthly_cohort_returns(results: DataFrame) -> DataFrame:
    """Per month of first mention, plus one all-time row with a null month."""
    month = F.date_format("first_mention_date", "yyyy-MM").alias("month")
    return results.rollup(month).agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("author").alias("n_authors"),
        F.avg("close_delta").alias("mean_close_delta"),
        F.avg("high_delta").alias("mean_high_delta"),
    )


def approx_authors_per_ticker(posts: DataFrame, rsd: float = APPROX_AUTHORS_RSD) -> DataFrame:
    """Estimated distinct authors per cleaned ticker, any post time, with a mergeable sketch."""
    rows = posts.select("author", F.explode(clean_tickers("entities")).alias("ticker"))
    return rows.groupBy("ticker").agg(F.approx_count_distinct("author", rsd).alias("approx_authors"))


def approx_return_quantiles(results: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per author with a close return: the count and sketched quartiles of those returns."""
    scored = results.where(F.col("close_delta").isNotNull())
    q = F.percentile_approx("close_delta", [0.25, 0.5, 0.75], accuracy)
    agg = scored.groupBy("author").agg(F.count(F.lit(1)).alias("n_scored"), q.alias("_q"))
    return agg.select(
        "author", "n_scored", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")
    )


def row_counts(posts: DataFrame, queue: DataFrame) -> DataFrame:
    """Per timeline author: landed rows, posts, cashtag posts, tickers and pending queue rows."""
    tickers = clean_tickers("entities")
    per_author = posts.select("author", "id", tickers.alias("_t")).groupBy("author").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("id").alias("n_posts"),
        F.countDistinct(F.when(F.size("_t") > 0, F.col("id"))).alias("n_cashtag_posts"),
    )
    distinct_tickers = (
        posts.select("author", F.explode(tickers).alias("ticker"))
        .groupBy("author")
        .agg(F.countDistinct("ticker").alias("n_tickers"))
    )
    pending = filter_pending(queue).groupBy("author").agg(F.count(F.lit(1)).alias("n_pending"))
    return (
        per_author.join(distinct_tickers, "author", "left")
        .join(pending, "author", "left")
        .select(
            "author",
            "n_rows",
            "n_posts",
            "n_cashtag_posts",
            F.coalesce("n_tickers", F.lit(0)).alias("n_tickers"),
            F.coalesce("n_pending", F.lit(0)).alias("n_pending"),
        )
    )


def account_coverage(accounts: DataFrame, posts: DataFrame) -> DataFrame:
    """Reconcile watched accounts with landed timelines, one row per author seen in either."""
    landed = posts.groupBy("author").agg(
        F.countDistinct("id").alias("_n_posts"), F.max("fetched_at").alias("last_fetched_at")
    )
    listed = accounts.select("author", F.col("active").alias("_active"), F.lit(True).alias("_listed"))
    joined = listed.join(landed, "author", "full_outer")
    is_listed = F.coalesce(F.col("_listed"), F.lit(False))
    n_posts = F.coalesce(F.col("_n_posts"), F.lit(0))
    issue = (
        F.when(~is_listed & (n_posts > 0), F.lit("unlisted"))
        .when(is_listed & (n_posts == 0), F.lit("no_posts"))
        .when(is_listed & ~F.col("_active") & (n_posts > 0), F.lit("inactive_landing"))
    )
    return joined.select(
        "author",
        is_listed.alias("listed"),
        F.col("_active").alias("active"),
        n_posts.cast("long").alias("n_posts"),
        "last_fetched_at",
        issue.alias("issue"),
    )


def author_lead_time(first_times: DataFrame) -> DataFrame:
    """How early each author names tickers compared with everyone else.

    ``first_times`` has ``author, ticker, first_ts`` (each author's first mention
    of each ticker).  Per author: ``n_tickers``; ``n_first_calls``, tickers the
    author named at the earliest time of anyone (ties all count); and
    ``mean_lag_days``, the mean number of days between the ticker's first call by
    anyone and the author's own first mention.
    """
    per_ticker = first_times.groupBy("ticker").agg(F.min("first_ts").alias("_called"))
    joined = first_times.join(per_ticker, "ticker")
    lag_days = (F.unix_micros("first_ts") - F.unix_micros("_called")) / F.lit(86400 * 1_000_000)
    return joined.groupBy("author").agg(
        F.count(F.lit(1)).alias("n_tickers"),
        F.count_if(F.col("first_ts") == F.col("_called")).alias("n_first_calls"),
        F.avg(lag_days).alias("mean_lag_days"),
    )


def ticker_hit_rate_by_horizon(horizon_returns: DataFrame, horizons: tuple[int, ...]) -> DataFrame:
    """Per ticker: first mentions, and for each horizon the share of known returns that are positive."""
    aggs = [F.count(F.lit(1)).alias("n_mentions")]
    for h in horizons:
        c = F.col(f"close_return_{h}")
        aggs.append(F.try_divide(F.count_if(c > 0), F.count(c)).alias(f"hit_rate_{h}"))
    return horizon_returns.groupBy("ticker").agg(*aggs)
