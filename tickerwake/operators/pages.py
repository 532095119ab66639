"""Raw timeline pages: JSON arrays of posts as the feed returned them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerwake.functions.json_text import OPTIONS, is_one_value, read_elements
from tickerwake.operators.ordering import latest_per_key
from tickerwake.schemas import FEED_POST


def with_page_posts(pages: DataFrame) -> DataFrame:
    """Add ``posts``, the page's elements in body order; null unless the body is one whole JSON array.

    Elements are read one by one, so that one that is no post has nulls and costs no other.
    """
    # Inside an object, a body that is itself an object or a bare value is no array.
    read = F.from_json(F.concat(F.lit('{"posts":'), "body", F.lit("}")), "posts array<string>", OPTIONS)
    return pages.withColumn("posts", F.when(is_one_value(F.col("body")), read_elements(read["posts"], FEED_POST)))


def newest_page_posts(parsed: DataFrame) -> DataFrame:
    """One landed post per id: that of the page fetched last, then of the greater page id, then the last in its body."""
    posts = parsed.select("page_id", "author", "fetched_at", F.posexplode("posts").alias("pos", "post"))
    rows = posts.where("post.id is not null").select(
        F.col("post.id").alias("id"), "author", "post.created_at", "post.text", F.col("post.retweet_count").alias("repost_count"),
        "post.favorite_count", "post.entities", "fetched_at", "page_id", "pos",
    )
    return latest_per_key(rows, ["id"], [F.desc("fetched_at"), F.desc("page_id"), F.desc("pos")]).drop("page_id", "pos")
