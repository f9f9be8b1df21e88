"""News search hits: cleaning, weather filtering and a merged article list.

The stored list keeps one row per link with the values of its first
appearance.  First appearances are found with a ``min_by`` aggregate
(partial on each task, so a link repeated by every crawl is reduced before
the shuffle); numbering uses per-crawl offsets plus a numbering within the
crawl, so no single task sees the whole list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Weather words a title must contain (as a substring) to count as weather news.
WEATHER_WORDS = ["날씨", "기온", "온도", "비", "눈", "바람", "습도", "기상", "예보", "폭염", "한파", "태풍"]

CLEAN_COLUMNS = ["result_id", "search_term", "crawl_no", "no", "title", "link", "description",
                 "pub_date", "collected_at"]


def strip_markup(c: Column) -> Column:
    """Drop every '<' through the nearest '>', then decode '&quot;' and then '&amp;' only."""
    no_tags = F.regexp_replace(c, "<[^>]*>", "")
    return F.replace(F.replace(no_tags, F.lit("&quot;"), F.lit('"')), F.lit("&amp;"), F.lit("&"))


def clean_news(hits: DataFrame) -> DataFrame:
    return hits.select(
        "result_id", "search_term", "crawl_no", (F.col("position") + 1).alias("no"),
        strip_markup(F.col("title")).alias("title"), "link",
        strip_markup(F.col("description")).alias("description"), "pub_date", "collected_at",
        "position")


def filter_by_keywords(df: DataFrame, words: list[str] = WEATHER_WORDS, col: str = "title") -> DataFrame:
    """Rows whose lower-cased ``col`` contains any of ``words``."""
    lowered = F.lower(F.col(col))
    cond = F.lit(False)
    for w in words:
        cond = cond | F.contains(lowered, F.lit(w.lower()))
    return df.where(cond)


def first_appearances(clean: DataFrame) -> DataFrame:
    """One row per link: its earliest (crawl_no, position, result_id) appearance."""
    first = clean.groupBy("link").agg(F.min_by(
        F.struct("title", "description", "pub_date", "search_term", "crawl_no", "position",
                 "result_id"),
        F.struct("crawl_no", "position", "result_id")).alias("f"))
    return first.select("link", "f.*")


def merge_news(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The merged list (newest crawl first, renumbered) and duplicates per crawl.

    Crawls merge in ascending ``crawl_no``; a link already stored or seen
    earlier in the same crawl is a duplicate.
    """
    first = first_appearances(clean)
    per_crawl = first.groupBy("crawl_no").agg(F.count(F.lit(1)).alias("new_rows"))
    # One row per crawl run: the offset of each crawl in the newest-first list.
    newer = Window.orderBy(F.desc("crawl_no")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_crawl.select("crawl_no", "new_rows",
                               F.coalesce(F.sum("new_rows").over(newer), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("crawl_no").orderBy("position", "result_id")
    merged = first.join(offsets.select("crawl_no", "_offset"), "crawl_no").select(
        "link", (F.col("_offset") + F.row_number().over(within)).cast("int").alias("no"),
        "title", "description", "pub_date", "search_term",
        F.col("crawl_no").alias("first_crawl"))
    landed = clean.groupBy("crawl_no").agg(F.count(F.lit(1)).alias("rows"))
    dupes = landed.join(per_crawl, "crawl_no", "left").select(
        "crawl_no", "rows", F.coalesce("new_rows", F.lit(0)).cast("long").alias("new_rows"),
        (F.col("rows") - F.coalesce("new_rows", F.lit(0))).alias("duplicates"))
    return merged, dupes


def latest_articles(clean: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` newest articles per search term (a top-n report)."""
    w = Window.partitionBy("search_term").orderBy(
        F.desc("collected_at"), F.asc("position"), F.asc("result_id"))
    ranked = clean.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("search_term", "rank", "result_id", "title", "link", "collected_at")
