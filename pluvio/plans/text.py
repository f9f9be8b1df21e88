"""News and weather-page jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.operators import news, pages
from pluvio.plans.common import table
from pluvio.session import new_run_dir
from pluvio.sources.stores import latest_snapshot, write_snapshot, write_table
from pluvio.streaming.conditions import SNAPSHOT_COLUMNS


def cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return news.clean_news(table(spark, tables_dir, "news_results"))


def clean_news(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search hits numbered from 1 with tags and two entities removed."""
    return cleaned(spark, tables_dir).select(*news.CLEAN_COLUMNS)


def filter_weather_news(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned articles whose title mentions a weather word."""
    return news.filter_by_keywords(cleaned(spark, tables_dir)).select(*news.CLEAN_COLUMNS)


def _merge_and_save(spark: SparkSession, clean: DataFrame, job: str) -> DataFrame:
    merged, dupes = news.merge_news(clean)
    run = new_run_dir(spark, job)
    write_table(dupes, f"{run}/duplicates_per_crawl")
    write_table(merged, f"{run}/news_list")
    return spark.read.parquet(f"{run}/news_list")


def merge_news(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All cleaned crawls merged into one list keyed by link, newest crawl first."""
    return _merge_and_save(spark, cleaned(spark, tables_dir), "merged_news")


def refresh_news(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, keep weather articles, merge into the stored list and save it."""
    return _merge_and_save(spark, news.filter_by_keywords(cleaned(spark, tables_dir)), "weather_news")


def latest_articles(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    return news.latest_articles(cleaned(spark, tables_dir), n)


def extract_weather_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six scraped fields of every saved page."""
    return pages.extract_weather_fields(table(spark, tables_dir, "weather_pages"))


def parse_weather_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.parse_weather_text(extract_weather_fields(spark, tables_dir))


def refresh_weather_snapshot(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """The newest typed page per city, saved as the current snapshot.

    ``store`` is the snapshot folder to continue, a new one by default; its
    previous snapshots stay as dated backups.
    """
    newest = pages.latest_per_city(table(spark, tables_dir, "weather_pages"))
    latest = pages.parse_weather_text(pages.extract_weather_fields(newest)).select(*SNAPSHOT_COLUMNS)
    snap_date = latest.agg(F.to_date(F.max("fetched_at")).alias("snapshot_date"))
    path = store or f"{new_run_dir(spark, 'weather_snapshot')}/snapshot"
    dated = latest.crossJoin(F.broadcast(snap_date))
    write_snapshot(dated, path)
    return latest_snapshot(spark, path, dated.schema).drop("snapshot_date")


def weather_snapshot_history(spark: SparkSession, tables_dir: str, store: str | None = None, zone: str = "Asia/Seoul") -> DataFrame:
    """The city snapshot as it stood at the end of each local date with new pages: the current one and all its backups.

    Each date is a partition of ``store`` (a new folder by default), and the
    last one is the current snapshot.  Refreshing dates again replaces theirs
    only.  A city without a new page keeps its older values.
    """
    local = F.to_date(F.convert_timezone(F.current_timezone(), F.lit(zone), F.col("fetched_at").cast("timestamp_ntz")))
    landed = table(spark, tables_dir, "weather_pages").withColumn("day", local)
    newest = F.max_by(F.struct("page_id", "fetched_at", "html"), F.struct("fetched_at", "page_id"))
    daily = landed.groupBy("city", "day").agg(newest.alias("p")).select("city", "day", "p.*")
    parsed = pages.parse_weather_text(pages.extract_weather_fields(daily)).select(*SNAPSHOT_COLUMNS)
    # a page counts from its own date to the one before the city's next page; there is one date a day, so they are broadcast
    dates = landed.agg(F.array_sort(F.collect_set("day")).alias("dates"))
    later = F.lead("day").over(Window.partitionBy("city").orderBy("day"))
    spans = parsed.withColumn("day", local).withColumn("next", later).crossJoin(F.broadcast(dates))
    held = F.filter("dates", lambda d: (d >= F.col("day")) & F.coalesce(d < F.col("next"), F.lit(True)))
    path = store or f"{new_run_dir(spark, 'snapshot_history')}/snapshots"
    (spans.select(F.explode(held).alias("snapshot_date"), *SNAPSHOT_COLUMNS).repartition("snapshot_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_date").parquet(path))
    return spark.read.parquet(path).select("snapshot_date", *SNAPSHOT_COLUMNS)


# ---- reference SQL (DuckDB) -------------------------------------------------


def _strip(c: str) -> str:
    return f"""replace(replace(regexp_replace({c}, '<[^>]*>', '', 'g'), '&quot;', '"'), '&amp;', '&')"""


CLEAN_NEWS_SQL = f"""
SELECT result_id, search_term, crawl_no, position + 1 AS no, {_strip('title')} AS title, link,
       {_strip('description')} AS description, pub_date, collected_at FROM news_results"""

FILTER_WEATHER_NEWS_SQL = f"""
SELECT * FROM ({CLEAN_NEWS_SQL})
WHERE {" OR ".join(f"contains(lower(title), '{w}')" for w in news.WEATHER_WORDS)}"""

LATEST_ARTICLES_SQL = """
SELECT search_term, CAST(rank AS INTEGER) AS rank, result_id, title, link, collected_at FROM (
  SELECT *, row_number() OVER (PARTITION BY search_term ORDER BY collected_at DESC, position, result_id) AS rank
  FROM (SELECT result_id, search_term, position, """ + _strip("title") + """ AS title, link, collected_at
        FROM news_results)) WHERE rank <= 3"""
