"""URL filtering against dated block lists.

Each dated change of a list entry becomes a validity interval, and every
capture is judged by the entries that were active when it was fetched.  An
entry covers its domain and all subdomains.  Hosts are matched once each.
The intervals of the most frequent hosts are then sent to all captures, and
only captures of other hosts, each a small share, are shuffled by host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Scheme, user and then the host, up to a port, path, query or fragment.
HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/?#\\]*@)?(\[[^\]/?#]*\]|[^\s:/?#\\@\[\]]+)"


def url_host(url: Column) -> Column:
    """The lower-case host of a URL, whatever characters the rest of it holds; null without one."""
    return F.nullif(F.rtrim(F.lower(F.regexp_extract(url, HOST, 1)), F.lit(".")), F.lit(""))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``domain``, ``category``, ``valid_from`` and ``valid_to`` (null: still active) from dated list changes.

    ``changes`` has ``domain``, ``category``, ``changed_at`` and ``listed``
    (false: taken off the list).  Of changes at the same instant a removal
    comes last.  Rows with a null domain or time are left out; case, a leading
    ``*.`` and outer dots do not matter.
    """
    domain = F.trim(F.regexp_replace(F.lower(F.trim("domain")), r"^\*\.", ""), F.lit("."))
    clean = (changes.select(domain.alias("domain"), F.coalesce("category", F.lit("")).alias("category"), "changed_at", F.coalesce("listed", F.lit(False)).alias("listed"))
             .where("domain != '' and changed_at is not null").distinct())
    history = Window.partitionBy("domain", "category").orderBy("changed_at", F.desc("listed"))
    return (clean.withColumn("valid_to", F.lead("changed_at").over(history)).where("listed and (valid_to is null or valid_to > changed_at)")
            .select("domain", "category", F.col("changed_at").alias("valid_from"), "valid_to"))


def filter_urls(captures: DataFrame, changes: DataFrame, id_col: str = "page_id", url_col: str = "url", time_col: str = "fetched_at",
                frequent_hosts: int = 256) -> DataFrame:
    """Every capture with the entries active at its fetch time.

    Returns ``id_col``, ``url_col``, ``host``, ``blocked``, ``domain`` (the most
    specific active entry) and ``categories``.  A capture without a readable
    host or without a fetch time is not blocked.  Repeated rows stay.

    The ``frequent_hosts`` with the most captures are looked up by broadcast,
    so no key of the shuffle holds more than one capture in ``frequent_hosts``.
    """
    rows = captures.select(id_col, url_col, F.col(time_col).alias("_at"), url_host(F.col(url_col)).alias("host"))
    hosts = rows.where("host is not null").groupBy("host").agg(F.count("*").alias("n"))
    domains = F.expr("transform(sequence(1, size(split(host, '[.]'))), i -> array_join(slice(split(host, '[.]'), i, 99), '.'))")
    active = (hosts.select("host", F.explode(domains).alias("domain")).join(validity_intervals(changes), "domain")
              .groupBy("host").agg(F.sort_array(F.collect_list(F.struct(-F.length("domain"), "domain", "category", "valid_from", "valid_to"))).alias("entries")))
    frequent = hosts.orderBy(F.desc("n"), "host").limit(frequent_hosts).select("host")
    sent = frequent.join(active, "host", "left").select("host", F.coalesce("entries", F.array()).alias("sent"))
    # a capture that needs no further lookup gets a key of its own, which no host equals
    own_key = F.concat(F.lit(" "), F.xxhash64(id_col, url_col, "_at").cast("string"))
    rows = (rows.join(F.broadcast(sent), "host", "left").withColumn("_key", F.when(F.col("sent").isNull(), F.col("host")))
            .withColumn("_key", F.coalesce("_key", own_key)).join(active.withColumnRenamed("host", "_key"), "_key", "left")
            .withColumn("entries", F.coalesce("sent", "entries")))
    at_fetch = F.coalesce(F.filter("entries", lambda e: (e["valid_from"] <= F.col("_at")) & (e["valid_to"].isNull() | (F.col("_at") < e["valid_to"]))), F.array())
    return (rows.withColumn("_active", at_fetch)
            .select(id_col, url_col, "host", (F.size("_active") > 0).alias("blocked"), F.get("_active", F.lit(0))["domain"].alias("domain"),
                    F.array_distinct(F.col("_active")["category"]).alias("categories")))
