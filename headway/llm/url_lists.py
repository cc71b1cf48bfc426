"""URL filter with dated lists: each capture is judged by the entries in force when it was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


PARTS = 32


def _join_dealt(many: DataFrame, few: DataFrame, key: str, by: list[str], how: str) -> DataFrame:
    """Join on ``key``, with the rows of each key in ``many`` dealt over PARTS groups by the hash of ``by``."""
    parts = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))
    dealt = many.withColumn("_part", F.pmod(F.xxhash64(*by), F.lit(PARTS)).cast("int"))
    return dealt.join(few.withColumn("_part", parts), [key, "_part"], how).drop("_part")


def host_of(url: str) -> Column:
    """The lower-case host of the URLs in a column, without user info, port and final dots; null if there is none.

    Crawled URLs often hold characters that should have been escaped, so only the part around the host is read.
    """
    host = F.regexp_extract(url, r"^[^/?#]*//(?:[^/?#\\]*@)?(\[[^/?#\\\]]*\]|[^/?#\\:]*)", 1)
    return F.nullif(F.lower(F.regexp_replace(host, r"[.\s]+$", "")), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``list, domain, valid_from, valid_until`` from dated changes ``list, domain, changed_at, listed``.

    A change with ``listed`` true puts the domain on the list, false takes it off. Changes that repeat the
    state don't start a new interval; of changes at the same time, listing wins. An interval without an end
    is still open (null). Entries without domain or time are ignored.
    """
    changes = (entries.where("domain is not null and changed_at is not null")
               .groupBy("list", F.lower("domain").alias("domain"), "changed_at").agg(F.max(F.coalesce("listed", F.lit(False))).alias("listed")))
    in_time = Window.partitionBy("list", "domain").orderBy("changed_at")
    turns = (changes.withColumn("before", F.lag("listed", 1, False).over(in_time)).where("listed <> before"))
    return (turns.withColumn("valid_until", F.lead("changed_at").over(in_time)).where("listed")
            .select("list", "domain", F.col("changed_at").alias("valid_from"), "valid_until"))


def filter_urls(captures: DataFrame, entries: DataFrame, id_col: str = "page_id") -> DataFrame:
    """``id_col, host, blocked, lists, domains`` of every capture ``id_col, url, fetched_at``.

    An entry covers its domain and all below it, from its start up to but not including its end. ``lists``
    and ``domains`` hold the lists and entries that block the capture, sorted. A URL without a host, or a
    capture without a time, is not blocked. Repeated captures are judged each.

    The distinct hosts meet the entries first; captures then look up their host's intervals as of their time,
    so a host with very many captures adds no rows. Captures of one host, and hosts below one domain, are
    dealt over many tasks, which each get that host's or domain's entries.
    """
    seen = captures.select(F.col(id_col), "fetched_at", host_of("url").alias("host"))
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = seen.where("host is not null").select("host").distinct().withColumn("domain", F.explode(above))
    listed = (_join_dealt(hosts, validity_intervals(entries), "domain", ["host"], "inner").groupBy("host")
              .agg(F.collect_list(F.struct("valid_from", "valid_until", "list", "domain")).alias("_entries")))
    active = F.filter("_entries", lambda e: (e["valid_from"] <= F.col("fetched_at"))
                      & (e["valid_until"].isNull() | (F.col("fetched_at") < e["valid_until"])))
    return (_join_dealt(seen, listed, "host", [id_col, "fetched_at"], "left").withColumn("_active", F.coalesce(active, F.array()))
            .select(id_col, "host", (F.size("_active") > 0).alias("blocked"),
                    F.array_sort(F.array_distinct("_active.list")).alias("lists"),
                    F.array_sort(F.array_distinct("_active.domain")).alias("domains")))
