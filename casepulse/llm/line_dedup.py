"""Removal of boilerplate lines by their frequency within a site. DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casepulse.llm.shared_files import stored

BROADCAST_BYTES = 64 << 20


def _line_key(line: Column) -> Column:
    """A 64-bit key of a line without its outer white space; NULL for a blank line."""
    bare = F.trim(F.regexp_replace(line, r"[\t\x0B\f\r]", " "))
    return F.when(bare != "", F.xxhash64(bare, F.length(bare)))


def boilerplate_lines(documents: DataFrame, ratio: float, min_pages: int, site: str = "source") -> DataFrame:
    """Per site, the keys of the lines found in more than ``ratio`` of its pages (at least ``min_pages``).

    A site is one value of the column ``site`` (NULL is a site too). Pages of a site with the same text
    count once, so a much-copied page does not turn into boilerplate. Pages shrink to one small row of
    line keys before anything is shuffled, and counts are combined before they are, so a site with a third
    of all pages is no burden. At most (lines per page / ``ratio``) keys come back for a site."""
    pages = (documents.select(F.col(site).alias("site"), F.xxhash64("text").alias("page"),
                              F.array_distinct(F.transform(F.split("text", "\n"), _line_key)).alias("keys"))
             .where(F.col("keys").isNotNull())
             .groupBy("site", "page").agg(F.first("keys").alias("keys")))
    pages = stored(pages, "page-lines")
    totals = pages.groupBy("site").agg(F.count(F.lit(1)).alias("total"))
    counts = (pages.select("site", F.explode("keys").alias("key")).where(F.col("key").isNotNull())
              .groupBy("site", "key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_pages))
    return (counts.alias("c").join(totals.alias("t"), F.col("c.site").eqNullSafe(F.col("t.site")))
            .where(F.col("n") > ratio * F.col("total"))
            .groupBy("c.site").agg(F.collect_list("key").alias("boilerplate")))


def drop_boilerplate_lines(documents: DataFrame, ratio: float = 0.1, min_pages: int = 5,
                           site: str = "source") -> DataFrame:
    """Drop every line found in more than ``ratio`` of its site's pages (and at least ``min_pages``).

    Returns all rows and columns of ``documents`` with the shortened ``text`` and, replacing columns of the
    same name, ``n_lines`` and ``n_dropped_lines``. Blank lines stay. A NULL text stays NULL with 0 lines.
    Repeated rows each keep their result; an empty table gives an empty one. Lines compare without their
    outer white space."""
    common = stored(boilerplate_lines(documents, ratio, min_pages, site).select(
        F.col("site").alias("_boilerplate_site"), F.col("boilerplate").alias("_boilerplate")), "boilerplate")
    size = common.agg(F.sum(F.size("_boilerplate") * 8 + F.coalesce(F.octet_length("_boilerplate_site"), F.lit(0)) + 64)).first()[0]
    if (size or 0) <= BROADCAST_BYTES:
        common = F.broadcast(common)
    joined = documents.join(common, F.col(site).eqNullSafe(F.col("_boilerplate_site")), "left")
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line: ~F.coalesce(F.array_contains("_boilerplate", _line_key(line)), F.lit(False)))
    text = F.when(F.col("_boilerplate").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    result = (joined.withColumn("_text", text)
              .withColumn("n_lines", F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)))
              .withColumn("n_dropped_lines", F.when(F.col("_boilerplate").isNull() | F.col("text").isNull(), 0)
                          .otherwise(F.size(lines) - F.size(kept))))
    return result.withColumn("text", F.col("_text")).drop("_text", "_boilerplate", "_boilerplate_site")
