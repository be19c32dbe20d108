"""Removal of boilerplate lines by how common they are within their site.

A line is boilerplate on a host when the share of the host's pages that contain
it exceeds a ratio. Exact copies of a page count as one page. So do pages that
have no text of their own, only common lines and variations of them: these are
versions of one text, and an article that a host has in many versions stays
whole. The page with the smallest id keeps a removed line, so that no text leaves
the corpus altogether.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickscope.llm.tables import stored

RATIO = 0.05
SAME_END = 16  # a line that begins or ends with so many characters of a common line is a variation of it


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def common_lines(pages: DataFrame, page_id: str, host: str, text: str, ratio: float) -> DataFrame:
    """Per host, a map from the digest of each line that is common there to the
    smallest page with it, and how these lines begin and end. Only exact copies
    count as one page. A host has at most (mean lines a page / ratio) such lines."""
    copies = pages.where(F.col(text).isNotNull()).select(
        F.col(host).alias("host"), F.col(page_id).alias("page"), F.md5(F.col(text)).alias("copy"), F.col(text).alias("text")
    )
    totals = copies.groupBy("host", "copy").agg(F.lit(1).alias("one")).groupBy("host").agg(F.count("*").alias("pages"))
    lines = copies.select("host", "page", "copy", F.explode(F.array_distinct(_lines(F.col("text")))).alias("line"))
    lines = lines.where(F.trim("line") != "").select(
        "host", "page", "copy", F.md5("line").alias("line"), F.array(*_ends(F.col("line"))).alias("ends")
    )
    common = (
        lines.groupBy("host", "line", "copy").agg(F.min("page").alias("page"), F.first("ends").alias("ends"))
        .groupBy("host", "line").agg(F.count("*").alias("with_line"), F.min("page").alias("page"), F.first("ends").alias("ends"))
        .where(F.col("with_line") > 1)  # the only page with a line keeps it anyway
    )
    same_host = common["host"].eqNullSafe(totals["host"])
    return (
        common.join(totals, same_host).where(F.col("with_line") > ratio * F.col("pages"))
        .groupBy(common["host"], "pages")
        .agg(F.map_from_entries(F.collect_list(F.struct("line", "page"))).alias("keepers"), F.flatten(F.collect_set("ends")).alias("ends"))
    )


def _ends(line: Column) -> tuple[Column, Column]:
    """Hashes of the first and the last characters, which differ in kind."""
    return F.xxhash64(F.lit("first"), F.left(line, F.lit(SAME_END))), F.xxhash64(F.lit("last"), F.right(line, F.lit(SAME_END)))


def boilerplate_lines(pages: DataFrame, common: DataFrame, host: str, text: str, ratio: float) -> DataFrame:
    """The ``common`` lines that stay common when all pages without a text of their own count as one."""
    rows = pages.where(F.col(text).isNotNull()).select(F.col(host).alias("at"), F.col(text).alias("text"))
    rows = rows.join(common, F.col("at").eqNullSafe(common["host"]))

    def own(line: Column) -> Column:
        first, last = _ends(line)
        varied = F.array_contains("ends", first) | F.array_contains("ends", last)
        return (F.trim(line) != "") & ~varied

    lines = F.array_distinct(_lines(F.col("text")))
    found = F.filter(F.transform(lines, F.md5), lambda x: F.try_element_at("keepers", x).isNotNull())
    # Pages without a text of their own share one name, so they count once.
    name = F.when(F.exists(lines, own), F.md5("text")).otherwise("")
    rows = rows.select("host", "pages", name.alias("name"), F.explode(found).alias("line")).distinct()
    counted = rows.groupBy("host", "pages", "line").agg(F.count("*").alias("different"))
    kept = counted.where(F.col("different") > ratio * F.col("pages")).groupBy("host").agg(F.collect_set("line").alias("lines"))
    kept = kept.withColumnRenamed("host", "on")
    both = common.join(kept, common["host"].eqNullSafe(kept["on"]))
    return both.select("host", F.map_filter("keepers", lambda line, _: F.array_contains("lines", line)).alias("keepers"))


def drop_boilerplate(
    pages: DataFrame, page_id: str = "doc_id", host: str = "source", text: str = "text",
    ratio: float = RATIO, counts: str = "lines",
) -> DataFrame:
    """All pages with their columns, ``text`` without boilerplate lines, and two
    numbers in a struct column named by ``counts``: ``total`` and ``dropped`` lines.

    Blank lines and the order of lines stay. Versions of one text are told from
    pages of a template by what else they hold: if each has a new line of its own,
    such as the time of its last change, they count as different pages. A host
    with nothing but versions of a few texts keeps its boilerplate. A null host is
    a host of its own; a null text stays null with zero lines; repeated rows count
    once and are cleaned alike. Other columns pass through; one that is already
    named as ``counts`` says is replaced.
    """
    common = stored(common_lines(pages, page_id, host, text, ratio), "common-lines")
    common = stored(boilerplate_lines(pages, common, host, text, ratio), "boilerplate-lines")
    rows = pages.select(F.struct(*[c for c in pages.columns if c != counts]).alias("row"))
    joined = rows.join(common, F.col(f"row.{host}").eqNullSafe(common["host"]), "left")

    def stays(line: Column) -> Column:
        keeper = F.try_element_at("keepers", F.md5(line))
        return keeper.isNull() | keeper.eqNullSafe(F.col(f"row.{page_id}"))

    lines = _lines(F.col(f"row.{text}"))
    kept = F.when(F.col("keepers").isNull(), lines).otherwise(F.filter(lines, stays))
    joined = joined.select("row", kept.alias("kept"))
    total = F.when(F.col("kept").isNull(), 0).otherwise(F.size(lines))
    return joined.select(
        *[F.array_join("kept", "\n").alias(c) if c == text else F.col("row")[c].alias(c) for c in pages.columns if c != counts],
        F.struct(total.alias("total"), (total - F.coalesce(F.size("kept"), F.lit(0))).alias("dropped")).alias(counts),
    )
