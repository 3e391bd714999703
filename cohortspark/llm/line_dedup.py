"""Boilerplate lines by how common they are within one site.

A line is boilerplate on a host when the share of that host's pages containing it exceeds a ratio,
however few pages the host has; a line on a single page never is.
Pages with equal text count once, so a page that was merely copied does not turn its own lines into
boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BOILERPLATE_RATIO = 0.085


def html_lines(html: Column) -> Column:
    """Visible text of a page with one line per block element; scripts, styles and comments go."""
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", "")
    text = F.regexp_replace(text, r"(?i)</?(p|br|div|li|ul|ol|nav|h[1-6]|table|tr|article|section|header|footer|title|head|body|html)\b[^>]*>", "\n")
    return F.regexp_replace(F.regexp_replace(text, r"<[^>]*>", ""), r"\s*\n\s*", "\n")


def boilerplate_lines(docs: DataFrame, text: Column, host: Column, ratio: float) -> DataFrame:
    """(host, line key) of every line on more than ``ratio`` of its host's distinct pages."""
    page = docs.select(host.alias("host"), F.xxhash64(text).alias("page"), _keys(text).alias("keys"))
    lines = (
        page.select("host", "page", F.explode(F.array_distinct("keys")).alias("line"))
        .distinct()
        .groupBy("host", "line")
        .agg(F.count(F.lit(1)).alias("pages"))
        .filter(F.col("pages") > 1)
    )
    totals = page.select("host", "page").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("total"))
    return lines.join(totals, "host").filter(F.col("pages") > ratio * F.col("total")).select("host", "line")


def _keys(text: Column) -> Column:
    """Hash of every non-blank line; spaces around a line do not matter."""
    return F.transform(F.filter(F.split(text, "\n"), lambda x: F.trim(x) != ""), lambda x: F.xxhash64(F.trim(x)))


def drop_boilerplate(
    docs: DataFrame,
    id_col: str,
    text: Column,
    host: Column,
    ratio: float = BOILERPLATE_RATIO,
) -> DataFrame:
    """Each document's own columns in the struct ``row``, its ``kept`` text, ``n_lines`` and ``n_removed``.

    A null host groups with other null hosts; a null text has no lines and stays null.  Rows with a
    null id keep their text, since their lines cannot be told apart by id.  Repeated rows lose the
    same lines.  Blank lines are never boilerplate.  An empty table gives an empty result.
    """
    host = F.coalesce(host, F.lit(""))
    common = boilerplate_lines(docs, text, host, ratio)
    found = (
        docs.select(F.col(id_col).alias("id"), host.alias("host"), F.explode(F.array_distinct(_keys(text))).alias("line"))
        .join(common, ["host", "line"])
        .groupBy("id")
        .agg(F.collect_set("line").alias("drop"))
    )
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.struct("*").alias("row"))
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda x: (F.trim(x) == "") | ~F.array_contains("drop", F.xxhash64(F.trim(x))))
    return (
        rows.join(found, "id", "left")
        .withColumn("left", F.when(F.col("drop").isNull(), lines).otherwise(kept))
        .select(
            "row",
            F.when(F.col("drop").isNull(), F.col("text")).otherwise(F.array_join("left", "\n")).alias("kept"),
            F.coalesce(F.size(lines), F.lit(0)).cast("bigint").alias("n_lines"),
            F.coalesce(F.size(lines) - F.size("left"), F.lit(0)).cast("bigint").alias("n_removed"),
        )
    )
