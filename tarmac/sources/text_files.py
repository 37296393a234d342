"""Raw text files as tables of lines.

:func:`scan_lines` reads a file, a folder or a glob of text files (plain or
compressed; Spark picks the codec from the file name) into rows of
``file``, 1-based ``line_no`` and ``line``: the shape of the on-time, scoring
and adjacency tables, so raw files can feed every job directly.

Line numbers come from the split each row was read from: a split's rows
are read in order by one task and get consecutive row ids, so a small
aggregate per (file, split) gives each split's first row id and its line
count, a window over those few rows turns the counts into offsets within
the file, and the offsets are joined back.  The lines themselves are never
sorted or grouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.session import stored


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path`` with its file and 1-based
    line number within that file.

    The lines are written once, with their row ids, and numbered from that
    table, so the source is read only once and numbers don't depend on how a
    second reading would be split."""
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("rid"),
        F.col("value").alias("line"),
    )
    raw = stored(raw, "scan-lines")
    splits = raw.groupBy("file", "block").agg(
        F.min("rid").alias("first_rid"), F.count(F.lit(1)).alias("n")
    )
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
    line_no = F.col("offset") + F.col("rid") - F.col("first_rid") + 1
    return raw.join(offsets.select("file", "block", "first_rid", "offset"), ["file", "block"]).select(
        "file", line_no.cast("bigint").alias("line_no"), "line"
    )


def strip_prefix(files: DataFrame, prefix: str) -> DataFrame:
    """Make ``file`` relative to ``prefix`` (for example a landing folder)."""
    p = prefix.rstrip("/") + "/"
    return files.withColumn(
        "file", F.when(F.col("file").startswith(p), F.expr(f"substring(file, {len(p) + 1})")).otherwise(F.col("file"))
    )
