"""Result files: writing and re-reading the outputs of earlier jobs.

* :func:`write_tsv` writes headerless tab-separated part files, hash
  partitioned and sorted by key within each file.
* :func:`read_tsv` reads every part file of such a folder back as one typed
  table, ignoring marker files.
* :func:`write_routed` splits output into one folder per routing value.
* :func:`store_keyed` and :func:`load_keyed` keep a table sorted by a key in
  Parquet, so that a lookup job can skip row groups by the key's statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PART_FILE_GLOB = "part-*"


def write_tsv(df: DataFrame, path: str, keys: list[str], n_files: int | None = None) -> str:
    """Write ``df`` as headerless tab-separated part files, each sorted by
    ``keys``; a key's rows all land in one file (hash partitioning, no
    sampling pass over the input).

    Texts are kept exactly, white space at their ends included.  NULL values
    are written as empty fields, empty texts as ``""``.  ``n_files`` fixes the number of
    part files; by default Spark's shuffle partitioning (coalesced by
    adaptive execution) decides."""
    hashed = df.repartition(n_files, *keys) if n_files else df.repartition(*keys)
    (
        hashed.sortWithinPartitions(*keys)
        .write.mode("errorifexists")
        .option("sep", "\t")
        .option("header", "false")
        .option("escape", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return path


def read_tsv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """All headerless tab-separated part files under ``path`` as one table."""
    return (
        spark.read.schema(schema)
        .option("sep", "\t")
        .option("header", "false")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        # What an empty field turns into; no field of one line can hold it.
        .option("nullValue", "\n")
        .option("mode", "FAILFAST")
        .option("pathGlobFilter", PART_FILE_GLOB)
        .csv(path)
    )


def write_records(df: DataFrame, path: str, style: str = "tuple", split: int = 1) -> str:
    """Write one text line per row.

    ``style='tuple'`` writes ``(k,v)`` with the first ``split`` columns as the
    key, nested as ``((k1,k2),(v1,v2))`` when either side has several
    columns; ``style='pair'`` writes ``left,… :: right,…`` with the first
    ``split`` columns on the left.  NULL values are written as empty text so
    that positions are kept."""
    cols = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    left, right = cols[:split], cols[split:]

    def group(parts):
        return parts[0] if len(parts) == 1 else F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))

    if style == "tuple":
        text = F.concat(F.lit("("), group(left), F.lit(","), group(right), F.lit(")"))
    elif style == "pair":
        text = F.concat(F.concat_ws(",", *left), F.lit(" :: "), F.concat_ws(",", *right))
    else:
        raise ValueError(f"unknown record style {style!r}")
    df.select(text.alias("value")).write.mode("errorifexists").text(path)
    return path


def write_routed(df: DataFrame, path: str, route: Column, route_name: str = "route", fmt: str = "parquet") -> str:
    """Write ``df`` split into one sub-folder per value of ``route``."""
    df.withColumn(route_name, route).write.mode("errorifexists").partitionBy(route_name).format(fmt).save(path)
    return path


def store_keyed(df: DataFrame, path: str, key: str, order: list[str] | None = None) -> str:
    """Store a table range-partitioned by ``key`` and sorted by ``order``
    (default: the key) in Parquet, so a lookup by key skips other files and
    row groups by their statistics."""
    order = order or [key]
    df.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("errorifexists").parquet(path)
    return path


def load_keyed(spark: SparkSession, path: str) -> DataFrame:
    """Load a table stored by :func:`store_keyed` (all of its files)."""
    return spark.read.parquet(path)
