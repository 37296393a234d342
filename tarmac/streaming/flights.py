"""Streaming and incremental loads of on-time records.

* :func:`validate_stream` validates lines as they arrive and routes valid
  records to a typed table and the rest, with their first failed rule, to a
  quarantine table.
* :func:`monthly_fares_stream` keeps monthly fare aggregates per carrier; a
  carrier that becomes active through a late record is picked up because the
  active flag is aggregated, not decided per batch.
* :func:`missed_connections_stream` counts connections as flights arrive,
  including records that arrive after later flights: pairs within a batch at
  once, pairs between batches when a block of batches is whole.
* :func:`load_files` loads whole on-time files into the valid-flights table,
  each file exactly once however often it is offered.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import connections as conn
from tarmac.operators import fares, quality
from tarmac.sources import flights as src
from tarmac.streaming.common import read_batches, run_to_end, write_batch

# Batches, and then blocks of batches, that are searched together for connections.
BLOCK = 8

VALID_SCHEMA = (
    "file string, line_no bigint, year int, month int, day_of_month int, day_of_week int, "
    "fl_date date, carrier string, fl_num string, origin_airport_id int, origin string, "
    "dest_airport_id int, dest string, crs_dep_time string, dep_time string, crs_arr_time string, "
    "arr_time string, dep_delay double, arr_delay double, cancelled int, crs_elapsed_time int, "
    "actual_elapsed_time int, distance double, distance_group int, avg_ticket_price double"
)


def _classified_typed(lines: DataFrame) -> DataFrame:
    classified = quality.classify_lines(lines)
    typed = [
        F.when(F.col("rule") == "valid", c).alias(name)
        for c, (name, _) in zip(quality.typed_projection(), quality.VALID_COLUMNS)
        if name not in ("file", "line_no")
    ]
    return classified.select("file", "line_no", "rule", *typed)


def validate_stream(stream: DataFrame, out_dir: str, checkpoint: str, every: str | None = None):
    """Validate a stream of raw lines into ``out_dir`` (see :func:`read_valid`
    and :func:`read_quarantine`).  Returns the running query when ``every``
    is given (see :func:`tarmac.streaming.common.run_to_end`)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        out = _classified_typed(batch).withColumn(
            "status", F.when(F.col("rule") == "valid", "valid").otherwise("rejected")
        )
        write_batch(out, f"{out_dir}/classified", batch_id, partition_by=["status"])

    return run_to_end(stream, handle, checkpoint, every)


def read_valid(spark: SparkSession, out_dir: str) -> DataFrame:
    """Valid records of all batches, typed."""
    table = read_batches(spark, f"{out_dir}/classified")
    cols = [c.split(" ")[0] for c in VALID_SCHEMA.split(", ")]
    return table.filter(F.col("status") == "valid").select(*cols)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected lines of all batches with their first failed rule."""
    table = read_batches(spark, f"{out_dir}/classified")
    return table.filter(F.col("status") == "rejected").select("file", "line_no", "rule")


def monthly_fares_stream(
    stream: DataFrame, out_dir: str, checkpoint: str, active_year: int = fares.ACTIVE_YEAR, every: str | None = None
):
    """Per batch, the partial sums behind the monthly mean fares."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = quality.validate_flights(src.ingest_flight_records(batch))
        fare = fares.is_fare_row()
        partial = valid.groupBy("carrier", F.when(fare, F.col("month")).alias("month")).agg(
            F.sum(F.when(fare, F.col("avg_ticket_price"))).alias("price_sum"),
            F.count(F.lit(1)).alias("cnt"),
            F.max(F.coalesce(F.col("year") == active_year, F.lit(False))).alias("act"),
        )
        write_batch(partial, f"{out_dir}/partials", batch_id)

    return run_to_end(stream, handle, checkpoint, every)


def monthly_fares_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Monthly mean fares of active carriers from all partial sums so far."""
    partials = read_batches(spark, f"{out_dir}/partials")
    groups = partials.groupBy("carrier", "month").agg(
        F.sum("price_sum").alias("price_sum"), F.sum("cnt").alias("cnt"), F.max("act").alias("act")
    )
    return fares.with_carrier_totals(groups).select(
        "carrier", "month", (F.col("price_sum") / F.col("cnt")).alias("mean_price"), "total_flights"
    )


def _block(done: int) -> Column:
    """The first batch of the block that a stored movement's batch is part of
    after ``done`` batches: ``BLOCK`` whole blocks of a size form a larger one."""
    sizes = [1]
    while sizes[-1] * BLOCK <= done:
        sizes.append(sizes[-1] * BLOCK)
    first = {size: F.col("batch_id") - F.pmod("batch_id", F.lit(size)) for size in reversed(sizes)}
    return F.coalesce(*(F.when(start + size <= done, start) for size, start in first.items()), "batch_id")


def _between_blocks(movements: DataFrame, done: int, new: int | None = None) -> DataFrame:
    """Connections per carrier and year whose legs are in different blocks
    after ``done`` batches, or both in the batch ``new``."""
    pairs, _ = conn.connection_counts(movements.withColumn("block", _block(done)), by=("block",))
    first, second = F.col("first_block"), F.col("second_block")
    missed = F.when(F.col("missed"), F.col("connections")).otherwise(0)
    return pairs.filter((first != second) | (first == F.lit(new)) if new is not None else first != second).groupBy("carrier", "year").agg(
        F.sum(missed).alias("missed"), F.sum("connections").alias("connections")
    )


def missed_connections_stream(stream: DataFrame, out_dir: str, checkpoint: str, every: str | None = None):
    """Per batch: store the batch's movements and count the connections within
    the batch.  Also records the batch's carrier-years.

    Connections between batches are counted when a block of batches is whole,
    and those between blocks by :func:`missed_connections_result`.  So a stored
    movement is read again once per block size, not with every later batch."""
    moves_root, counts_root = f"{out_dir}/movements", f"{out_dir}/counts"
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = quality.validate_flights(src.ingest_flight_records(batch))
        moves = conn.flight_movements(conn.flight_timeline(quality.connectable_flights(valid)))
        write_batch(moves, moves_root, batch_id)
        size = 1
        while (batch_id + 1) % (size * BLOCK) == 0:
            size *= BLOCK
        stored = spark.read.parquet(moves_root)
        zero = F.lit(0).cast("bigint")
        years = stored.filter((F.col("batch_id") == batch_id) & (F.col("kind") == "dep")).select("carrier", "year").distinct()
        counts = _between_blocks(stored.filter(F.col("batch_id").between(batch_id + 1 - size, batch_id)), batch_id, batch_id)
        write_batch(counts.unionByName(years.select("*", zero.alias("missed"), zero.alias("connections"))), counts_root, batch_id)

    return run_to_end(stream, handle, checkpoint, every)


def missed_connections_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Connections and missed connections per carrier and year of all batches
    so far."""
    counts = read_batches(spark, f"{out_dir}/counts")
    done = (counts.agg(F.max("batch_id")).first()[0] or 0) + 1
    counts = counts.select("carrier", "year", "missed", "connections")
    size = 1
    while size < done:
        size *= BLOCK
    if size > done:  # else all batches are one block
        stored = spark.read.parquet(f"{out_dir}/movements").filter(F.col("batch_id") < done)
        counts = counts.unionByName(_between_blocks(stored, done))
    return counts.groupBy("carrier", "year").agg(
        F.sum("missed").cast("bigint").alias("missed"), F.sum("connections").cast("bigint").alias("connections")
    )


def _logged(spark: SparkSession, log: str) -> set[str]:
    """The files recorded in a load log; none where there is no log yet."""
    try:
        return {r[0] for r in spark.read.parquet(log).select("file").collect()}
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()


def load_files(flight_lines: DataFrame, files: list[str], target: str) -> list[str]:
    """Load the offered on-time files into ``target`` exactly once.

    Files already recorded in the load log are skipped.  The others are
    validated in one job and written partitioned by file, replacing any
    partial output a stopped earlier attempt left for the same file; only
    then are they recorded in the log.  Returns the files loaded now."""
    spark = flight_lines.sparkSession
    log = f"{target}/_loaded"
    todo = sorted(set(files) - _logged(spark, log))
    if not todo:
        return []
    wanted = spark.createDataFrame([(f,) for f in todo], "file string")
    # A plain filter reaches the scan, which skips row groups by their statistics.
    lines = flight_lines.filter(F.col("file").isin(todo))
    out = _classified_typed(lines).withColumn(
        "status", F.when(F.col("rule") == "valid", "valid").otherwise("rejected")
    )
    (
        # Rebalanced by file, so that tasks don't each write a small part of every file.
        out.hint("rebalance", F.col("status"), F.col("file")).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("status", "file")
        .parquet(f"{target}/records")
    )
    wanted.write.mode("append").parquet(log)
    return todo


def loaded_valid(spark: SparkSession, target: str) -> DataFrame:
    cols = [c.split(" ")[0] for c in VALID_SCHEMA.split(", ")]
    return spark.read.parquet(f"{target}/records").filter(F.col("status") == "valid").select(*cols)


def count_fares(flight_lines: DataFrame, files: list[str], target: str) -> list[str]:
    """Add the offered on-time files to the stored fare statistics, each
    once; returns the files added now.

    What is stored are a few numbers per file and carrier, so files counted
    before are never read again.  A file is recorded in the log after its
    numbers are written.  What a stopped attempt left is written once more
    then, and :func:`fare_moments` takes each file's numbers once."""
    spark = flight_lines.sparkSession
    todo = sorted(set(files) - _logged(spark, f"{target}/_counted"))
    if todo:
        valid = quality.validate_flights(src.ingest_flight_records(flight_lines.filter(F.col("file").isin(todo))))
        fares.carrier_moments(valid, by=("file", "carrier")).write.mode("append").parquet(f"{target}/moments")
        spark.createDataFrame([(f,) for f in todo], "file string").write.mode("append").parquet(f"{target}/_counted")
    return todo


def fare_moments(spark: SparkSession, target: str) -> DataFrame:
    """The moments per carrier over all files that :func:`count_fares` counted."""
    counted = spark.read.parquet(f"{target}/_counted").distinct()
    parts = spark.read.parquet(f"{target}/moments").join(counted, "file", "left_semi")
    return fares.merge_moments(parts.dropDuplicates(["file", "carrier"]))
