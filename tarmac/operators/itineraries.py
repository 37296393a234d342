"""One-stop itineraries of planned flights, by how likely they are to be missed.

How late a carrier's flights reached an airport in the past says how likely a
layover of a given length is too short there.  The share of arrivals later
than each of the possible spare times is worked out once per carrier and
airport, so a planned connection needs a single lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.parsing import iso_date, strict_int
from tarmac.operators.connections import MAX_GAP, MIN_GAP, connection_pairs, flight_movements, flight_timeline
from tarmac.session import stored


def planned_flights(records: DataFrame) -> DataFrame:
    """The timeline of scheduled flights that have not flown yet, from named
    text columns; rows with a broken field are left out.  Dates may be written
    with slashes."""

    def clock_ok(name: str) -> F.Column:
        return F.col(name).rlike("^[0-9]{3,4}\\z")

    rows = records.select(
        "file", "line_no", "carrier", "crs_dep_time", "crs_arr_time",
        strict_int("origin_airport_id").alias("origin_airport_id"),
        strict_int("dest_airport_id").alias("dest_airport_id"),
        iso_date(F.translate("fl_date", "/", "-")).alias("fl_date"),
        strict_int("crs_elapsed_time").alias("crs_elapsed_time"),
        *[F.lit(None).cast("int").alias(c) for c in ("year", "dep_delay", "actual_elapsed_time")],
        *[F.lit(None).cast("string").alias(c) for c in ("origin", "dest")],
    )
    usable = (
        (F.length("carrier") == 2) & (F.col("origin_airport_id") > 0) & (F.col("dest_airport_id") > 0)
        & F.col("fl_date").isNotNull() & clock_ok("crs_dep_time") & clock_ok("crs_arr_time") & F.col("crs_elapsed_time").isNotNull()
    )
    return flight_timeline(rows.where(usable), keep=("fl_date",))


def late_arrival_shares(movements: DataFrame, most: int = MAX_GAP - MIN_GAP) -> DataFrame:
    """For each carrier and airport, the share of past arrivals that were more
    than ``spare`` minutes late, for every ``spare`` from 0 to ``most``.

    The arrivals are counted once and the counts written, as several steps
    start from them."""
    late = F.greatest(F.lit(0), F.least(F.lit(most + 1), F.col("actual") - F.col("scheduled")))
    arrivals = movements.where("kind = 'arr' AND actual IS NOT NULL AND scheduled IS NOT NULL")
    counts = stored(arrivals.groupBy("carrier", "airport", late.cast("int").alias("late")).agg(F.count(F.lit(1)).alias("n")), "late-arrivals")
    ends = counts.select("carrier", "airport").distinct().select("*", F.lit(most + 1).alias("late"), F.lit(0).cast("long").alias("n"))
    counts = counts.unionByName(ends).groupBy("carrier", "airport", "late").agg(F.sum("n").alias("n"))
    by_late = Window.partitionBy("carrier", "airport").orderBy("late")
    later = F.sum("n").over(by_late.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.sum("n").over(Window.partitionBy("carrier", "airport"))
    steps = counts.select("carrier", "airport", "late", F.lag("late", 1, 0).over(by_late).alias("since"), (later / total).alias("risk"))
    spares = F.explode(F.sequence("since", F.col("late") - 1)).alias("spare")
    return steps.where("late > since").select("carrier", "airport", spares, "risk")


def planned_itineraries(planned: DataFrame, past: DataFrame) -> DataFrame:
    """For each origin, destination and day, the connection of two ``planned``
    flights of one carrier that ``past`` movements make least likely to be
    missed.  Unknown risks come last; ties go to the earliest arrival, then to
    the smallest file and line of the first and of the second flight.

    Flights of one carrier, route and minute differ only in their name, so the
    first by name stands for all of them before flights are paired: pairs grow
    with the minutes of the calendar, not with the square of the traffic."""
    arrives = F.col("kind") == "arr"
    legs = (
        flight_movements(planned.withColumn("lands", F.col("sched_arr")), keep=("fl_date", "origin_airport_id", "dest_airport_id", "lands"))
        .withColumn("other", F.when(arrives, F.col("origin_airport_id")).otherwise(F.col("dest_airport_id")))
        .withColumn("day", F.when(arrives, F.col("fl_date")))
        .groupBy("kind", "carrier", "airport", "other", "day", "scheduled", "actual", "lands")
        .agg(F.min(F.struct("file", "line_no")).alias("flight"))
    )
    pairs = connection_pairs(legs, same_year=False, leg_columns=["scheduled", "actual", "other", "day", "lands", "flight"])
    layover = F.col("second_scheduled") - F.col("first_scheduled")
    pairs = pairs.where("first_other <> second_other").withColumn("layover", layover).withColumn("spare", (layover - MIN_GAP).cast("int"))
    rated = pairs.join(late_arrival_shares(past), ["carrier", "airport", "spare"], "left")
    order = [F.col("risk").isNull().alias("unknown"), "risk", F.col("second_lands").alias("lands"), "first_flight", "second_flight", "airport", "carrier", "layover"]
    best = rated.groupBy("first_other", "second_other", "first_day").agg(F.min(F.struct(*order)).alias("best"))
    return best.select(
        F.col("first_other").alias("origin_airport_id"),
        F.col("second_other").alias("dest_airport_id"),
        F.col("first_day").alias("fl_date"),
        F.col("best.airport").alias("via_airport_id"),
        "best.carrier",
        F.col("best.first_flight.file").alias("first_file"),
        F.col("best.first_flight.line_no").alias("first_line_no"),
        F.col("best.second_flight.file").alias("second_file"),
        F.col("best.second_flight.line_no").alias("second_line_no"),
        "best.layover",
        "best.risk",
    )
