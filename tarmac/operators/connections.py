"""Same-carrier flight connections at an airport.

An arrival A and a departure D of one carrier at one airport *connect* when
the scheduled gap ``D.scheduled - A.scheduled`` lies in ``[min_gap, max_gap]``
minutes (inclusive).  The connection is *missed* when the actual gap is
under ``min_gap``.

Instants are local minutes since 1970-01-01 at the airport in question, so
both legs of a connection are comparable without a time-zone table.

Spark has no range join, so the interval self-join is turned into an
equi-join: departures carry the time bucket ``scheduled div bucket_minutes``
and each arrival is repeated over the (at most two, with the default bucket
size) buckets its window ``[A + min_gap, A + max_gap]`` touches.  Every
candidate pair meets under exactly one bucket because a departure has one
bucket; the exact range is then a residual filter.  The bucket also splits
a busy hub's traffic into many join keys, so no key grows with the span of
the data, and adaptive execution splits any remaining skewed partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.parsing import clock_minutes

MIN_GAP = 30
MAX_GAP = 360
MINUTES_PER_DAY = 1440


def flight_timeline(connectable: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Four local instants per flight, in minutes since 1970-01-01, and the
    columns named in ``keep``.

    ``offset`` is the schedule's implied zone change in minutes, folded into
    [-720, 720); arrivals are shifted by it so that they are in the local
    time of the destination (overnight flights land on the next day)."""
    dep_m = clock_minutes("crs_dep_time")
    arr_m = clock_minutes("crs_arr_time")
    elapsed = F.col("crs_elapsed_time")
    offset = F.pmod(arr_m - dep_m - elapsed + 720, F.lit(MINUTES_PER_DAY)) - 720
    sched_dep = F.unix_date("fl_date").cast("bigint") * MINUTES_PER_DAY + dep_m
    dep_delay = F.col("dep_delay").cast("bigint")  # truncates toward zero
    return (
        connectable.select(
            "file",
            "line_no",
            "carrier",
            "year",
            "origin_airport_id",
            "origin",
            "dest_airport_id",
            "dest",
            *keep,
            offset.cast("int").alias("offset"),
            sched_dep.alias("sched_dep"),
            "dep_delay",
            "crs_elapsed_time",
            "actual_elapsed_time",
        )
        .withColumn("actual_dep", F.col("sched_dep") + dep_delay)
        .withColumn("sched_arr", F.col("sched_dep") + F.col("crs_elapsed_time") + F.col("offset"))
        .withColumn(
            "actual_arr", F.col("actual_dep") + F.col("actual_elapsed_time") + F.col("offset")
        )
        .select(
            "file",
            "line_no",
            "carrier",
            "year",
            "origin_airport_id",
            "origin",
            "dest_airport_id",
            "dest",
            "offset",
            "sched_dep",
            "actual_dep",
            "sched_arr",
            "actual_arr",
            *keep,
        )
    )


def flight_movements(timeline: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Tagged union in one scan: each flight is a departure (``'dep'``) at
    its origin and an arrival (``'arr'``) at its destination.  ``keep`` names
    more columns of the flight that both rows carry."""

    def movement(kind: str, airport: str, code: str, scheduled: str, actual: str) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            F.col(airport).alias("airport"),
            F.col(code).alias("airport_code"),
            F.col(scheduled).alias("scheduled"),
            F.col(actual).alias("actual"),
        )

    return timeline.select(
        "file",
        "line_no",
        "carrier",
        "year",
        *keep,
        F.inline(
            F.array(
                movement("dep", "origin_airport_id", "origin", "sched_dep", "actual_dep"),
                movement("arr", "dest_airport_id", "dest", "sched_arr", "actual_arr"),
            )
        ),
    ).select("file", "line_no", "kind", "carrier", "year", "airport", "airport_code", "scheduled", "actual", *keep)


_LEG_COLUMNS = ["file", "line_no", "year", "airport_code", "scheduled", "actual"]


def _bucketed(
    movements: DataFrame, keys: list[str], first_kind: str, second_kind: str,
    min_gap: int, max_gap: int, bucket_minutes: int, leg_columns: list[str],
) -> DataFrame:
    """Movements of both roles tagged with their join bucket(s) and shuffled
    once on the join key.

    The one-row generator above the shuffle keeps the role filters of the
    two join sides from being pushed below it, so both sides read the same
    shuffle output (Spark reuses the exchange) and the flights are parsed
    once."""
    first_buckets = F.sequence(
        F.floor((F.col("scheduled") + min_gap) / bucket_minutes).cast("bigint"),
        F.floor((F.col("scheduled") + max_gap) / bucket_minutes).cast("bigint"),
    )
    second_bucket = F.array(F.floor(F.col("scheduled") / bucket_minutes).cast("bigint"))
    cols = ["kind", "carrier", "airport", "bucket"] + [c for c in leg_columns if c != "airport"]
    shuffled = (
        movements.filter(F.col("kind").isin(first_kind, second_kind) & F.col("scheduled").isNotNull())
        .withColumn(
            "bucket",
            F.explode(F.when(F.col("kind") == first_kind, first_buckets).otherwise(second_bucket)),
        )
        .repartition(*keys, "bucket")
    )
    return shuffled.select(F.inline(F.array(F.struct(*[F.col(c) for c in dict.fromkeys(cols)]))))


def connection_pairs(
    movements: DataFrame,
    min_gap: int = MIN_GAP,
    max_gap: int = MAX_GAP,
    same_year: bool = True,
    reverse: bool = False,
    bucket_minutes: int = MAX_GAP,
    with_carrier_years: bool = False,
    leg_columns: list[str] = _LEG_COLUMNS,
):
    """Every connecting pair of movements.

    ``reverse=False`` pairs an arrival (first leg) with a later departure
    (second leg); ``reverse=True`` swaps the roles.  ``same_year`` also
    requires equal ``year`` fields.  Output columns are prefixed ``first_``
    and ``second_`` plus ``carrier``, ``airport`` and ``missed``.

    With ``with_carrier_years`` the distinct (carrier, year) of the flights
    are returned too, read from the same shuffle as the pairs.
    ``leg_columns`` are the movement columns that both legs carry.
    """
    first_kind, second_kind = ("dep", "arr") if reverse else ("arr", "dep")
    keys = ["carrier", "airport"] + (["year"] if same_year else [])
    legs = list(leg_columns)
    tagged = _bucketed(movements, keys, first_kind, second_kind, min_gap, max_gap, bucket_minutes, legs)
    first = tagged.filter(F.col("kind") == first_kind).select(
        *keys, "bucket", *[F.col(c).alias(f"first_{c}") for c in legs if c not in keys]
    )
    second = tagged.filter(F.col("kind") == second_kind).select(
        *keys, "bucket", *[F.col(c).alias(f"second_{c}") for c in legs if c not in keys]
    )
    gap = F.col("second_scheduled") - F.col("first_scheduled")
    pairs = first.join(second, keys + ["bucket"]).filter(gap.between(min_gap, max_gap))
    if same_year:
        pairs = pairs.withColumn("first_year", F.col("year")).withColumn("second_year", F.col("year"))
    missed = (F.col("second_actual") - F.col("first_actual")) < min_gap
    pairs = pairs.withColumn("missed", missed).drop("bucket")
    if with_carrier_years:
        years = tagged.filter(F.col("kind") == "dep").select("carrier", "year").distinct()
        return pairs, years
    return pairs


def connection_counts(
    movements: DataFrame, min_gap: int = MIN_GAP, max_gap: int = MAX_GAP, same_year: bool = True,
    reverse: bool = False, by: tuple[str, ...] = (),
) -> tuple[DataFrame, DataFrame]:
    """Connecting minutes instead of connecting flights, and the distinct
    (carrier, year) of the flights.

    Movements of one carrier, airport, year and kind with the same scheduled
    and actual minute are counted first, so the pairs grow with the minutes
    of the calendar and not with the square of the traffic.  The rows are
    those of :func:`connection_pairs` with ``connections``, the number of
    flight pairs that each stands for.  ``by`` names more movement columns
    to tell apart."""
    minutes = ["kind", "carrier", "airport", "airport_code", "year", "scheduled", "actual", *by]
    counted = movements.groupBy(*minutes).agg(F.count(F.lit(1)).alias("n"))
    legs = ["year", "airport_code", "scheduled", "actual", "n", *by]
    pairs, years = connection_pairs(
        counted, min_gap, max_gap, same_year=same_year, reverse=reverse, with_carrier_years=True, leg_columns=legs
    )
    return pairs.withColumn("connections", F.col("first_n") * F.col("second_n")), years


def _sums() -> list[Column]:
    missed = F.when(F.col("missed"), F.col("connections")).otherwise(0)
    return [F.sum(missed).alias("missed"), F.sum("connections").alias("connections")]


def flight_connections(movements: DataFrame, min_gap: int = MIN_GAP, max_gap: int = MAX_GAP) -> DataFrame:
    """Arrival-to-departure connections with the same year field."""
    pairs = connection_pairs(movements, min_gap, max_gap, same_year=True)
    return pairs.select(
        "carrier",
        "year",
        "airport",
        F.col("first_file").alias("arr_file"),
        F.col("first_line_no").alias("arr_line_no"),
        F.col("second_file").alias("dep_file"),
        F.col("second_line_no").alias("dep_line_no"),
        F.col("first_scheduled").alias("arr_scheduled"),
        F.col("second_scheduled").alias("dep_scheduled"),
        "missed",
    )


def missed_by_carrier(
    movements: DataFrame,
    min_gap: int = MIN_GAP,
    max_gap: int = MAX_GAP,
    reverse: bool = False,
) -> DataFrame:
    """Connections and missed connections per carrier and year, summed over
    airports.  A carrier-year with flights but no connection reports 0, 0.

    Pairs of minutes are counted, never pairs of flights."""
    pairs, years = connection_counts(movements, min_gap, max_gap, reverse=reverse)
    counts = pairs.groupBy("carrier", "year").agg(*_sums())
    on = [F.col("cy.carrier") == F.col("c.carrier"), F.col("cy.year").eqNullSafe(F.col("c.year"))]
    return (
        years.alias("cy")
        .join(counts.alias("c"), on, "left")
        .select(
            F.col("cy.carrier").alias("carrier"),
            F.col("cy.year").alias("year"),
            F.coalesce(F.col("c.missed"), F.lit(0)).cast("bigint").alias("missed"),
            F.coalesce(F.col("c.connections"), F.lit(0)).cast("bigint").alias("connections"),
        )
    )


def missed_by_airport(movements: DataFrame, min_gap: int = MIN_GAP, max_gap: int = MAX_GAP) -> DataFrame:
    """Missed connections per carrier, arrival airport code and calendar
    year of the arrival's scheduled instant; connections may cross years.
    Groups without a missed connection are omitted."""
    pairs, _ = connection_counts(movements, min_gap, max_gap, same_year=False)
    arrival_year = F.year(F.date_from_unix_date(F.floor(F.col("first_scheduled") / MINUTES_PER_DAY).cast("int")))
    return (
        pairs.filter(F.col("missed"))
        .groupBy("carrier", F.col("first_airport_code").alias("airport"), arrival_year.alias("year"))
        .agg(F.sum("connections").alias("missed"))
    )


def hub_connection_counts(movements: DataFrame, min_gap: int = MIN_GAP, max_gap: int = MAX_GAP) -> DataFrame:
    """Connections and missed connections per arrival airport and local hour
    of the scheduled arrival, with the missed share: where and when in the
    day connections are lost.  Connections may cross years."""
    pairs, _ = connection_counts(movements, min_gap, max_gap, same_year=False)
    hour = F.floor(F.pmod(F.col("first_scheduled"), F.lit(MINUTES_PER_DAY)) / 60).cast("int")
    counts = pairs.groupBy(F.col("first_airport_code").alias("airport"), hour.alias("hour")).agg(*_sums())
    return counts.select("airport", "hour", "connections", "missed", (F.col("missed") / F.col("connections")).alias("missed_share"))


MOVEMENT_ORDER = ["carrier", "year", "airport", "kind", "scheduled", "actual"]


def airport_movement_log(movements: DataFrame) -> DataFrame:
    """Movements clustered by (carrier, year, airport) and ordered by kind
    and time: the grouped departure and arrival lists of each key, kept as
    consecutive sorted rows instead of arrays.

    Range partitioning on the full sort key splits a busy key across several
    partitions, so no task holds a whole hub-year."""
    ordered = movements.repartitionByRange(*MOVEMENT_ORDER)
    return ordered.sortWithinPartitions(*MOVEMENT_ORDER).select(
        "carrier", "year", "airport", "kind", "scheduled", "actual", "file", "line_no"
    )


def carrier_on_time_ranking(valid: DataFrame, late_minutes: int = 15) -> DataFrame:
    """Carriers (two-character codes, as in the connection and model jobs)
    ranked per year by the share of flown flights that arrived less than
    ``late_minutes`` late; cancellations are counted apart and flights
    without an arrival delay count as flown but not on time.  The
    per-(carrier, year) counts are partially aggregated; the ranking window
    only sees one row per carrier and year."""
    cancelled = F.coalesce(F.col("cancelled") == 1, F.lit(False))
    on_time = ~cancelled & F.coalesce(F.col("arr_delay") < late_minutes, F.lit(False))
    counts = valid.filter(F.length("carrier") == 2).groupBy("year", "carrier").agg(
        F.count_if(~cancelled).alias("flown"),
        F.count_if(cancelled).alias("cancelled"),
        F.count_if(on_time).alias("on_time"),
    )
    share = F.when(F.col("flown") > 0, F.col("on_time") / F.col("flown"))
    order = Window.partitionBy("year").orderBy(F.desc_nulls_last("on_time_share"), "carrier")
    return counts.withColumn("on_time_share", share).select(
        "year", F.row_number().over(order).alias("rank"), "carrier", "flown", "cancelled", "on_time", "on_time_share"
    )


def carrier_year_scorecard(valid: DataFrame, by_carrier: DataFrame) -> DataFrame:
    """Flights, cancellations, arrival delays, mean fare and connection
    counts per carrier and year of the valid flights."""
    from tarmac.operators.fares import is_fare_row

    cancelled = F.coalesce(F.col("cancelled") == 1, F.lit(False))
    stats = valid.groupBy("carrier", "year").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(cancelled).alias("cancelled"),
        F.count_if(~cancelled & F.coalesce(F.col("arr_delay") > 0, F.lit(False))).alias("delayed"),
        F.avg(F.when(is_fare_row(), F.col("avg_ticket_price"))).alias("mean_price"),
    )
    on = [F.col("s.carrier") == F.col("m.carrier"), F.col("s.year").eqNullSafe(F.col("m.year"))]
    return (
        stats.alias("s")
        .join(by_carrier.alias("m"), on, "left")
        .select(
            F.col("s.carrier").alias("carrier"),
            F.col("s.year").alias("year"),
            "flights",
            "cancelled",
            "delayed",
            "mean_price",
            F.coalesce(F.col("m.connections"), F.lit(0)).cast("bigint").alias("connections"),
            F.coalesce(F.col("m.missed"), F.lit(0)).cast("bigint").alias("missed"),
        )
    )


def missed_connection_rebooking(timeline: DataFrame, min_gap: int = MIN_GAP, max_gap: int = MAX_GAP) -> DataFrame:
    """How long travellers who miss a connection wait, per carrier and year.

    They take the carrier's next departure to the same destination that
    leaves ``min_gap`` minutes or more after they arrived; the wait counts
    from the missed flight's actual departure.  ``rebooked`` counts those who
    find such a flight, ``mean_wait`` is null when nobody does.

    Missed connections and departures are counted per minute first, so what
    one carrier and route brings together is bounded by the calendar."""
    route = ["carrier", "airport", "dest_airport_id"]
    pairs, _ = connection_counts(flight_movements(timeline, ("dest_airport_id",)), min_gap, max_gap, by=("dest_airport_id",))
    late = (
        pairs.filter("missed")
        .select("carrier", "year", "airport", F.col("second_dest_airport_id").alias("dest_airport_id"),
                (F.col("first_actual") + min_gap).alias("minute"), "second_actual", "connections")
        .groupBy(*route, "year", "minute")
        .agg(F.sum("connections").alias("missed"), F.sum(F.col("connections") * F.col("second_actual")).alias("left_at"))
        .withColumn("departure", F.lit(None).cast("bigint"))
    )
    departures = (
        timeline.filter("actual_dep is not null")
        .select("carrier", F.col("origin_airport_id").alias("airport"), "dest_airport_id", F.col("actual_dep").alias("minute"))
        .distinct()
        .withColumn("departure", F.col("minute"))
    )
    # From the latest minute back, the smallest departure so far is the next one.
    following = F.min("departure").over(Window.partitionBy(*route).orderBy(F.desc("minute")))
    waits = late.unionByName(departures, allowMissingColumns=True).withColumn("next", following).filter("missed is not null")
    found = F.col("next").isNotNull()
    rebooked = F.sum(F.when(found, F.col("missed")).otherwise(0))
    waited = F.sum(F.when(found, F.col("missed") * F.col("next") - F.col("left_at")))
    return waits.groupBy("carrier", "year").agg(
        F.sum("missed").alias("missed"), rebooked.alias("rebooked"), F.try_divide(waited, rebooked).alias("mean_wait")
    )


def aircraft_delay_carryover(timeline: DataFrame, max_ground: int = MINUTES_PER_DAY) -> DataFrame:
    """How often aircraft carry a late landing on into a late departure, per
    carrier and year of the departure.

    A flight's feeder is the last other flight that was due to bring its
    aircraft (``tail_num``) to the airport, up to ``max_ground`` minutes
    before; of several due at once, the one that landed last.

    Landings and departures are counted per minute first, then one window in
    order of time shows each departure the last landing before it."""
    flights = timeline.filter(F.col("tail_num") != "")
    is_late = lambda planned, actual: F.coalesce(F.col(actual) > F.col(planned), F.lit(False))
    arrival = F.struct(F.col("sched_arr").alias("due"), F.col("actual_arr").alias("landed"))
    landings = (
        flights.filter("sched_arr is not null")
        .groupBy("tail_num", F.col("dest_airport_id").alias("airport"), arrival.alias("arrival"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    before = F.lag("arrival").over(Window.partitionBy("tail_num", "airport").orderBy("arrival"))
    landings = landings.select(
        "tail_num", "airport", F.col("arrival.due").alias("minute"), F.lit(0).alias("leaves"), "arrival", F.struct("arrival", "n", before.alias("before")).alias("last")
    )
    # A flight back to its own airport must not be taken for its own feeder.
    own = F.when(F.col("origin_airport_id") == F.col("dest_airport_id"), arrival)
    departures = (
        flights.groupBy(
            "tail_num", F.col("origin_airport_id").alias("airport"), F.col("sched_dep").alias("minute"), "carrier", "year",
            is_late("sched_dep", "actual_dep").alias("late_out"), own.alias("own"),
        )
        .agg(F.count(F.lit(1)).alias("flights"))
        .withColumn("leaves", F.lit(1))
    )
    so_far = Window.partitionBy("tail_num", "airport").orderBy("minute", "leaves", "arrival").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = landings.unionByName(departures, allowMissingColumns=True).withColumn("last", F.last("last", ignorenulls=True).over(so_far)).filter("leaves = 1")
    itself = F.coalesce((F.col("own") == F.col("last.arrival")) & (F.col("last.n") == 1), F.lit(False))
    fed = joined.withColumn("feeder", F.when(itself, F.col("last.before")).otherwise(F.col("last.arrival")))
    turned = F.coalesce(F.col("minute") - F.col("feeder.due") <= max_ground, F.lit(False))
    late_in = turned & is_late("feeder.due", "feeder.landed")
    total = lambda condition: F.sum(F.when(condition, F.col("flights")).otherwise(0))
    return fed.groupBy("carrier", "year").agg(
        F.sum("flights").alias("flights"),
        total(turned).alias("turnarounds"),
        total(late_in).alias("late_in"),
        total(late_in & F.col("late_out")).alias("late_in_late_out"),
        total(turned & ~late_in & F.col("late_out")).alias("on_time_in_late_out"),
    )
