"""Flight jobs: ingest, validation, fares, fare models and connections.

Every function takes a Spark session and the folder holding the tables
(``flight_lines.parquet`` among them) and returns a DataFrame.  Jobs whose
purpose includes output files write them under a fresh folder of the
shared job folder (see :mod:`tarmac.session`) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import connections as conn
from tarmac.operators import fares
from tarmac.operators import itineraries
from tarmac.operators import quality
from tarmac.operators.delays import SCORING_OFFSET
from tarmac.session import checkpointed, read_table, run_dir, stored
from tarmac.sources import flights as src
from tarmac.sources.results import read_tsv, write_records, write_tsv
from tarmac.sources.text_files import scan_lines

# Column order of the monthly fare result files: carrier, price, month, total.
MONTHLY_FILE_SCHEMA = "carrier STRING, mean_price DOUBLE, month INT, total_flights BIGINT"


def flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_lines")


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed 110-field records, headers removed, as named text columns."""
    return src.ingest_flight_records(flight_lines(spark, data_dir))


def valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, typed flights."""
    return quality.validate_flights(records(spark, data_dir))


def movements(spark: SparkSession, data_dir: str) -> DataFrame:
    timeline = conn.flight_timeline(quality.connectable_flights(valid(spark, data_dir)))
    return conn.flight_movements(timeline)


# ---------------------------------------------------------------- ingest


def ingest_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw lines into named text columns and store them as a table.

    Next to the records the job stores a one-row table with the number of
    lines read and the number rejected for their width."""
    out = run_dir(spark, "ingest_flight_records")
    lines = flight_lines(spark, data_dir)
    src.ingest_flight_records(lines).write.parquet(f"{out}/records")
    src.width_counts(lines).write.parquet(f"{out}/width_counts")
    return spark.read.parquet(f"{out}/records")


def store_validated(lines: DataFrame, path: str) -> None:
    """Validate every line once and write two tables from that one pass:
    ``valid`` (typed flights) and ``quarantine`` (file, line_no and the
    first failed rule of every other line).  ``is_record`` tells lines of the
    right width from headers and broken ones."""
    classified = quality.classify_lines(lines)
    status = F.when(F.col("rule") == "valid", F.lit("valid")).otherwise(F.lit("rejected"))
    is_header = F.coalesce(F.col("year") == src.HEADER_FIRST_FIELD, F.lit(False))
    typed = [
        F.when(F.col("status") == "valid", c).alias(name)
        for c, (name, _) in zip(quality.typed_projection(), quality.VALID_COLUMNS)
        if name not in ("file", "line_no")
    ]
    (
        classified.withColumn("status", status)
        .select("status", "file", "line_no", "rule", ((F.col("rule") != "width") & ~is_header).alias("is_record"), *typed)
        .write.partitionBy("status")
        .parquet(path)
    )


def validate_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, typed flights, stored next to a table of the rejected lines."""
    out = run_dir(spark, "validate_flights")
    store_validated(flight_lines(spark, data_dir), out)
    names = [name for name, _ in quality.VALID_COLUMNS]
    return spark.read.parquet(out).filter(F.col("status") == "valid").select(*names)


def load_flight_files(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load raw on-time text files (plain or gzip; a file, folder or glob) and
    report per file what arrived and what is usable.

    Writes two tables under ``target``: ``flight_lines.parquet``, the numbered
    lines, which makes ``target`` a data folder for every flight job, and
    ``validated``, the typed valid flights and the rejected lines."""
    scan_lines(spark, source).write.parquet(f"{target}/flight_lines.parquet")
    store_validated(flight_lines(spark, target), f"{target}/validated")
    return (
        spark.read.parquet(f"{target}/validated")
        .groupBy("file")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if("is_record").alias("records"),
            F.count_if(F.col("status") == "valid").alias("valid"),
            F.min("fl_date").alias("first_date"),
            F.max("fl_date").alias("last_date"),
        )
    )


def flight_rule_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts by outcome: wrong width, first failed rule, or valid."""
    return quality.rule_failure_counts(flight_lines(spark, data_dir))


def flight_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every position of the raw records holds: name, filled values, numbers and their range."""
    return src.field_profile(flight_lines(spark, data_dir))


def ingest_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines read, lines of the right width, valid records."""
    return quality.stage_counts(flight_lines(spark, data_dir))


def connectable_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid flights that flew, with a two-letter carrier, a real date and actual clock times."""
    return quality.connectable_flights(valid(spark, data_dir))


def flight_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled and actual clock differences and implied time-zone offsets per record."""
    return quality.clock_offsets(records(spark, data_dir))


def model_ready_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records usable for delay models, checked independently of the validation."""
    return quality.model_ready_flights(records(spark, data_dir))


def planned_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The safest one-stop connection of flights not yet flown, per origin,
    destination and day, judged by how late past flights arrived."""
    scheduled = src.split_records(read_table(spark, data_dir, "scoring_lines"), ["file", "line_no"], offset=SCORING_OFFSET)
    return itineraries.planned_itineraries(itineraries.planned_flights(scheduled), movements(spark, data_dir))


# ----------------------------------------------------------------- fares


def monthly_mean_fares_to(spark: SparkSession, data_dir: str, path: str) -> str:
    """Write the monthly mean fares as tab-separated part files sorted by
    carrier (columns carrier, mean price, month, total flights)."""
    result = fares.monthly_mean_fares(valid(spark, data_dir))
    return write_tsv(
        result.select("carrier", "mean_price", "month", "total_flights"), path, ["carrier", "month"]
    )


def monthly_mean_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per active carrier and month (all years pooled) with the
    carrier's fare-row total; written as tab-separated part files."""
    path = monthly_mean_fares_to(spark, data_dir, run_dir(spark, "monthly_mean_fares"))
    return read_tsv(spark, path, MONTHLY_FILE_SCHEMA).select(
        "carrier", "month", "mean_price", "total_flights"
    )


def reload_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly mean fare job, then read all its part files back."""
    path = monthly_mean_fares_to(spark, data_dir, run_dir(spark, "monthly_mean_fares"))
    return read_tsv(spark, path, MONTHLY_FILE_SCHEMA).select(
        "carrier", "month", "mean_price", "total_flights"
    )


def monthly_median_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median price per active carrier and month."""
    return fares.monthly_median_fares(valid(spark, data_dir))


def monthly_upper_median_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper median (sorted value at position n/2) per active carrier and month."""
    return fares.monthly_upper_median_fares(valid(spark, data_dir))


def approx_monthly_median_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median from a mergeable quantile sketch, with bounded rank error."""
    return fares.approx_monthly_median_fares(valid(spark, data_dir))


def busiest_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten active carriers with most fare rows, ranked."""
    return fares.busiest_carriers(valid(spark, data_dir))


def top_carrier_fare_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fare report's input: write the monthly series, read the result
    files back as one table and keep the ten busiest carriers."""
    path = monthly_mean_fares_to(spark, data_dir, run_dir(spark, "monthly_mean_fares"))
    monthly = read_tsv(spark, path, MONTHLY_FILE_SCHEMA).select(
        "carrier", "month", "mean_price", "total_flights"
    )
    top = monthly.select("carrier", "total_flights").distinct()
    top = top.orderBy(F.desc("total_flights"), "carrier").limit(10)
    return fares.top_carrier_series(monthly, top)


def fare_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both the active carriers and the history rows come from the valid
    flights, which are parsed once and checkpointed for the two reads."""
    needed = ["file", "line_no", "carrier", "year", "avg_ticket_price", "actual_elapsed_time", "distance"]
    return fares.fare_history(checkpointed(valid(spark, data_dir).select(*needed)))


def fare_model_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares price models per carrier on distance and on elapsed time
    (n, slope, intercept, r2)."""
    return fares.model_fits(fares.fit_statistics_from_valid(valid(spark, data_dir)))


def joint_fare_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price per carrier fitted to distance and elapsed time together: what a
    mile and a minute each add."""
    return fares.joint_fare_fits(fares.carrier_moments(valid(spark, data_dir)))


def fare_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted price with a 95% prediction interval at 100, 500 and 1000 miles."""
    return fares.predictions(fares.fit_statistics_from_valid(valid(spark, data_dir)))


def cheapest_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier with the lowest summed fitted price of the distance model."""
    return fares.cheapest_carrier(fare_model_fits(spark, data_dir), "distance")


def cheapest_carrier_by_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same ranking with the elapsed-time model."""
    return fares.cheapest_carrier(fare_model_fits(spark, data_dir), "elapsed")


def compare_fare_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean slope and unexplained variance per predictor, and which explains price better."""
    return fares.compare_predictors(fare_model_fits(spark, data_dir))


# ----------------------------------------------------------- connections


def flight_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled and actual departure and arrival as local minutes since 1970."""
    return conn.flight_timeline(quality.connectable_flights(valid(spark, data_dir)))


def flight_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flight as a departure at its origin and an arrival at its destination."""
    return movements(spark, data_dir)


def flight_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every same-carrier arrival-departure pair 30-360 minutes apart at one
    airport, with its missed flag."""
    return conn.flight_connections(movements(spark, data_dir))


def missed_connections_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections and missed connections per carrier and year (0, 0 when none)."""
    return conn.missed_by_carrier(movements(spark, data_dir))


def missed_connections_reversed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same counts with departures followed by arrivals."""
    return conn.missed_by_carrier(movements(spark, data_dir), reverse=True)


def missed_connections_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missed connections per carrier, airport and year and write them
    as tab-separated files (carrier, airport, year, missed)."""
    path = run_dir(spark, "missed_connections_by_airport")
    result = conn.missed_by_airport(movements(spark, data_dir))
    write_tsv(result, path, ["carrier", "airport", "year"])
    return read_tsv(spark, path, "carrier STRING, airport STRING, year INT, missed BIGINT")


def carrier_year_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and connection counts are two branches over the valid
    flights, which are parsed once and checkpointed for both."""
    v = checkpointed(valid(spark, data_dir))
    timeline = conn.flight_timeline(quality.connectable_flights(v))
    by_carrier = conn.missed_by_carrier(conn.flight_movements(timeline))
    return conn.carrier_year_scorecard(v, by_carrier)


def airport_movement_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every carrier's departures and arrivals per year and airport as
    a table sorted by key and time, and return it.

    Sorting reads its input twice, first to find the ranges, so the movements
    are written once before."""
    path = run_dir(spark, "airport_movement_log")
    conn.airport_movement_log(stored(movements(spark, data_dir), "airport_movements")).write.parquet(path)
    return spark.read.parquet(path)


def hub_connection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections, missed connections and missed share per arrival airport and hour."""
    return conn.hub_connection_counts(movements(spark, data_dir))


def carrier_on_time_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers ranked per year by their share of on-time arrivals."""
    return conn.carrier_on_time_ranking(valid(spark, data_dir))


def carrier_route_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's share of the flights on every route and year."""
    return fares.carrier_route_share(valid(spark, data_dir))


def route_service_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each carrier began, interrupted and ended its service on every route."""
    return fares.route_service_periods(valid(spark, data_dir))


def fare_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean fares that late records changed, before and after."""
    return fares.fare_restatements(valid(spark, data_dir))


def route_fare_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare per route and year with the change from the year before."""
    return fares.route_fare_trend(valid(spark, data_dir))


def current_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record delivered last of every flight, with its number of deliveries."""
    return quality.current_flights(valid(spark, data_dir))


def connection_record_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write missed and total connections per carrier and year as text lines
    ``((carrier,year),(missed,connections))`` and return the lines written."""
    counts = conn.missed_by_carrier(movements(spark, data_dir)).select("carrier", "year", "missed", "connections")
    path = write_records(counts, run_dir(spark, "connection_record_lines"), split=2)
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))


def missed_connection_rebooking(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long the carrier's next flight to the same destination lets
    travellers wait who missed a connection, per carrier and year."""
    return conn.missed_connection_rebooking(checkpointed(flight_timeline(spark, data_dir)))


def aircraft_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flight timeline with the aircraft's tail number."""
    rows = src.ingest_flight_records(flight_lines(spark, data_dir), more=("tail_num",))
    return conn.flight_timeline(quality.connectable_flights(quality.validate_flights(rows, ("tail_num",))), ("tail_num",))


def aircraft_delay_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a late landing is followed by a late departure of the same
    aircraft, per carrier and year.  Landings and departures are two branches
    over the timeline, which is written once for both."""
    used = ["tail_num", "carrier", "year", "origin_airport_id", "dest_airport_id", "sched_dep", "actual_dep", "sched_arr", "actual_arr"]
    return conn.aircraft_delay_carryover(stored(aircraft_timeline(spark, data_dir).select(*used), "aircraft_timeline"))
