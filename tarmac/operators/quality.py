"""Validation of on-time records.

A record is kept when it is self-consistent: the schedule is complete and its
implied time-zone offset is whole hours, the airport identifiers are positive
integers, the location names are present, the actual times imply the same
offset as the schedule, and the arrival-delay fields agree with each other.
Cancelled flights skip the last two checks and pass.

All rules are column expressions over the text columns produced by
:func:`tarmac.sources.flights.ingest_flight_records`, so validation is one
narrow projection: no shuffle, no Python.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.parsing import (
    clock_diff,
    is_decimal,
    is_integer,
    iso_date,
    non_empty,
    strict_double,
    strict_int,
)
from tarmac.sources.flights import ON_TIME_WIDTH, split_records

# Rule names, in the order they are checked.
RULES = ["schedule", "airport_ids", "locations", "actual_times", "delays"]

AIRPORT_ID_COLUMNS = [
    f"{end}_{name}"
    for end in ("origin", "dest")
    for name in ("airport_id", "airport_seq_id", "city_market_id", "state_fips", "wac")
]
LOCATION_COLUMNS = [
    f"{end}{name}" for end in ("origin", "dest") for name in ("", "_city_name", "_state_abr", "_state_name")
]

# Typed output of a valid record.
VALID_COLUMNS = [
    ("file", None),
    ("line_no", None),
    ("year", "int"),
    ("month", "int"),
    ("day_of_month", "int"),
    ("day_of_week", "int"),
    ("fl_date", "date"),
    ("carrier", None),
    ("fl_num", None),
    ("origin_airport_id", "int"),
    ("origin", None),
    ("dest_airport_id", "int"),
    ("dest", None),
    ("crs_dep_time", None),
    ("dep_time", None),
    ("crs_arr_time", None),
    ("arr_time", None),
    ("dep_delay", "double"),
    ("arr_delay", "double"),
    ("cancelled", "int"),
    ("crs_elapsed_time", "int"),
    ("actual_elapsed_time", "int"),
    ("distance", "double"),
    ("distance_group", "int"),
    ("avg_ticket_price", "double"),
]


def _all(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds)


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _scheduled_time_ok(c: str) -> Column:
    return non_empty(c) & (F.col(c) != "0")


# Typed helper columns computed once per record (prefixed to avoid clashes).
_INT_FIELDS = [name for name, kind in VALID_COLUMNS if kind == "int"] + [
    c for c in AIRPORT_ID_COLUMNS if c not in ("origin_airport_id", "dest_airport_id")
]
_DOUBLE_FIELDS = [name for name, kind in VALID_COLUMNS if kind == "double"] + [
    "arr_delay_minutes",
    "arr_del15",
]


def _t(name: str) -> Column:
    return F.col(f"t_{name}")


def with_typed_values(records: DataFrame) -> DataFrame:
    """Add the typed value of every field the rules use, plus both clock
    differences, as ``t_*`` columns.

    Numbers of one kind are parsed by one expression over an array, which
    keeps the code that Spark generates small enough for the JVM to compile.
    The columns come from a one-row generator, so each is computed once per
    record and the rules below stay small expressions over plain columns
    (the optimizer would otherwise copy every parse into every rule)."""
    parsed = records.select(
        "*",
        F.transform(F.array(*_INT_FIELDS), strict_int).alias("ints"),
        F.transform(F.array(*_DOUBLE_FIELDS), strict_double).alias("doubles"),
        iso_date("fl_date").alias("date"),
        clock_diff("crs_arr_time", "crs_dep_time").alias("crs_diff"),
        clock_diff("arr_time", "dep_time").alias("actual_diff"),
    )
    typed = [F.get("ints", F.lit(k)).alias(f"t_{c}") for k, c in enumerate(_INT_FIELDS)]
    typed += [F.get("doubles", F.lit(k)).alias(f"t_{c}") for k, c in enumerate(_DOUBLE_FIELDS)]
    typed += [F.col("date").alias("t_fl_date"), F.col("crs_diff").alias("t_crs_diff"), F.col("actual_diff").alias("t_actual_diff")]
    return parsed.select(*records.columns, F.inline(F.array(F.struct(*typed))))


def rule_checks() -> dict[str, Column]:
    """One boolean column expression per rule over :func:`with_typed_values`
    output; each is never NULL."""
    tz = _t("crs_diff") - _t("crs_elapsed_time")
    is_cancelled = _true(_t("cancelled") == 1)
    delay, minutes, flag = _t("arr_delay"), _t("arr_delay_minutes"), _t("arr_del15")
    return {
        "schedule": _true(
            _scheduled_time_ok("crs_dep_time")
            & _scheduled_time_ok("crs_arr_time")
            & _t("crs_elapsed_time").isNotNull()
            & (tz % 60 == 0)
        ),
        "airport_ids": _true(_all([_t(c) > 0 for c in AIRPORT_ID_COLUMNS])),
        "locations": _all([non_empty(c) for c in LOCATION_COLUMNS]),
        "actual_times": _true(
            _t("cancelled").isNotNull()
            & (
                is_cancelled
                | (
                    _t("actual_elapsed_time").isNotNull()
                    & (_t("actual_diff") - _t("actual_elapsed_time") == tz)
                )
            )
        ),
        "delays": is_cancelled
        | _true(
            delay.isNotNull()
            & minutes.isNotNull()
            & flag.isNotNull()
            & ((delay <= 0) | (minutes == delay))
            & ((delay >= 0) | (minutes == 0))
            & ((minutes <= 15) | (flag == 1))
        ),
    }


def is_valid() -> Column:
    """True when a record passes every rule."""
    return _all(list(rule_checks().values()))


def first_failed_rule() -> Column:
    """Name of the first rule a record fails, or ``'valid'``."""
    checks = rule_checks()
    out = F.lit("valid")
    for name in reversed(RULES):
        out = F.when(~checks[name], F.lit(name)).otherwise(out)
    return out


def typed_projection() -> list[Column]:
    """The typed valid-flight columns from :func:`with_typed_values` output."""
    return [F.col(name) if kind is None else _t(name).alias(name) for name, kind in VALID_COLUMNS]


def validate_flights(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Self-consistent records as typed columns (cancelled flights pass), with
    the text columns named in ``keep``."""
    return with_typed_values(records).filter(is_valid()).select(*typed_projection(), *keep)


def classify_lines(flight_lines: DataFrame, width: int = ON_TIME_WIDTH) -> DataFrame:
    """Every raw line with its outcome: ``'width'`` for a wrong field count,
    else the first failed rule (file headers fail ``'schedule'``), else
    ``'valid'``.  Lines are never dropped, so outcomes partition the input."""
    named = with_typed_values(split_records(flight_lines, ["file", "line_no"]))
    outcome = F.when(F.col("width") != width, F.lit("width")).otherwise(first_failed_rule())
    return named.withColumn("rule", outcome)


def rule_failure_counts(flight_lines: DataFrame, width: int = ON_TIME_WIDTH) -> DataFrame:
    """Line counts by outcome (see :func:`classify_lines`)."""
    return classify_lines(flight_lines, width).groupBy("rule").agg(F.count(F.lit(1)).alias("n"))


def stage_counts(flight_lines: DataFrame, width: int = ON_TIME_WIDTH) -> DataFrame:
    """Lines surviving each ingest stage: read, right width, valid.

    One pass and one global aggregate; the stages are unpivoted afterwards.
    File headers have the right width but are never valid.
    """
    named = with_typed_values(split_records(flight_lines, []))
    right_width = F.col("width") == width
    header = _true(F.col("year") == "Year")
    counts = named.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(right_width).alias("right_width"),
        F.count_if(right_width & ~header & is_valid()).alias("valid"),
    )
    return counts.select(
        F.inline(
            F.array(
                F.struct(F.lit("lines").alias("stage"), F.col("lines").alias("n")),
                F.struct(F.lit("right_width").alias("stage"), F.col("right_width").alias("n")),
                F.struct(F.lit("valid").alias("stage"), F.col("valid").alias("n")),
            )
        )
    )


def connectable_flights(valid: DataFrame) -> DataFrame:
    """Valid flights usable for connections: flown, two-character carrier,
    a real ``yyyy-mm-dd`` date, actual clock times of 3 or 4 digits and a
    decimal departure delay.  Cancelled flights without actual times drop."""

    def clock_ok(c: str) -> Column:
        return F.length(c).isin(3, 4) & is_integer(c)

    return valid.filter(
        _true(
            (F.length("carrier") == 2)
            & F.col("fl_date").isNotNull()
            & clock_ok("dep_time")
            & clock_ok("arr_time")
            & F.col("dep_delay").isNotNull()
        )
    )


def model_ready_flights(records: DataFrame, max_month: int = 12) -> DataFrame:
    """Records usable for delay models, checked independently of validation.

    ``max_month`` caps the month (12 keeps the whole year)."""
    month = strict_int("month")
    dow = strict_int("day_of_week")
    cond = _true(
        is_integer("year")
        & is_integer("day_of_month")
        & is_integer("day_of_week")
        & month.between(1, max_month)
        & dow.between(1, 7)
        & (F.length("carrier") == 2)
        & (strict_int("origin_airport_id") > 0)
        & (strict_int("dest_airport_id") > 0)
        & _scheduled_time_ok("crs_dep_time")
        & (strict_int("distance_group") >= 0)
        & is_decimal("arr_delay")
    )
    return records.filter(cond).select(
        "file",
        "line_no",
        strict_int("year").alias("year"),
        month.alias("month"),
        strict_int("day_of_month").alias("day_of_month"),
        dow.alias("day_of_week"),
        "carrier",
        strict_int("origin_airport_id").alias("origin_airport_id"),
        strict_int("dest_airport_id").alias("dest_airport_id"),
        "crs_dep_time",
        strict_int("distance_group").alias("distance_group"),
        strict_double("arr_delay").alias("arr_delay"),
    )


def clock_offsets(records: DataFrame) -> DataFrame:
    """Scheduled and actual clock differences and implied zone offsets."""
    crs_diff = clock_diff("crs_arr_time", "crs_dep_time")
    actual_diff = clock_diff("arr_time", "dep_time")
    return records.select(
        "file",
        "line_no",
        crs_diff.alias("crs_diff"),
        actual_diff.alias("actual_diff"),
        (crs_diff - strict_int("crs_elapsed_time")).alias("crs_tz"),
        (actual_diff - strict_int("actual_elapsed_time")).alias("actual_tz"),
    )


FLIGHT_IDENTITY = ["carrier", "fl_num", "fl_date", "crs_dep_time", "origin_airport_id", "dest_airport_id"]


def current_flights(valid: DataFrame) -> DataFrame:
    """One record per flight, the one delivered last (largest ``file``, then
    ``line_no``), and ``deliveries``, how many valid records the flight has.
    Nulls in the identifying columns equal each other."""
    flight = Window.partitionBy(*FLIGHT_IDENTITY)
    place = F.row_number().over(flight.orderBy(F.desc("file"), F.desc("line_no")))
    placed = valid.select("*", F.count(F.lit(1)).over(flight).alias("deliveries"), place.alias("place"))
    return placed.filter("place = 1").drop("place")
