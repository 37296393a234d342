"""Raw on-time records: CSV lines to named text columns.

Each input row carries one quoted CSV record in ``line`` together with the
``file`` it came from and its 1-based ``line_no``.  Spark's CSV reader splits
records of the expected width.  It does not say how many fields any other line
has, so those few go through a regular expression (standard CSV: comma
separator, double-quote quoting, a doubled quote inside quotes is one quote).
An unterminated quote runs to the end of the line, which is how cut-short
records are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One CSV field per match, applied to the line with a comma put in front so
# that every field starts with a separator and no match is empty: a quoted
# field (doubled quotes allowed, possibly unterminated at the end of the
# line) or an unquoted run without commas.  Possessive quantifiers keep the
# Java regex engine from recursing per character on long quoted texts; \z is
# the very end of the text.
CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+(?:"|\z)|[^,]*+)'

# Number of fields in a well-formed on-time record.
ON_TIME_WIDTH = 110

# Positions of the on-time layout that the jobs read (0-based).
ON_TIME_POSITIONS = {
    "year": 0,
    "month": 2,
    "day_of_month": 3,
    "day_of_week": 4,
    "fl_date": 5,
    "carrier": 6,
    "fl_num": 10,
    "origin_airport_id": 11,
    "origin_airport_seq_id": 12,
    "origin_city_market_id": 13,
    "origin": 14,
    "origin_city_name": 15,
    "origin_state_abr": 16,
    "origin_state_fips": 17,
    "origin_state_name": 18,
    "origin_wac": 19,
    "dest_airport_id": 20,
    "dest_airport_seq_id": 21,
    "dest_city_market_id": 22,
    "dest": 23,
    "dest_city_name": 24,
    "dest_state_abr": 25,
    "dest_state_fips": 26,
    "dest_state_name": 27,
    "dest_wac": 28,
    "crs_dep_time": 29,
    "dep_time": 30,
    "dep_delay": 31,
    "crs_arr_time": 40,
    "arr_time": 41,
    "arr_delay": 42,
    "arr_delay_minutes": 43,
    "arr_del15": 44,
    "cancelled": 47,
    "crs_elapsed_time": 50,
    "actual_elapsed_time": 51,
    "distance": 54,
    "distance_group": 55,
    "avg_ticket_price": 109,
}

# Further positions, read only by jobs that name them.
MORE_POSITIONS = {"tail_num": 9}

# Text of field 0 on the header line that starts every on-time file.
HEADER_FIRST_FIELD = "Year"


def csv_fields(line) -> Column:
    """Array of the raw field tokens of a CSV line, quotes still in place."""
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD_PATTERN), 1)


def unquote(token: Column) -> Column:
    """Field text of a raw token: surrounding quotes removed, doubled quotes
    collapsed.  An unterminated quoted token loses only its opening quote."""
    return F.when(
        token.startswith(F.lit('"')), F.regexp_replace(token, r'^"|"\z|"(")', "$1")
    ).otherwise(token)


def field(fields: Column, position: int) -> Column:
    """Unquoted text of the field at a 0-based position, NULL past the end."""
    return unquote(F.get(fields, position))


def split_records(lines: DataFrame, keep: list[str], offset: int = 0, names=None) -> DataFrame:
    """Split each line once into ``width`` and the named on-time columns.

    ``names`` limits the columns; ``offset`` shifts every position, for layouts
    with extra leading fields.  The one-row generator keeps the optimizer from
    copying the split into each rule that later filters on a field.
    """
    positions = ON_TIME_POSITIONS | MORE_POSITIONS
    wanted = {name: positions[name] + offset for name in names or ON_TIME_POSITIONS}
    width = ON_TIME_WIDTH + offset
    schema = ", ".join(f"f{k} string" for k in range(width)) + ", malformed string"
    options = {"quote": '"', "escape": '"', "columnNameOfCorruptRecord": "malformed"}
    parsed = lines.select(*keep, "line", F.from_csv("line", schema, options).alias("parsed"))
    # The reader ends a record at a line break, and may keep the quote of an open last field.
    last = F.col(f"parsed.f{width - 1}")
    odd = F.col("line").contains("\n") | F.col("line").contains("\r") | (F.col("line") == "") | F.coalesce(last.startswith('"'), F.lit(False))
    regular = F.col("parsed.malformed").isNull() & F.coalesce(~odd, F.lit(False))
    read = F.array(*[F.coalesce(f"parsed.f{k}", F.lit("")) for k in wanted.values()])
    matched = F.transform(F.array(csv_fields("line")), lambda fields: F.array(*[field(fields, k) for k in wanted.values()]))[0]
    found = parsed.select(
        *keep, F.when(regular, width).otherwise(F.size(csv_fields("line"))).alias("width"), F.when(regular, read).otherwise(matched).alias("values")
    )
    cols = ["width", *[F.get("values", F.lit(k)).alias(name) for k, name in enumerate(wanted)]]
    return found.select(*keep, F.inline(F.array(F.struct(*cols))))


def ingest_flight_records(flight_lines: DataFrame, width: int = ON_TIME_WIDTH, more: tuple[str, ...] = ()) -> DataFrame:
    """Records of exactly ``width`` fields, file headers removed, with the used
    positions, and ``more`` of the others, exposed as named text columns plus
    ``file`` and ``line_no``.

    A record delivered twice stays twice: nothing here deduplicates.
    """
    parsed = split_records(flight_lines, ["file", "line_no"], names=[*ON_TIME_POSITIONS, *more])
    return parsed.filter(
        (F.col("width") == width) & ~F.coalesce(F.col("year") == HEADER_FIRST_FIELD, F.lit(False))
    ).drop("width")


def field_profile(flight_lines: DataFrame, width: int = ON_TIME_WIDTH) -> DataFrame:
    """What each position of the records holds, one row per position: its name
    in the first header line, filled and numeric values, their range, the
    longest text and about how many different texts there are (within 5%).

    Values are reduced per position within each task before they are shuffled.
    The names come from the header lines apart from that: keeping texts next to
    the counts would make each task sort all its values."""
    fields = F.transform(csv_fields("line"), unquote)
    is_header = F.coalesce(F.col("fields")[0] == HEADER_FIRST_FIELD, F.lit(False))

    def split(lines: DataFrame) -> DataFrame:
        # The one-row generator keeps the filters from splitting the line again.
        return lines.select("file", "line_no", F.inline(F.array(F.struct(fields.alias("fields"))))).filter(F.size("fields") == width)

    starts = F.col("line").startswith(HEADER_FIRST_FIELD) | F.col("line").startswith(f'"{HEADER_FIRST_FIELD}')
    first = split(flight_lines.filter(starts)).filter(is_header).agg(F.min(F.struct("file", "line_no", "fields"))["fields"].alias("fields"))
    names = first.select(F.posexplode("fields").alias("position", "name"))
    values = split(flight_lines).filter(~is_header).select(F.posexplode("fields").alias("position", "value"))
    text = F.when(F.col("value") != "", F.col("value"))
    number = F.when(text.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))
    found = values.groupBy("position").agg(
        F.count(text).alias("filled"),
        F.count(number).alias("numbers"),
        F.min(number).alias("min_number"),
        F.max(number).alias("max_number"),
        F.max(F.length(text)).alias("longest"),
        F.approx_count_distinct(text, 0.01).alias("distinct_values"),
    )
    positions = flight_lines.sparkSession.range(width).select(F.col("id").cast("int").alias("position"))
    return positions.join(names, "position", "left").join(found, "position", "left").fillna(0, ["filled", "numbers", "longest", "distinct_values"])


def width_counts(flight_lines: DataFrame, width: int = ON_TIME_WIDTH) -> DataFrame:
    """One row: all lines and the lines rejected for having the wrong width."""
    parsed = flight_lines.select(F.size(csv_fields("line")).alias("width"))
    return parsed.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("width") != width).alias("rejected_width"),
    )


def scan_flight_files(spark, path: str, width: int = ON_TIME_WIDTH) -> DataFrame:
    """On-time records straight from raw CSV files (plain or gzip): every
    line numbered within its file, then :func:`ingest_flight_records`."""
    from tarmac.sources.text_files import scan_lines

    return ingest_flight_records(scan_lines(spark, path), width)
