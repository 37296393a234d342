"""Baseball statistics tables: header removal and typing.

The six tables (people, batting, pitching, salaries, appearances and
hall-of-fame ballots) arrive as text columns, possibly with stray header rows
wherever yearly files were concatenated.  A header row is a row whose first
column holds that column's own name.  Count and year columns become integers
(strict integer text, else NULL), salaries and the two pitching rates become
doubles, everything else stays text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.parsing import strict_double, strict_int

TABLES = ["players", "batting", "pitching", "salaries", "appearances", "hall_of_fame"]

# Columns kept as text in each table; every other column is typed below.
TEXT_COLUMNS = {
    "players": [
        "playerID", "birthCountry", "birthState", "birthCity", "deathCountry", "deathState",
        "deathCity", "nameFirst", "nameLast", "nameGiven", "bats", "throws", "debut",
        "finalGame", "retroID", "bbrefID",
    ],
    "batting": ["playerID", "teamID", "lgID"],
    "pitching": ["playerID", "teamID", "lgID"],
    "salaries": ["teamID", "lgID", "playerID"],
    "appearances": ["teamID", "lgID", "playerID"],
    "hall_of_fame": ["playerID", "votedBy", "inducted", "category", "needed_note"],
}
# Columns typed as doubles; the remaining columns are integers.
DOUBLE_COLUMNS = {"salaries": ["salary"], "pitching": ["BAOpp", "ERA"]}


def scan_csv_table(spark, path: str, columns: list[str]) -> DataFrame:
    """Read plain CSV files (with or without header lines, anywhere) as text
    columns named ``columns``; header lines are removed by
    :func:`drop_header_rows` like any stray header row."""
    schema = ", ".join(f"`{c}` STRING" for c in columns)
    return drop_header_rows(
        spark.read.schema(schema).option("header", "false").option("mode", "PERMISSIVE").csv(path)
    )


def first_column(df: DataFrame) -> str:
    return df.columns[0]


def is_header_row(df: DataFrame):
    """True for a row whose first column equals that column's name."""
    name = first_column(df)
    return F.coalesce(F.col(name) == name, F.lit(False))


def drop_header_rows(df: DataFrame) -> DataFrame:
    """Remove stray header rows wherever they occur; rows with a NULL first
    column are kept."""
    return df.filter(~is_header_row(df))


def typed_table(table: str, df: DataFrame) -> DataFrame:
    """A table without header rows and with its numeric columns typed."""
    text = set(TEXT_COLUMNS[table])
    doubles = set(DOUBLE_COLUMNS.get(table, []))
    cols = []
    for c in df.columns:
        if c in text:
            cols.append(F.col(c))
        elif c in doubles:
            cols.append(strict_double(c).alias(c))
        else:
            cols.append(strict_int(c).alias(c))
    return drop_header_rows(df).select(*cols)


def header_counts(table: str, df: DataFrame) -> DataFrame:
    """One row: table name, all rows, header rows and the rows kept."""
    return df.agg(
        F.count(F.lit(1)).alias("rows_in"), F.count_if(is_header_row(df)).alias("header_rows")
    ).select(
        F.lit(table).alias("table"),
        "rows_in",
        "header_rows",
        (F.col("rows_in") - F.col("header_rows")).alias("rows_out"),
    )
