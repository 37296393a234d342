"""Joins, ratios, rankings and a player index over baseball statistics.

Inputs are the raw text tables; every job drops stray header rows first.
Keys are compared as exact text.  Rankings give every limit a total order
(ratio descending, then player and year ascending) and are planned by Spark
as a top-k (``TakeOrderedAndProject``): each task keeps its own best rows and
only those reach the final merge, so nothing is sorted globally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.parsing import strict_double, strict_int
from tarmac.sources.baseball import drop_header_rows

TOP_K = 5


def hall_of_fame_players(hall: DataFrame, players: DataFrame) -> DataFrame:
    """Every ballot row joined with its person (inner, exact player id);
    ballot columns first, then the person's other columns, all as text."""
    hall, players = drop_header_rows(hall), drop_header_rows(players)
    other = [c for c in players.columns if c != "playerID"]
    return hall.join(players, "playerID").select(*hall.columns, *other)


def matching_player_keys(appearances: DataFrame, hall: DataFrame) -> DataFrame:
    """The player id once per matching pair of appearance and ballot rows
    (a many-to-many inner join returning only the key)."""
    left = drop_header_rows(appearances).select(F.col("playerID").alias("player_id"))
    right = drop_header_rows(hall).select(F.col("playerID").alias("player_id"))
    return left.join(right, "player_id")


def player_season_pairs(batting: DataFrame, salaries: DataFrame) -> DataFrame:
    """Batting rows paired with salary rows of the same player and season."""
    b = drop_header_rows(batting).select(
        "playerID", "yearID", strict_int("stint").alias("stint"), strict_int("HR").alias("home_runs")
    )
    s = drop_header_rows(salaries).select(
        "playerID", "yearID", F.col("teamID").alias("team"), strict_double("salary").alias("salary")
    )
    return b.join(s, ["playerID", "yearID"]).select(
        F.col("playerID").alias("player_id"),
        strict_int("yearID").alias("year"),
        "stint",
        "home_runs",
        "team",
        "salary",
    )


def salary_per_home_run(batting: DataFrame, salaries: DataFrame) -> DataFrame:
    """Salary per home run for each player-season.

    Each side is first reduced to one value per (player, season): the home
    runs of the highest stint (ties: more home runs) and the salary of the
    highest team id (ties: higher salary).  Reducing before the join keeps
    the join one-to-one; the reductions are partial aggregations."""
    hr = (
        drop_header_rows(batting)
        .select("playerID", "yearID", strict_int("stint").alias("stint"), strict_int("HR").alias("hr"))
        .groupBy("playerID", "yearID")
        .agg(F.max_by("hr", F.struct("stint", "hr")).alias("hr"))
    )
    pay = (
        drop_header_rows(salaries)
        .select("playerID", "yearID", "teamID", strict_double("salary").alias("salary"))
        .groupBy("playerID", "yearID")
        .agg(F.max_by("salary", F.struct("teamID", "salary")).alias("salary"))
    )
    return (
        hr.join(pay, ["playerID", "yearID"])
        .filter((F.col("hr") != 0) & (F.col("salary") != 0))
        .select(
            F.col("playerID").alias("player_id"),
            strict_int("yearID").alias("year"),
            (F.col("salary") / F.col("hr")).alias("ratio"),
        )
    )


def _ranked(candidates: DataFrame, k: int, extra: list[str]) -> DataFrame:
    order = [F.desc("ratio"), F.asc("player_id"), F.asc("year")]
    top = candidates.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order))
    return top.select(rank.alias("rank"), "ratio", "player_id", "year", *extra)


def top_home_runs_per_salary(batting: DataFrame, salaries: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` highest home-runs-per-dollar ratios over all batting and
    salary rows of the same player-season (seasons are not summed)."""
    b = drop_header_rows(batting).select("playerID", "yearID", strict_int("HR").alias("hr"))
    s = drop_header_rows(salaries).select("playerID", "yearID", strict_double("salary").alias("salary"))
    pairs = b.join(s, ["playerID", "yearID"]).filter(F.col("hr").isNotNull() & (F.col("salary") > 0))
    candidates = pairs.select(
        (F.col("hr") / F.col("salary")).alias("ratio"),
        F.col("playerID").alias("player_id"),
        strict_int("yearID").alias("year"),
    )
    return _ranked(candidates, k, [])


def _names(players: DataFrame) -> DataFrame:
    return drop_header_rows(players).select(
        F.col("playerID").alias("player_id"), F.col("nameGiven").alias("name_given")
    )


def top_hits_per_at_bat(
    batting: DataFrame, pitching: DataFrame, players: DataFrame, k: int = TOP_K, hits: str = "pitching"
) -> DataFrame:
    """The ``k`` highest hits-per-at-bat ratios with given names.

    ``hits='pitching'`` divides the hits *allowed* of every pitching row by
    the at-bats of every batting row of the same player-season (the legacy
    "batting average" ranking); ``hits='batting'`` uses the batter's own
    hits.  Names are attached before ranking, so players without a
    person row cannot take a place."""
    b = drop_header_rows(batting).select(
        F.col("playerID").alias("player_id"),
        "yearID",
        strict_int("AB").alias("ab"),
        strict_int("H").alias("batting_hits"),
    )
    if hits == "pitching":
        p = drop_header_rows(pitching).select(
            F.col("playerID").alias("player_id"), "yearID", strict_int("H").alias("hits")
        )
        pairs = b.join(p, ["player_id", "yearID"])
    else:
        pairs = b.withColumn("hits", F.col("batting_hits"))
    pairs = pairs.filter((F.col("ab") > 0) & F.col("hits").isNotNull())
    candidates = pairs.join(_names(players), "player_id").select(
        (F.col("hits") / F.col("ab")).alias("ratio"),
        "player_id",
        strict_int("yearID").alias("year"),
        "name_given",
    )
    return _ranked(candidates, k, ["name_given"])


def top_batting_average(batting: DataFrame, players: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` highest true batting averages (hits over at-bats) of single
    batting rows, with given names."""
    return top_hits_per_at_bat(batting, None, players, k, hits="batting")


def build_player_index(appearances: DataFrame) -> DataFrame:
    """Each player's appearances as (year, team) entries, duplicates kept,
    sorted by year then team.

    Rows are first counted per (player, year, team), so repeated rows never
    travel through the shuffle: each player's list is built from distinct
    seasons and teams with their counts (bounded by a career), and the
    repeats are expanded only in the output row."""
    counted = (
        drop_header_rows(appearances)
        .groupBy(
            F.col("playerID").alias("player_id"),
            strict_int("yearID").alias("year"),
            F.col("teamID").alias("team"),
        )
        .agg(F.count(F.lit(1)).cast("int").alias("n"))
    )
    seasons = counted.groupBy("player_id").agg(
        F.sort_array(F.collect_list(F.struct("year", "team", "n"))).alias("seasons")
    )
    entries = F.flatten(
        F.transform(
            "seasons",
            lambda x: F.array_repeat(F.struct(x["year"].alias("year"), x["team"].alias("team")), x["n"]),
        )
    )
    return seasons.select("player_id", entries.alias("entries"))


def lookup_player(index: DataFrame, player_id: str) -> DataFrame:
    """The index row of one player (exact text); no rows on a miss."""
    return index.filter(F.col("player_id") == player_id)


def lookup_players(index: DataFrame, player_ids: DataFrame) -> DataFrame:
    """The index rows of all players in ``player_ids`` (``player_id``), each
    once (exact text).  Only the ids are shuffled or broadcast along with the
    index; its lists stay as they are stored."""
    return index.join(player_ids.select("player_id").distinct(), "player_id", "left_semi")


def player_careers(players: DataFrame, batting: DataFrame, salaries: DataFrame, hall_of_fame: DataFrame) -> DataFrame:
    """One career summary per person: seasons, teams, batting sums and
    average, salary and whether a ballot inducted them.

    Repeated batting and salary rows count once, values that are no numbers
    are skipped.  People without such rows have zeros and null years."""
    seasons = drop_header_rows(batting).distinct().select("playerID", "teamID", *[strict_int(c).alias(c) for c in ("yearID", "AB", "H", "HR")])
    played = seasons.groupBy("playerID").agg(
        F.min("yearID").alias("first_year"),
        F.max("yearID").alias("last_year"),
        F.size(F.collect_set("yearID")).alias("seasons"),
        F.size(F.collect_set("teamID")).alias("teams"),
        F.sum("AB").alias("at_bats"),
        F.sum("H").alias("hits"),
        F.sum("HR").alias("home_runs"),
    )
    paid = drop_header_rows(salaries).distinct().groupBy("playerID").agg(F.sum(strict_double("salary")).alias("salary"))
    ballots = drop_header_rows(hall_of_fame).groupBy("playerID").agg(F.max(F.col("inducted") == "Y").alias("inducted"))
    people = drop_header_rows(players).select("playerID", "nameGiven")
    joined = people.join(played, "playerID", "left").join(paid, "playerID", "left").join(ballots, "playerID", "left")
    counts = [F.coalesce(F.col(c).cast("bigint"), F.lit(0).cast("bigint")).alias(c) for c in ("seasons", "teams", "at_bats", "hits", "home_runs")]
    return joined.select(
        F.col("playerID").alias("player_id"),
        F.col("nameGiven").alias("name_given"),
        "first_year",
        "last_year",
        *counts,
        F.try_divide(F.coalesce("hits", F.lit(0)), F.col("at_bats")).alias("average"),
        F.coalesce("salary", F.lit(0.0)).alias("salary"),
        F.coalesce("inducted", F.lit(False)).alias("inducted"),
    )
