"""Baseball jobs over the six statistics tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import baseball as bb
from tarmac.session import read_table, run_dir
from tarmac.sources import baseball as src
from tarmac.sources.results import load_keyed, read_tsv, store_keyed, write_tsv


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def load_baseball_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six tables typed and without header rows, and report per
    table how many rows were read, how many were headers and how many kept."""
    out = run_dir(spark, "load_baseball_tables")
    reports = []
    for table in src.TABLES:
        raw = _t(spark, data_dir, table)
        src.typed_table(table, raw).write.parquet(f"{out}/{table}")
        reports.append(src.header_counts(table, raw))
    result = reports[0]
    for r in reports[1:]:
        result = result.unionByName(r)
    return result


def hall_of_fame_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ballot rows joined with their person rows."""
    return bb.hall_of_fame_players(_t(spark, data_dir, "hall_of_fame"), _t(spark, data_dir, "players"))


def matching_player_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player id once per matching appearance and ballot pair."""
    return bb.matching_player_keys(_t(spark, data_dir, "appearances"), _t(spark, data_dir, "hall_of_fame"))


def player_season_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batting rows paired with salary rows of the same player and season."""
    return bb.player_season_pairs(_t(spark, data_dir, "batting"), _t(spark, data_dir, "salaries"))


def salary_per_home_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute salary per home run and write it as key-sorted tab-separated
    part files (player_id, year, ratio); returns the files read back."""
    result = bb.salary_per_home_run(_t(spark, data_dir, "batting"), _t(spark, data_dir, "salaries"))
    path = write_tsv(result, run_dir(spark, "salary_per_home_run"), ["player_id", "year"])
    return read_tsv(spark, path, "player_id STRING, year INT, ratio DOUBLE")


def top_home_runs_per_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five home runs per dollar."""
    return bb.top_home_runs_per_salary(_t(spark, data_dir, "batting"), _t(spark, data_dir, "salaries"))


def top_hits_per_at_bat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five pitching hits allowed per batting at-bat, with given names."""
    return bb.top_hits_per_at_bat(
        _t(spark, data_dir, "batting"), _t(spark, data_dir, "pitching"), _t(spark, data_dir, "players")
    )


def top_batting_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five batting averages, with given names."""
    return bb.top_batting_average(_t(spark, data_dir, "batting"), _t(spark, data_dir, "players"))


def store_player_index(spark: SparkSession, data_dir: str) -> str:
    """Build the player index and store it sorted by player; returns its path."""
    index = bb.build_player_index(_t(spark, data_dir, "appearances"))
    return store_keyed(index, run_dir(spark, "player_index"), "player_id")


def build_player_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's (year, team) appearances, stored sorted by player."""
    return load_keyed(spark, store_player_index(spark, data_dir))


def lookup_player_index(spark: SparkSession, data_dir: str, player_id: str | None = None) -> DataFrame:
    """Look one player up in a freshly stored index.  Without ``player_id``
    the first player of the index (smallest id) is looked up."""
    index = load_keyed(spark, store_player_index(spark, data_dir))
    if player_id is None:
        player_id = index.agg(F.min("player_id")).first()[0]
    return bb.lookup_player(index, player_id)


def lookup_ballot_players(spark: SparkSession, data_dir: str, index_path: str | None = None) -> DataFrame:
    """Seasons and teams of all hall-of-fame candidates from a stored player
    index; without ``index_path`` the index is stored first."""
    index = load_keyed(spark, index_path or store_player_index(spark, data_dir))
    ballots = bb.drop_header_rows(_t(spark, data_dir, "hall_of_fame"))
    return bb.lookup_players(index, ballots.select(F.col("playerID").alias("player_id")))


def player_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One career summary per player from batting, salaries and ballots."""
    return bb.player_careers(*[_t(spark, data_dir, name) for name in ("players", "batting", "salaries", "hall_of_fame")])
