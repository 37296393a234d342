"""Reference SQL (DuckDB dialect) for the baseball jobs, written
independently of the Spark code and used by the tests."""

from __future__ import annotations


def _int(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END"


def _dbl(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST({x} AS DOUBLE) END"


# Each table without its stray header rows.
_CLEAN = """hof AS (SELECT * FROM hall_of_fame WHERE playerID IS DISTINCT FROM 'playerID'),
ppl AS (SELECT * FROM players WHERE playerID IS DISTINCT FROM 'playerID'),
bat AS (SELECT * FROM batting WHERE playerID IS DISTINCT FROM 'playerID'),
pit AS (SELECT * FROM pitching WHERE playerID IS DISTINCT FROM 'playerID'),
sal AS (SELECT * FROM salaries WHERE yearID IS DISTINCT FROM 'yearID'),
app AS (SELECT * FROM appearances WHERE yearID IS DISTINCT FROM 'yearID')"""

HALL_OF_FAME_PLAYERS = f"""WITH {_CLEAN}
SELECT hof.*, ppl.* EXCLUDE (playerID) FROM hof JOIN ppl USING (playerID)"""

MATCHING_PLAYER_KEYS = f"""WITH {_CLEAN}
SELECT app.playerID AS player_id FROM app JOIN hof ON app.playerID = hof.playerID"""

PLAYER_SEASON_PAIRS = f"""WITH {_CLEAN}
SELECT bat.playerID AS player_id, {_int('bat.yearID')} AS year, {_int('bat.stint')} AS stint,
  {_int('bat.HR')} AS home_runs, sal.teamID AS team, {_dbl('sal.salary')} AS salary
FROM bat JOIN sal ON bat.playerID = sal.playerID AND bat.yearID = sal.yearID"""

SALARY_PER_HOME_RUN = f"""WITH {_CLEAN}, hr AS (
  SELECT playerID, yearID, {_int('stint')} AS stint, {_int('HR')} AS hr FROM bat
), hr1 AS (
  SELECT playerID, yearID,
    arg_max_null(hr, (stint IS NOT NULL, coalesce(stint, 0), hr IS NOT NULL, coalesce(hr, 0))) AS hr
  FROM hr GROUP BY playerID, yearID
), pay AS (
  SELECT playerID, yearID, teamID, {_dbl('salary')} AS salary FROM sal
), pay1 AS (
  SELECT playerID, yearID,
    arg_max_null(salary, (teamID IS NOT NULL, coalesce(teamID, ''), salary IS NOT NULL, coalesce(salary, 0))) AS salary
  FROM pay GROUP BY playerID, yearID
)
SELECT hr1.playerID AS player_id, {_int('hr1.yearID')} AS year, pay1.salary / hr1.hr AS ratio
FROM hr1 JOIN pay1 USING (playerID, yearID)
WHERE hr1.hr IS NOT NULL AND hr1.hr <> 0 AND pay1.salary IS NOT NULL AND pay1.salary <> 0"""

TOP_HOME_RUNS_PER_SALARY = f"""WITH {_CLEAN}, pairs AS (
  SELECT {_int('bat.HR')} / {_dbl('sal.salary')} AS ratio, bat.playerID AS player_id,
    {_int('bat.yearID')} AS year
  FROM bat JOIN sal ON bat.playerID = sal.playerID AND bat.yearID = sal.yearID
  WHERE {_int('bat.HR')} IS NOT NULL AND {_dbl('sal.salary')} > 0
)
SELECT (row_number() OVER (ORDER BY ratio DESC, player_id, year))::INTEGER AS rank, ratio, player_id, year
FROM pairs ORDER BY ratio DESC, player_id, year LIMIT 5"""

TOP_HITS_PER_AT_BAT = f"""WITH {_CLEAN}, pairs AS (
  SELECT {_int('pit.H')}::DOUBLE / {_int('bat.AB')} AS ratio, bat.playerID AS player_id,
    {_int('bat.yearID')} AS year, ppl.nameGiven AS name_given
  FROM bat JOIN pit ON bat.playerID = pit.playerID AND bat.yearID = pit.yearID
  JOIN ppl ON ppl.playerID = bat.playerID
  WHERE {_int('bat.AB')} > 0 AND {_int('pit.H')} IS NOT NULL
)
SELECT (row_number() OVER (ORDER BY ratio DESC, player_id, year))::INTEGER AS rank, ratio, player_id, year, name_given
FROM pairs ORDER BY ratio DESC, player_id, year LIMIT 5"""

TOP_BATTING_AVERAGE = f"""WITH {_CLEAN}, pairs AS (
  SELECT {_int('bat.H')}::DOUBLE / {_int('bat.AB')} AS ratio, bat.playerID AS player_id,
    {_int('bat.yearID')} AS year, ppl.nameGiven AS name_given
  FROM bat JOIN ppl ON ppl.playerID = bat.playerID
  WHERE {_int('bat.AB')} > 0 AND {_int('bat.H')} IS NOT NULL
)
SELECT (row_number() OVER (ORDER BY ratio DESC, player_id, year))::INTEGER AS rank, ratio, player_id, year, name_given
FROM pairs ORDER BY ratio DESC, player_id, year LIMIT 5"""

LOAD_BASEBALL_TABLES = """
SELECT 'players' AS "table", count(*)::BIGINT AS rows_in, count(*) FILTER (playerID = 'playerID')::BIGINT AS header_rows,
  (count(*) - count(*) FILTER (playerID = 'playerID'))::BIGINT AS rows_out FROM players
UNION ALL SELECT 'batting', count(*), count(*) FILTER (playerID = 'playerID'), count(*) - count(*) FILTER (playerID = 'playerID') FROM batting
UNION ALL SELECT 'pitching', count(*), count(*) FILTER (playerID = 'playerID'), count(*) - count(*) FILTER (playerID = 'playerID') FROM pitching
UNION ALL SELECT 'salaries', count(*), count(*) FILTER (yearID = 'yearID'), count(*) - count(*) FILTER (yearID = 'yearID') FROM salaries
UNION ALL SELECT 'appearances', count(*), count(*) FILTER (yearID = 'yearID'), count(*) - count(*) FILTER (yearID = 'yearID') FROM appearances
UNION ALL SELECT 'hall_of_fame', count(*), count(*) FILTER (playerID = 'playerID'), count(*) - count(*) FILTER (playerID = 'playerID') FROM hall_of_fame"""

BUILD_PLAYER_INDEX = f"""WITH {_CLEAN}
SELECT playerID AS player_id,
  list_sort(list({{'year': {_int('yearID')}, 'team': teamID}}), 'ASC', 'NULLS FIRST') AS entries
FROM app GROUP BY playerID"""

PLAYER_CAREERS = f"""WITH {_CLEAN}, b AS (
  SELECT playerID, min({_int('yearID')}) AS first_year, max({_int('yearID')}) AS last_year,
    count(DISTINCT {_int('yearID')}) AS seasons, count(DISTINCT teamID) AS teams,
    sum({_int('AB')}) AS ab, sum({_int('H')}) AS h, sum({_int('HR')}) AS hr
  FROM (SELECT DISTINCT * FROM bat) GROUP BY playerID
), s AS (SELECT playerID, sum({_dbl('salary')}) AS salary FROM (SELECT DISTINCT * FROM sal) GROUP BY playerID)
SELECT p.playerID AS player_id, p.nameGiven AS name_given, first_year, last_year,
  coalesce(seasons, 0)::BIGINT AS seasons, coalesce(teams, 0)::BIGINT AS teams, coalesce(ab, 0)::BIGINT AS at_bats,
  coalesce(h, 0)::BIGINT AS hits, coalesce(hr, 0)::BIGINT AS home_runs,
  CASE WHEN ab > 0 THEN coalesce(h, 0)::DOUBLE / ab END AS average, coalesce(salary, 0)::DOUBLE AS salary,
  EXISTS (SELECT 1 FROM hof WHERE hof.playerID = p.playerID AND inducted = 'Y') AS inducted
FROM ppl p LEFT JOIN b USING (playerID) LEFT JOIN s USING (playerID)"""

# Query name to reference SQL.
BASEBALL_REFERENCE_SQL = {
    "hall_of_fame_players": HALL_OF_FAME_PLAYERS,
    "matching_player_keys": MATCHING_PLAYER_KEYS,
    "player_season_pairs": PLAYER_SEASON_PAIRS,
    "salary_per_home_run": SALARY_PER_HOME_RUN,
    "top_home_runs_per_salary": TOP_HOME_RUNS_PER_SALARY,
    "top_hits_per_at_bat": TOP_HITS_PER_AT_BAT,
    "top_batting_average": TOP_BATTING_AVERAGE,
    "load_baseball_tables": LOAD_BASEBALL_TABLES,
    "build_player_index": BUILD_PLAYER_INDEX,
    "player_careers": PLAYER_CAREERS,
}
