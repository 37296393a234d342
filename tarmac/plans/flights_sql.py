"""Reference SQL (DuckDB dialect) for the flight jobs.

Each constant is one SELECT over the raw ``flight_lines`` table, written
independently of the Spark code, and is used by the tests to check the
Spark jobs.  Shared steps are common table expressions built from the
constants at the top.
"""

from __future__ import annotations

# 0-based on-time positions read by the jobs (the same layout as the source).
_POSITIONS = {
    "year": 0, "month": 2, "day_of_month": 3, "day_of_week": 4, "fl_date": 5, "carrier": 6,
    "fl_num": 10, "origin_airport_id": 11, "origin_airport_seq_id": 12,
    "origin_city_market_id": 13, "origin": 14, "origin_city_name": 15, "origin_state_abr": 16,
    "origin_state_fips": 17, "origin_state_name": 18, "origin_wac": 19, "dest_airport_id": 20,
    "dest_airport_seq_id": 21, "dest_city_market_id": 22, "dest": 23, "dest_city_name": 24,
    "dest_state_abr": 25, "dest_state_fips": 26, "dest_state_name": 27, "dest_wac": 28,
    "crs_dep_time": 29, "dep_time": 30, "dep_delay": 31, "crs_arr_time": 40, "arr_time": 41,
    "arr_delay": 42, "arr_delay_minutes": 43, "arr_del15": 44, "cancelled": 47,
    "crs_elapsed_time": 50, "actual_elapsed_time": 51, "distance": 54, "distance_group": 55,
    "avg_ticket_price": 109,
}


def _unq(x: str) -> str:
    return f"""CASE WHEN starts_with({x}, '"') THEN regexp_replace({x}, '^"|"$|"(")', '\\1', 'g') ELSE {x} END"""


def _int(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END"


def _dbl(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST({x} AS DOUBLE) END"


def _pad(x: str) -> str:
    return f"CASE WHEN length({x}) = 3 THEN '0' || {x} WHEN length({x}) = 4 THEN {x} END"


def _clock_diff(a: str, b: str) -> str:
    pa, pb = _pad(a), _pad(b)
    raw = (
        f"(({_int(f'substr({pa}, 1, 2)')}) - ({_int(f'substr({pb}, 1, 2)')})) * 60 "
        f"+ ({_int(f'substr({pa}, 3, 2)')}) - ({_int(f'substr({pb}, 3, 2)')})"
    )
    return f"CASE WHEN ({_int(pa)}) > ({_int(pb)}) THEN {raw} ELSE {raw} + 1440 END"


_FIELDS = ",\n    ".join(f"{_unq(f'f[{p + 1}]')} AS {name}" for name, p in _POSITIONS.items())

# Every line split into fields, with its width and the named text fields.
SPLIT_LINES_CTE = f"""split AS (
  SELECT file, line_no, regexp_extract_all(',' || line, ',("(?:[^"]|"")*(?:"|$)|[^,]*)', 1) AS f
  FROM flight_lines
), named AS (
  SELECT file, line_no, len(f) AS width,
    {_FIELDS}
  FROM split
)"""

_AIRPORT_IDS = [
    f"{e}_{n}" for e in ("origin", "dest")
    for n in ("airport_id", "airport_seq_id", "city_market_id", "state_fips", "wac")
]
_LOCATIONS = [f"{e}{n}" for e in ("origin", "dest") for n in ("", "_city_name", "_state_abr", "_state_name")]
_TZ = f"(({_clock_diff('crs_arr_time', 'crs_dep_time')}) - ({_int('crs_elapsed_time')}))"
_CANCELLED = f"coalesce(({_int('cancelled')}) = 1, false)"
_RULES = {
    "schedule": (
        "coalesce(length(crs_dep_time) > 0 AND crs_dep_time <> '0' AND length(crs_arr_time) > 0 "
        f"AND crs_arr_time <> '0' AND ({_int('crs_elapsed_time')}) IS NOT NULL AND {_TZ} % 60 = 0, false)"
    ),
    "airport_ids": "coalesce(" + " AND ".join(f"({_int(c)}) > 0" for c in _AIRPORT_IDS) + ", false)",
    "locations": " AND ".join(f"coalesce(length({c}) > 0, false)" for c in _LOCATIONS),
    "actual_times": (
        f"coalesce(({_int('cancelled')}) IS NOT NULL AND ({_CANCELLED} OR (({_int('actual_elapsed_time')}) IS NOT NULL "
        f"AND ({_clock_diff('arr_time', 'dep_time')}) - ({_int('actual_elapsed_time')}) = {_TZ})), false)"
    ),
    "delays": (
        f"({_CANCELLED} OR coalesce(({_dbl('arr_delay')}) IS NOT NULL AND ({_dbl('arr_delay_minutes')}) IS NOT NULL "
        f"AND ({_dbl('arr_del15')}) IS NOT NULL "
        f"AND (({_dbl('arr_delay')}) <= 0 OR ({_dbl('arr_delay_minutes')}) = ({_dbl('arr_delay')})) "
        f"AND (({_dbl('arr_delay')}) >= 0 OR ({_dbl('arr_delay_minutes')}) = 0) "
        f"AND (({_dbl('arr_delay_minutes')}) <= 15 OR ({_dbl('arr_del15')}) = 1), false))"
    ),
}
_FIRST_FAILED = (
    "CASE WHEN width <> 110 THEN 'width' "
    + " ".join(f"WHEN NOT ({cond}) THEN '{name}'" for name, cond in _RULES.items())
    + " ELSE 'valid' END"
)

_TYPED = {
    "year": "int", "month": "int", "day_of_month": "int", "day_of_week": "int", "fl_date": "date",
    "carrier": None, "fl_num": None, "origin_airport_id": "int", "origin": None,
    "dest_airport_id": "int", "dest": None, "crs_dep_time": None, "dep_time": None,
    "crs_arr_time": None, "arr_time": None, "dep_delay": "double", "arr_delay": "double",
    "cancelled": "int", "crs_elapsed_time": "int", "actual_elapsed_time": "int",
    "distance": "double", "distance_group": "int", "avg_ticket_price": "double",
}


def _typed(name: str, kind: str | None) -> str:
    if kind == "int":
        return f"{_int(name)} AS {name}"
    if kind == "double":
        return f"{_dbl(name)} AS {name}"
    if kind == "date":
        return f"CASE WHEN regexp_full_match({name}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({name} AS DATE) END AS {name}"
    return name


_TYPED_COLS = ",\n    ".join(_typed(n, k) for n, k in _TYPED.items())

# Valid flights as typed columns.
VALID_FLIGHTS_CTE = f"""{SPLIT_LINES_CTE}, classified AS (
  SELECT *, {_FIRST_FAILED} AS rule FROM named
), valid AS (
  SELECT file, line_no,
    {_TYPED_COLS}
  FROM classified WHERE rule = 'valid'
)"""

VALIDATE_FLIGHTS = f"WITH {VALID_FLIGHTS_CTE} SELECT * FROM valid"

FLIGHT_RULE_FAILURES = f"""WITH {SPLIT_LINES_CTE}
SELECT {_FIRST_FAILED} AS rule, count(*)::BIGINT AS n FROM named GROUP BY 1"""

INGEST_STAGE_COUNTS = f"""WITH {VALID_FLIGHTS_CTE}
SELECT 'lines' AS stage, (SELECT count(*) FROM named)::BIGINT AS n
UNION ALL SELECT 'right_width', (SELECT count(*) FROM named WHERE width = 110)::BIGINT
UNION ALL SELECT 'valid', (SELECT count(*) FROM valid)::BIGINT"""

# Fare rows of active carriers and their totals.
_FARES_CTE = f"""{VALID_FLIGHTS_CTE}, fare AS (
  SELECT * FROM valid WHERE avg_ticket_price >= 0 AND month BETWEEN 1 AND 12
), active AS (
  SELECT DISTINCT carrier FROM valid WHERE year = 2015
), totals AS (
  SELECT carrier, count(*)::BIGINT AS total_flights FROM fare WHERE carrier IN (SELECT carrier FROM active)
  GROUP BY carrier
)"""

MONTHLY_MEAN_FARES = f"""WITH {_FARES_CTE}
SELECT f.carrier, f.month, avg(f.avg_ticket_price) AS mean_price, t.total_flights
FROM fare f JOIN totals t USING (carrier) GROUP BY f.carrier, f.month, t.total_flights"""

MONTHLY_MEDIAN_FARES = f"""WITH {_FARES_CTE}
SELECT f.carrier, f.month, median(f.avg_ticket_price) AS median_price, t.total_flights
FROM fare f JOIN totals t USING (carrier) GROUP BY f.carrier, f.month, t.total_flights"""

MONTHLY_UPPER_MEDIAN_FARES = f"""WITH {_FARES_CTE}
SELECT f.carrier, f.month,
  list_sort(list(f.avg_ticket_price))[count(*) // 2 + 1] AS median_price, t.total_flights
FROM fare f JOIN totals t USING (carrier) GROUP BY f.carrier, f.month, t.total_flights"""

BUSIEST_CARRIERS = f"""WITH {_FARES_CTE}
SELECT (row_number() OVER (ORDER BY total_flights DESC, carrier))::INTEGER AS rank, carrier, total_flights
FROM totals ORDER BY total_flights DESC, carrier LIMIT 10"""

TOP_CARRIER_FARE_SERIES = f"""WITH {_FARES_CTE}, top AS (
  SELECT carrier FROM totals ORDER BY total_flights DESC, carrier LIMIT 10
)
SELECT f.carrier, f.month, avg(f.avg_ticket_price) AS mean_price, t.total_flights
FROM fare f JOIN totals t USING (carrier) WHERE f.carrier IN (SELECT carrier FROM top)
GROUP BY f.carrier, f.month, t.total_flights"""

_HISTORY_CTE = f"""{VALID_FLIGHTS_CTE}, active AS (
  SELECT DISTINCT carrier FROM valid WHERE year = 2015
), history AS (
  SELECT file, line_no, carrier, avg_ticket_price AS price, actual_elapsed_time AS elapsed, distance
  FROM valid WHERE carrier IN (SELECT carrier FROM active) AND (year IS NULL OR year <> 2015)
)"""

FARE_HISTORY = f"WITH {_HISTORY_CTE} SELECT * FROM history"

FARE_MODEL_FITS = f"""WITH {_HISTORY_CTE}, complete AS (
  SELECT carrier, price, elapsed::DOUBLE AS elapsed, distance FROM history
  WHERE price IS NOT NULL AND elapsed IS NOT NULL AND distance IS NOT NULL AND price >= 0
), pts AS (
  SELECT carrier, 'distance' AS predictor, distance AS x, price AS y FROM complete
  UNION ALL SELECT carrier, 'elapsed', elapsed, price FROM complete
), agg AS (
  SELECT carrier, predictor, count(*)::BIGINT AS n, regr_slope(y, x) AS slope,
    regr_intercept(y, x) AS intercept, var_pop(x) AS vx, var_pop(y) AS vy, corr(x, y) AS r
  FROM pts GROUP BY carrier, predictor
)
SELECT carrier, predictor, n,
  CASE WHEN n >= 2 AND vx > 0 THEN slope END AS slope,
  CASE WHEN n >= 2 AND vx > 0 THEN intercept END AS intercept,
  CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN r * r END AS r2
FROM agg"""

_CONNECTABLE_CTE = f"""{VALID_FLIGHTS_CTE}, connectable AS (
  SELECT * FROM valid
  WHERE length(carrier) = 2 AND fl_date IS NOT NULL AND length(dep_time) IN (3, 4)
    AND regexp_full_match(dep_time, '[+-]?[0-9]+') AND length(arr_time) IN (3, 4)
    AND regexp_full_match(arr_time, '[+-]?[0-9]+') AND dep_delay IS NOT NULL
), timeline AS (
  SELECT file, line_no, carrier, year, origin_airport_id, origin, dest_airport_id, dest,
    (((crs_arr_time::INTEGER // 100) * 60 + crs_arr_time::INTEGER % 100)
      - ((crs_dep_time::INTEGER // 100) * 60 + crs_dep_time::INTEGER % 100)
      - crs_elapsed_time + 720 + 1440 * 1000) % 1440 - 720 AS "offset",
    (fl_date - DATE '1970-01-01')::BIGINT * 1440
      + (crs_dep_time::INTEGER // 100) * 60 + crs_dep_time::INTEGER % 100 AS sched_dep,
    trunc(dep_delay)::BIGINT AS delay_min, crs_elapsed_time, actual_elapsed_time
  FROM connectable
), mv AS (
  SELECT file, line_no, carrier, year, origin_airport_id AS airport, origin AS airport_code,
    'dep' AS kind, sched_dep AS scheduled, sched_dep + delay_min AS actual
  FROM timeline
  UNION ALL
  SELECT file, line_no, carrier, year, dest_airport_id, dest, 'arr',
    sched_dep + crs_elapsed_time + "offset",
    sched_dep + delay_min + actual_elapsed_time + "offset"
  FROM timeline
)"""

FLIGHT_TIMELINE = f"""WITH {_CONNECTABLE_CTE}
SELECT file, line_no, carrier, year, origin_airport_id, origin, dest_airport_id, dest,
  "offset"::INTEGER AS "offset", sched_dep, sched_dep + delay_min AS actual_dep,
  sched_dep + crs_elapsed_time + "offset" AS sched_arr,
  sched_dep + delay_min + actual_elapsed_time + "offset" AS actual_arr
FROM timeline"""

MISSED_CONNECTIONS_BY_CARRIER = f"""WITH {_CONNECTABLE_CTE}, pairs AS (
  SELECT a.carrier, a.year, (d.actual - a.actual) < 30 AS missed
  FROM mv a JOIN mv d ON a.kind = 'arr' AND d.kind = 'dep' AND a.carrier = d.carrier
    AND a.airport = d.airport AND a.year = d.year
    AND d.scheduled - a.scheduled BETWEEN 30 AND 360
), cy AS (SELECT DISTINCT carrier, year FROM connectable)
SELECT cy.carrier, cy.year,
  coalesce(sum(CASE WHEN p.missed THEN 1 ELSE 0 END), 0)::BIGINT AS missed,
  count(p.carrier)::BIGINT AS connections
FROM cy LEFT JOIN pairs p ON cy.carrier = p.carrier AND cy.year IS NOT DISTINCT FROM p.year
GROUP BY cy.carrier, cy.year"""

MISSED_CONNECTIONS_BY_AIRPORT = f"""WITH {_CONNECTABLE_CTE}
SELECT a.carrier, a.airport_code AS airport,
  year(DATE '1970-01-01' + (a.scheduled // 1440)::INTEGER)::INTEGER AS year,
  count(*)::BIGINT AS missed
FROM mv a JOIN mv d ON a.kind = 'arr' AND d.kind = 'dep' AND a.carrier = d.carrier
  AND a.airport = d.airport AND d.scheduled - a.scheduled BETWEEN 30 AND 360
WHERE (d.actual - a.actual) < 30
GROUP BY 1, 2, 3"""

_NAMED_COLS = ", ".join(_POSITIONS)

INGEST_FLIGHT_RECORDS = f"""WITH {SPLIT_LINES_CTE}
SELECT file, line_no, {_NAMED_COLS} FROM named WHERE width = 110 AND year IS DISTINCT FROM 'Year'"""

CONNECTABLE_FLIGHTS = f"WITH {_CONNECTABLE_CTE} SELECT * FROM connectable"

FLIGHT_CLOCK_OFFSETS = f"""WITH {SPLIT_LINES_CTE}
SELECT file, line_no,
  {_clock_diff('crs_arr_time', 'crs_dep_time')} AS crs_diff,
  {_clock_diff('arr_time', 'dep_time')} AS actual_diff,
  ({_clock_diff('crs_arr_time', 'crs_dep_time')}) - ({_int('crs_elapsed_time')}) AS crs_tz,
  ({_clock_diff('arr_time', 'dep_time')}) - ({_int('actual_elapsed_time')}) AS actual_tz
FROM named WHERE width = 110 AND year IS DISTINCT FROM 'Year'"""

_MODEL_READY_CTE = f"""{SPLIT_LINES_CTE}, ready AS (
  SELECT file, line_no, {_int('year')} AS year, {_int('month')} AS month, {_int('day_of_month')} AS day_of_month,
    {_int('day_of_week')} AS day_of_week, carrier, {_int('origin_airport_id')} AS origin_airport_id,
    {_int('dest_airport_id')} AS dest_airport_id, crs_dep_time, {_int('distance_group')} AS distance_group,
    {_dbl('arr_delay')} AS arr_delay
  FROM named
  WHERE width = 110 AND year IS DISTINCT FROM 'Year'
    AND ({_int('year')}) IS NOT NULL AND ({_int('day_of_month')}) IS NOT NULL
    AND ({_int('month')}) BETWEEN 1 AND 12 AND ({_int('day_of_week')}) BETWEEN 1 AND 7
    AND length(carrier) = 2 AND ({_int('origin_airport_id')}) > 0 AND ({_int('dest_airport_id')}) > 0
    AND length(crs_dep_time) > 0 AND crs_dep_time <> '0' AND ({_int('distance_group')}) >= 0
    AND ({_dbl('arr_delay')}) IS NOT NULL
)"""

MODEL_READY_FLIGHTS = f"WITH {_MODEL_READY_CTE} SELECT * FROM ready"

_HOUR = "CASE WHEN length(crs_dep_time) >= 4 THEN crs_dep_time ELSE lpad(crs_dep_time, 4, '0') END"

DELAY_FEATURES = f"""WITH {_MODEL_READY_CTE}
SELECT day_of_month, month, day_of_week,
  (31 * unicode(substr(carrier, 1, 1)) + unicode(substr(carrier, 2, 1)))::INTEGER AS carrier_code,
  origin_airport_id, dest_airport_id, {_int(f'substr({_HOUR}, 1, 2)')} AS dep_hour, distance_group,
  file, line_no, CASE WHEN arr_delay > 0 THEN 1 ELSE 0 END AS label
FROM ready WHERE ({_int(f'substr({_HOUR}, 1, 2)')}) IS NOT NULL"""

FLIGHT_MOVEMENTS = f"""WITH {_CONNECTABLE_CTE}
SELECT file, line_no, kind, carrier, year, airport, airport_code, scheduled, actual FROM mv"""

FLIGHT_CONNECTIONS = f"""WITH {_CONNECTABLE_CTE}
SELECT a.carrier, a.year, a.airport, a.file AS arr_file, a.line_no AS arr_line_no,
  d.file AS dep_file, d.line_no AS dep_line_no, a.scheduled AS arr_scheduled,
  d.scheduled AS dep_scheduled, (d.actual - a.actual) < 30 AS missed
FROM mv a JOIN mv d ON a.kind = 'arr' AND d.kind = 'dep' AND a.carrier = d.carrier
  AND a.airport = d.airport AND a.year = d.year AND d.scheduled - a.scheduled BETWEEN 30 AND 360"""

MISSED_CONNECTIONS_REVERSED = f"""WITH {_CONNECTABLE_CTE}, pairs AS (
  SELECT d.carrier, d.year, (a.actual - d.actual) < 30 AS missed
  FROM mv d JOIN mv a ON d.kind = 'dep' AND a.kind = 'arr' AND a.carrier = d.carrier
    AND a.airport = d.airport AND a.year = d.year
    AND a.scheduled - d.scheduled BETWEEN 30 AND 360
), cy AS (SELECT DISTINCT carrier, year FROM connectable)
SELECT cy.carrier, cy.year,
  coalesce(sum(CASE WHEN p.missed THEN 1 ELSE 0 END), 0)::BIGINT AS missed,
  count(p.carrier)::BIGINT AS connections
FROM cy LEFT JOIN pairs p ON cy.carrier = p.carrier AND cy.year IS NOT DISTINCT FROM p.year
GROUP BY cy.carrier, cy.year"""

CARRIER_YEAR_SCORECARD = f"""WITH {_CONNECTABLE_CTE}, pairs AS (
  SELECT a.carrier, a.year, (d.actual - a.actual) < 30 AS missed
  FROM mv a JOIN mv d ON a.kind = 'arr' AND d.kind = 'dep' AND a.carrier = d.carrier
    AND a.airport = d.airport AND a.year = d.year
    AND d.scheduled - a.scheduled BETWEEN 30 AND 360
), conn AS (
  SELECT carrier, year, count(*) FILTER (missed) AS missed, count(*) AS connections FROM pairs GROUP BY 1, 2
), stats AS (
  SELECT carrier, year, count(*) AS flights,
    count(*) FILTER (coalesce(cancelled = 1, false)) AS cancelled,
    count(*) FILTER (NOT coalesce(cancelled = 1, false) AND coalesce(arr_delay > 0, false)) AS delayed,
    avg(avg_ticket_price) FILTER (avg_ticket_price >= 0 AND month BETWEEN 1 AND 12) AS mean_price
  FROM valid GROUP BY 1, 2
)
SELECT s.carrier, s.year, s.flights::BIGINT, s.cancelled::BIGINT, s.delayed::BIGINT, s.mean_price,
  coalesce(c.connections, 0)::BIGINT AS connections, coalesce(c.missed, 0)::BIGINT AS missed
FROM stats s LEFT JOIN conn c ON s.carrier = c.carrier AND s.year IS NOT DISTINCT FROM c.year"""

def _cheapest(predictor: str) -> str:
    return f"""WITH {_HISTORY_CTE}, complete AS (
  SELECT carrier, price, elapsed::DOUBLE AS elapsed, distance FROM history
  WHERE price IS NOT NULL AND elapsed IS NOT NULL AND distance IS NOT NULL AND price >= 0
), pts AS (
  SELECT carrier, 'distance' AS predictor, distance AS x, price AS y FROM complete
  UNION ALL SELECT carrier, 'elapsed', elapsed, price FROM complete
), agg AS (
  SELECT carrier, predictor, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
    var_pop(x) AS vx
  FROM pts GROUP BY carrier, predictor
), scored AS (
  SELECT carrier, CASE WHEN n >= 2 AND vx > 0 THEN 3 * intercept + slope * 1600 END AS score
  FROM agg WHERE predictor = '{predictor}'
)
SELECT carrier, score FROM scored ORDER BY score ASC NULLS LAST, carrier LIMIT 1"""


CHEAPEST_CARRIER = _cheapest("distance")
CHEAPEST_CARRIER_BY_ELAPSED = _cheapest("elapsed")

COMPARE_FARE_PREDICTORS = f"""WITH fits AS ({FARE_MODEL_FITS}), per AS (
  SELECT predictor, avg(slope) AS mean_slope, sum(1 - r2) AS unexplained FROM fits GROUP BY predictor
)
SELECT predictor, mean_slope, unexplained,
  CASE WHEN (SELECT count(unexplained) FROM per) = 0 THEN predictor = 'distance'
       WHEN unexplained IS NULL THEN false
       WHEN predictor = 'distance' THEN unexplained <= coalesce((SELECT unexplained FROM per WHERE predictor = 'elapsed'), unexplained)
       ELSE unexplained < coalesce((SELECT unexplained FROM per WHERE predictor = 'distance'), unexplained + 1)
  END AS is_best
FROM per"""

HUB_CONNECTION_COUNTS = f"""WITH {_CONNECTABLE_CTE}, pairs AS (
  SELECT a.airport_code AS airport, ((a.scheduled % 1440 + 1440) % 1440 // 60)::INTEGER AS hour,
    (d.actual - a.actual) < 30 AS missed
  FROM mv a JOIN mv d ON a.kind = 'arr' AND d.kind = 'dep' AND a.carrier = d.carrier
    AND a.airport = d.airport AND a.year = d.year AND d.scheduled - a.scheduled BETWEEN 30 AND 360
)
SELECT airport, hour, count(*)::BIGINT AS connections, count(*) FILTER (missed)::BIGINT AS missed,
  count(*) FILTER (missed) / count(*) AS missed_share
FROM pairs GROUP BY 1, 2"""

DELAY_RATE_BY_ROUTE = f"""WITH {_MODEL_READY_CTE}
SELECT origin_airport_id, dest_airport_id, month, count(*)::BIGINT AS flights,
  count(*) FILTER (arr_delay > 0)::BIGINT AS delayed,
  count(*) FILTER (arr_delay > 0) / count(*) AS delayed_share
FROM ready GROUP BY 1, 2, 3"""

CARRIER_ON_TIME_RANKING = f"""WITH {VALID_FLIGHTS_CTE}, counts AS (
  SELECT year, carrier,
    count(*) FILTER (NOT coalesce(cancelled = 1, false))::BIGINT AS flown,
    count(*) FILTER (coalesce(cancelled = 1, false))::BIGINT AS cancelled,
    count(*) FILTER (NOT coalesce(cancelled = 1, false) AND coalesce(arr_delay < 15, false))::BIGINT AS on_time
  FROM valid WHERE length(carrier) = 2 GROUP BY 1, 2
)
SELECT year, (row_number() OVER (PARTITION BY year ORDER BY
    CASE WHEN flown > 0 THEN on_time / flown END DESC NULLS LAST, carrier))::INTEGER AS rank,
  carrier, flown, cancelled, on_time, CASE WHEN flown > 0 THEN on_time / flown END AS on_time_share
FROM counts"""

ROUTE_FARE_TREND = f"""WITH {VALID_FLIGHTS_CTE}, yearly AS (
  SELECT origin, dest, year, count(*)::BIGINT AS flights, avg(avg_ticket_price) AS mean_price
  FROM valid WHERE avg_ticket_price >= 0 AND month BETWEEN 1 AND 12 GROUP BY 1, 2, 3
)
SELECT origin, dest, year, flights, mean_price,
  mean_price - lag(mean_price) OVER (PARTITION BY origin, dest ORDER BY year ASC NULLS FIRST) AS change
FROM yearly"""

CURRENT_FLIGHTS = f"""WITH {VALID_FLIGHTS_CTE}
SELECT *, count(*) OVER same::BIGINT AS deliveries FROM valid
WINDOW same AS (PARTITION BY carrier, fl_num, fl_date, crs_dep_time, origin_airport_id, dest_airport_id)
QUALIFY row_number() OVER (PARTITION BY carrier, fl_num, fl_date, crs_dep_time, origin_airport_id, dest_airport_id
  ORDER BY file DESC, line_no DESC) = 1"""

CONNECTION_RECORD_LINES = f"""SELECT '((' || carrier || ',' || coalesce(year::VARCHAR, '') || '),('
  || missed || ',' || connections || '))' AS line FROM ({MISSED_CONNECTIONS_BY_CARRIER})"""

MISSED_CONNECTION_REBOOKING = f"""WITH {_CONNECTABLE_CTE}, flown AS (
  SELECT carrier, year, origin_airport_id AS org, dest_airport_id AS dst, sched_dep, sched_dep + delay_min AS dep
  FROM timeline
), missed AS (
  SELECT a.carrier, a.year, f.org, f.dst, a.actual + 30 AS ready, f.dep
  FROM mv a JOIN flown f ON a.kind = 'arr' AND a.carrier = f.carrier AND a.airport = f.org AND a.year = f.year
    AND f.sched_dep - a.scheduled BETWEEN 30 AND 360
  WHERE f.dep - a.actual < 30
), waits AS (
  SELECT m.carrier, m.year, m.dep, (SELECT min(n.dep) FROM flown n
    WHERE n.carrier = m.carrier AND n.org = m.org AND n.dst = m.dst AND n.dep >= m.ready) AS next_dep
  FROM missed m
)
SELECT carrier, year, count(*)::BIGINT AS missed, count(next_dep)::BIGINT AS rebooked,
  avg(next_dep - dep)::DOUBLE AS mean_wait
FROM waits GROUP BY carrier, year"""

# Scheduled flights: scoring lines hold on-time position i in field i + 1 (1-based: i + 2).
ROUTE_SERVICE_PERIODS = f"""WITH {VALID_FLIGHTS_CTE}, monthly AS (
  SELECT carrier, origin_airport_id AS o, dest_airport_id AS d, date_trunc('month', fl_date)::DATE AS m, count(*) AS n
  FROM valid WHERE NOT coalesce(cancelled = 1, false) AND fl_date IS NOT NULL GROUP BY ALL
), starts AS (
  SELECT a.*, NOT EXISTS (FROM monthly b WHERE b.carrier IS NOT DISTINCT FROM a.carrier AND b.o = a.o AND b.d = a.d
    AND b.m = a.m - INTERVAL 1 MONTH) AS starts
  FROM monthly a
), runs AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY carrier, o, d ORDER BY m) AS run FROM starts
)
SELECT carrier, o, d, min(m), max(m), (date_diff('month', min(m), max(m)) + 1)::INT, sum(n)::BIGINT
FROM runs GROUP BY carrier, o, d, run"""

FARE_RESTATEMENTS = f"""WITH {VALID_FLIGHTS_CTE}, fares AS (
  SELECT carrier, year, month, avg_ticket_price AS price,
    starts_with(file, printf('ontime/%04d/%02d/', year, month)) AS on_time
  FROM valid WHERE avg_ticket_price >= 0 AND month BETWEEN 1 AND 12 AND year IS NOT NULL
)
SELECT carrier, year, month, count(*) FILTER (on_time), avg(price) FILTER (on_time), count(*), avg(price)
FROM fares GROUP BY carrier, year, month HAVING NOT bool_and(on_time)"""

_PLANNED_NAMES = ("fl_date", "carrier", "origin_airport_id", "dest_airport_id", "crs_dep_time", "crs_arr_time", "crs_elapsed_time")
_PLANNED_FIELDS = ", ".join(f"{_unq(f'f[{_POSITIONS[name] + 2}]')} AS {name}" for name in _PLANNED_NAMES)

PLANNED_ITINERARIES = f"""WITH {_CONNECTABLE_CTE}, plan_split AS (
  SELECT file, line_no, regexp_extract_all(',' || line, ',("(?:[^"]|"")*(?:"|$)|[^,]*)', 1) AS f
  FROM scoring_lines
), plan_named AS (SELECT file, line_no, {_PLANNED_FIELDS} FROM plan_split
), plan_typed AS (
  SELECT file, line_no, carrier, ({_int('origin_airport_id')}) AS org, ({_int('dest_airport_id')}) AS dst,
    CASE WHEN regexp_full_match(replace(fl_date, '/', '-'), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(replace(fl_date, '/', '-') AS DATE) END AS day,
    CASE WHEN regexp_full_match(crs_dep_time, '[0-9]{{3,4}}') THEN (crs_dep_time::INT // 100) * 60 + crs_dep_time::INT % 100 END AS dep_m,
    CASE WHEN regexp_full_match(crs_arr_time, '[0-9]{{3,4}}') THEN (crs_arr_time::INT // 100) * 60 + crs_arr_time::INT % 100 END AS arr_m,
    ({_int('crs_elapsed_time')}) AS elapsed
  FROM plan_named
), planned AS (
  SELECT file, line_no, carrier, org, dst, day, (day - DATE '1970-01-01')::BIGINT * 1440 + dep_m AS sched_dep,
    (day - DATE '1970-01-01')::BIGINT * 1440 + dep_m + elapsed + (arr_m - dep_m - elapsed + 720 + 1440 * 1000) % 1440 - 720 AS sched_arr
  FROM plan_typed
  WHERE length(carrier) = 2 AND org > 0 AND dst > 0 AND day IS NOT NULL AND dep_m IS NOT NULL AND arr_m IS NOT NULL AND elapsed IS NOT NULL
), pairs AS (
  SELECT a.org, b.dst, a.day, a.dst AS via, a.carrier, a.file AS f1, a.line_no AS l1, b.file AS f2, b.line_no AS l2,
    b.sched_dep - a.sched_arr AS layover, b.sched_arr AS lands
  FROM planned a JOIN planned b ON a.carrier = b.carrier AND a.dst = b.org AND b.dst <> a.org
    AND b.sched_dep - a.sched_arr BETWEEN 30 AND 360
), waits AS (SELECT DISTINCT carrier, via, layover FROM pairs
), risks AS (
  SELECT w.carrier, w.via, w.layover, count(*) FILTER (m.actual - m.scheduled > w.layover - 30) / count(*) AS risk
  FROM waits w JOIN mv m ON m.kind = 'arr' AND m.actual IS NOT NULL AND m.carrier = w.carrier AND m.airport = w.via
  GROUP BY ALL
)
SELECT org, dst, day, via, carrier, f1, l1, f2, l2, layover, risk
FROM pairs LEFT JOIN risks USING (carrier, via, layover)
QUALIFY row_number() OVER (PARTITION BY org, dst, day ORDER BY risk NULLS LAST, lands, f1, l1, f2, l2) = 1"""

# Query name to reference SQL.
FLIGHT_REFERENCE_SQL = {
    "route_service_periods": ROUTE_SERVICE_PERIODS,
    "fare_restatements": FARE_RESTATEMENTS,
    "planned_itineraries": PLANNED_ITINERARIES,
    "current_flights": CURRENT_FLIGHTS,
    "connection_record_lines": CONNECTION_RECORD_LINES,
    "missed_connection_rebooking": MISSED_CONNECTION_REBOOKING,
    "validate_flights": VALIDATE_FLIGHTS,
    "flight_rule_failures": FLIGHT_RULE_FAILURES,
    "ingest_stage_counts": INGEST_STAGE_COUNTS,
    "monthly_mean_fares": MONTHLY_MEAN_FARES,
    "reload_result_files": MONTHLY_MEAN_FARES,
    "monthly_median_fares": MONTHLY_MEDIAN_FARES,
    "monthly_upper_median_fares": MONTHLY_UPPER_MEDIAN_FARES,
    "busiest_carriers": BUSIEST_CARRIERS,
    "top_carrier_fare_series": TOP_CARRIER_FARE_SERIES,
    "fare_history": FARE_HISTORY,
    "fare_model_fits": FARE_MODEL_FITS,
    "flight_timeline": FLIGHT_TIMELINE,
    "missed_connections_by_carrier": MISSED_CONNECTIONS_BY_CARRIER,
    "missed_connections_by_airport": MISSED_CONNECTIONS_BY_AIRPORT,
    "ingest_flight_records": INGEST_FLIGHT_RECORDS,
    "connectable_flights": CONNECTABLE_FLIGHTS,
    "flight_clock_offsets": FLIGHT_CLOCK_OFFSETS,
    "model_ready_flights": MODEL_READY_FLIGHTS,
    "delay_features": DELAY_FEATURES,
    "flight_movements": FLIGHT_MOVEMENTS,
    "flight_connections": FLIGHT_CONNECTIONS,
    "missed_connections_reversed": MISSED_CONNECTIONS_REVERSED,
    "carrier_year_scorecard": CARRIER_YEAR_SCORECARD,
    "cheapest_carrier": CHEAPEST_CARRIER,
    "cheapest_carrier_by_elapsed": CHEAPEST_CARRIER_BY_ELAPSED,
    "compare_fare_predictors": COMPARE_FARE_PREDICTORS,
    "hub_connection_counts": HUB_CONNECTION_COUNTS,
    "delay_rate_by_route": DELAY_RATE_BY_ROUTE,
    "carrier_on_time_ranking": CARRIER_ON_TIME_RANKING,
    "route_fare_trend": ROUTE_FARE_TREND,
    "streaming_flight_validation": VALIDATE_FLIGHTS,
    "incremental_flight_load": VALIDATE_FLIGHTS,
    "streaming_monthly_fares": MONTHLY_MEAN_FARES,
    "streaming_missed_connections": MISSED_CONNECTIONS_BY_CARRIER,
}
