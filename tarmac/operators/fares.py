"""Ticket-price statistics per carrier and month, and simple fare models.

Fare rows are valid flights with a non-negative price and a month 1-12.  A
carrier is *active* when it has at least one valid flight (any price) in the
active year.  Monthly series pool all years; every row of a carrier repeats
its total number of fare rows.

Design notes for large inputs:

* The active flag and the carrier totals are aggregated in the same pass as
  the monthly statistics (partial aggregation happens map-side), and joined
  back as a small per-carrier table.  Spark's adaptive execution broadcasts
  that table only when its measured size is small, and falls back to a
  shuffle join otherwise.
* Exact medians never hold a group in one task: prices are counted per
  (carrier, month, price), the counts are range-partitioned so a busy group
  spans several partitions, and ranks come from per-partition running sums
  plus offsets computed on a small per-partition summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import checkpointed

ACTIVE_YEAR = 2015
# Points at which fare models are evaluated (miles or minutes).
PREDICTION_POINTS = (100.0, 500.0, 1000.0)
PREDICTORS = ("distance", "elapsed")


def is_fare_row() -> Column:
    """True for a valid flight whose price and month can be counted."""
    return F.coalesce(
        (F.col("avg_ticket_price") >= 0) & F.col("month").between(1, 12), F.lit(False)
    )


def _fare_month() -> Column:
    return F.when(is_fare_row(), F.col("month"))


def _fare_price() -> Column:
    return F.when(is_fare_row(), F.col("avg_ticket_price"))


def _in_active_year(active_year: int) -> Column:
    return F.coalesce(F.col("year") == active_year, F.lit(False))


def with_carrier_totals(groups: DataFrame) -> DataFrame:
    """Keep the fare months of active carriers and add ``total_flights``.

    ``groups`` has one row per (carrier, month) with ``cnt`` rows and the
    flag ``act``; ``month`` is NULL for the carrier's rows that are not fare
    rows.  A window over the carrier sees at most 13 rows per carrier, so
    the totals come from the same pass, with no second branch over the
    input."""
    per_carrier = Window.partitionBy("carrier")
    return (
        groups.withColumn("active", F.max("act").over(per_carrier))
        .withColumn(
            "total_flights",
            F.sum(F.when(F.col("month").isNotNull(), F.col("cnt")).otherwise(0)).over(per_carrier).cast("bigint"),
        )
        .filter(F.col("active") & F.col("month").isNotNull())
    )


def _month_groups(valid: DataFrame, active_year: int, *aggs: Column) -> DataFrame:
    return valid.groupBy("carrier", _fare_month().alias("month")).agg(
        *aggs,
        F.count(F.lit(1)).alias("cnt"),
        F.max(_in_active_year(active_year)).alias("act"),
    )


def carrier_summary(valid: DataFrame, active_year: int = ACTIVE_YEAR) -> DataFrame:
    """Per active carrier: ``total_flights``, the number of its fare rows."""
    return (
        with_carrier_totals(_month_groups(valid, active_year))
        .select("carrier", "total_flights")
        .distinct()
    )


def active_carriers(valid: DataFrame, active_year: int = ACTIVE_YEAR) -> DataFrame:
    """Carriers with at least one valid flight in the active year."""
    return valid.filter(F.col("year") == active_year).select("carrier").distinct()


def active_carrier_flights(valid: DataFrame, active_year: int = ACTIVE_YEAR) -> DataFrame:
    """All flights, of every year, of the carriers active in ``active_year``
    (a semi join with the small active-carrier set)."""
    return valid.join(active_carriers(valid, active_year), "carrier", "left_semi")


def monthly_mean_fares(valid: DataFrame, active_year: int = ACTIVE_YEAR) -> DataFrame:
    """Mean price per active carrier and month of year, all years pooled.

    One scan and one partially aggregated ``groupBy`` give the monthly
    sums, the fare-row counts and the active-year flag together."""
    groups = _month_groups(valid, active_year, F.sum(_fare_price()).alias("price_sum"))
    return with_carrier_totals(groups).select(
        "carrier", "month", (F.col("price_sum") / F.col("cnt")).alias("mean_price"), "total_flights"
    )


def _value_at_rank(rank: Column) -> Column:
    """Price whose run of equal values covers the 1-based ``rank``."""
    hit = (F.col("cum") - F.col("cnt") < rank) & (F.col("cum") >= rank)
    return F.max(F.when(hit, F.col("price")))


def _monthly_ranks(valid: DataFrame, active_year: int) -> DataFrame:
    """Lower and upper middle price per active carrier and month.

    Exact order statistics without holding any group in one task:

    1. rows are counted per (carrier, month, price), fully distributed;
    2. the counts are range-partitioned on (carrier, month, price), so each
       partition holds one contiguous slice of the global order and a busy
       group spans several partitions;
    3. per partition and group the row counts are summed (a small table),
       and a window over that table gives each slice the number of the
       group's rows in earlier slices;
    4. inside each slice a running count plus that offset is the rank of
       every distinct price, and only the prices covering the two middle
       ranks are kept.

    The sliced counts are checkpointed: it cuts the lineage and fixes each
    row's slice for the two reads.

    The carrier's non-fare rows (month NULL) ride along to carry the
    active-year flag."""
    counts = valid.groupBy("carrier", _fare_month().alias("month"), _fare_price().alias("price")).agg(
        F.count(F.lit(1)).alias("cnt"), F.max(_in_active_year(active_year)).alias("act")
    )
    # The slice number is stored with each row (a checkpoint in the shared
    # folder), so both uses below see the same slices.
    sliced = checkpointed(
        counts.repartitionByRange("carrier", "month", "price").withColumn("slice", F.spark_partition_id())
    )
    per_slice = sliced.groupBy("carrier", "month", "slice").agg(
        F.sum("cnt").alias("slice_n"), F.max("act").alias("slice_act")
    )
    group = Window.partitionBy("carrier", "month")
    earlier = group.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        per_slice.withColumn("offset", F.coalesce(F.sum("slice_n").over(earlier), F.lit(0)))
        .withColumn("n", F.sum("slice_n").over(group))
        .withColumn("group_act", F.max("slice_act").over(group))
        .drop("slice_n", "slice_act")
    )
    in_slice = Window.partitionBy("carrier", "month", "slice").orderBy("price").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Rows without a fare have no month, but they tell whether a carrier is active.
    same_slice = F.expr("s.carrier <=> o.carrier AND s.month <=> o.month AND s.slice = o.slice")
    ranked = (
        sliced.withColumn("run", F.sum("cnt").over(in_slice))
        .alias("s")
        .join(offsets.alias("o"), same_slice)
        .select("s.*", "o.offset", "o.n", "o.group_act")
        .withColumn("cum", F.col("offset") + F.col("run"))
    )
    lower = F.floor((F.col("n") + 1) / 2)
    upper = F.floor(F.col("n") / 2) + 1

    def covers(rank: Column) -> Column:
        return (F.col("cum") - F.col("cnt") < rank) & (F.col("cum") >= rank)

    mids = (
        ranked.filter(covers(lower) | covers(upper))
        .groupBy("carrier", "month")
        .agg(
            _value_at_rank(lower).alias("lower_mid"),
            _value_at_rank(upper).alias("upper_mid"),
            F.max("n").alias("cnt"),
            F.max("group_act").alias("act"),
        )
    )
    return with_carrier_totals(mids)


def monthly_median_fares(valid: DataFrame, active_year: int = ACTIVE_YEAR) -> DataFrame:
    """Exact median price per active carrier and month (even counts average
    the two middle values)."""
    return _monthly_ranks(valid, active_year).select(
        "carrier",
        "month",
        ((F.col("lower_mid") + F.col("upper_mid")) / 2).alias("median_price"),
        "total_flights",
    )


def monthly_upper_median_fares(valid: DataFrame, active_year: int = ACTIVE_YEAR) -> DataFrame:
    """Upper median per active carrier and month: the sorted value at 0-based
    position ``n / 2``.  Exact, and never below the median."""
    return _monthly_ranks(valid, active_year).select(
        "carrier", "month", F.col("upper_mid").alias("median_price"), "total_flights"
    )


def approx_monthly_median_fares(
    valid: DataFrame, active_year: int = ACTIVE_YEAR, accuracy: int = 10000
) -> DataFrame:
    """Approximate median per active carrier and month with a mergeable
    quantile sketch; the rank error is at most ``n / accuracy`` and the
    result is always one of the group's prices."""
    groups = _month_groups(
        valid, active_year, F.percentile_approx(_fare_price(), 0.5, accuracy).alias("approx_median_price")
    )
    return with_carrier_totals(groups).select("carrier", "month", "approx_median_price", "total_flights")


def carrier_route_share(valid: DataFrame) -> DataFrame:
    """Each carrier's share of the flights per route (ordered pair of airport
    ids) and year, cancelled flights included.  The window sees one row per
    carrier of a route and year."""
    route = ["year", "origin_airport_id", "dest_airport_id"]
    counts = valid.groupBy(*route, "carrier").agg(F.count(F.lit(1)).alias("flights"))
    total = F.sum("flights").over(Window.partitionBy(*route))
    return counts.withColumn("route_flights", total).withColumn("share", F.col("flights") / F.col("route_flights"))


def route_service_periods(valid: DataFrame) -> DataFrame:
    """The unbroken runs of months in which each carrier served a route
    (ordered pair of airport ids), by the date of its flights; cancelled
    flights are no service.

    Flights are counted per month first, so the windows see one row per month
    of a carrier's route.  In an unbroken run, a month's number less its
    place among the months served stays the same."""
    keys = ["carrier", "origin_airport_id", "dest_airport_id"]
    flown = valid.filter(~F.coalesce(F.col("cancelled") == 1, F.lit(False)) & F.col("fl_date").isNotNull())
    monthly = flown.groupBy(*keys, F.trunc("fl_date", "month").alias("served")).agg(F.count(F.lit(1)).alias("flights"))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("served"))
    runs = monthly.withColumn("run", F.year("served") * 12 + F.month("served") - place)
    return runs.groupBy(*keys, "run").agg(
        F.min("served").alias("first_month"),
        F.max("served").alias("last_month"),
        F.count(F.lit(1)).cast("int").alias("months"),
        F.sum("flights").alias("flights"),
    ).drop("run")


def fare_restatements(valid: DataFrame) -> DataFrame:
    """Monthly mean fares that changed after they were first known: per
    carrier, year and month with late records, the flights and mean price
    without them (``first_``) and with them (``final_``).

    A record is on time when it arrived in the file folder of its own month,
    ``ontime/<year>/<month>/``."""
    home = F.format_string("ontime/%04d/%02d/", "year", "month")
    on_time = F.coalesce(F.startswith("file", home), F.lit(False))
    rows = valid.filter(is_fare_row() & F.col("year").isNotNull())
    monthly = rows.groupBy("carrier", "year", "month").agg(
        F.count_if(on_time).alias("first_flights"),
        F.avg(F.when(on_time, F.col("avg_ticket_price"))).alias("first_mean"),
        F.count(F.lit(1)).alias("final_flights"),
        F.avg("avg_ticket_price").alias("final_mean"),
    )
    return monthly.filter("final_flights > first_flights")


def route_fare_trend(valid: DataFrame) -> DataFrame:
    """Mean fare per origin-destination pair and year, with the change from
    the route's previous year that has fares.  The fare rows are partially
    aggregated per (route, year); the window over a route's years sees one
    row per year."""
    yearly = (
        valid.filter(is_fare_row())
        .groupBy("origin", "dest", "year")
        .agg(F.count(F.lit(1)).alias("flights"), F.avg("avg_ticket_price").alias("mean_price"))
    )
    route = Window.partitionBy("origin", "dest").orderBy(F.asc_nulls_first("year"))
    return yearly.withColumn("change", F.col("mean_price") - F.lag("mean_price").over(route)).select(
        "origin", "dest", "year", "flights", "mean_price", "change"
    )


def busiest_carriers(valid: DataFrame, k: int = 10, active_year: int = ACTIVE_YEAR) -> DataFrame:
    """The ``k`` active carriers with most fare rows, ties by carrier."""
    top = carrier_summary(valid, active_year).orderBy(F.desc("total_flights"), "carrier").limit(k)
    order = Window.orderBy(F.desc("total_flights"), "carrier")
    return top.select(F.row_number().over(order).alias("rank"), "carrier", "total_flights")


def top_carrier_series(monthly: DataFrame, busiest: DataFrame) -> DataFrame:
    """Rows of a monthly series whose carrier is among the busiest."""
    return monthly.join(busiest.select("carrier"), "carrier", "left_semi")


def fare_history(valid: DataFrame, active_year: int = ACTIVE_YEAR) -> DataFrame:
    """Price, actual elapsed time and distance of flights by active carriers
    in every year other than the active one (a missing year passes)."""
    other_years = valid.filter(~F.coalesce(F.col("year") == active_year, F.lit(False)))
    return other_years.join(active_carriers(valid, active_year), "carrier", "left_semi").select(
        "file",
        "line_no",
        "carrier",
        F.col("avg_ticket_price").alias("price"),
        F.col("actual_elapsed_time").alias("elapsed"),
        "distance",
    )


def _mean(x: Column) -> Column:
    """The mean, without rounding where all values are equal."""
    return F.when(F.min(x) == F.max(x), F.min(x)).otherwise(F.avg(x))


def _moments(x: Column, y: Column, tag: str) -> list[Column]:
    return [
        _mean(x).alias(f"{tag}_mean"),
        (F.var_pop(x) * F.count(x)).alias(f"{tag}_sxx"),
        (F.covar_pop(x, y) * F.count(x)).alias(f"{tag}_sxy"),
    ]


def _fit_aggregates(use: Column) -> list[Column]:
    """Moments of the complete rows selected by ``use``: a row outside is
    turned into NULLs, which every aggregate below ignores."""
    price = F.when(use, F.col("price").cast("double"))
    dist = F.when(use, F.col("distance").cast("double"))
    elapsed = F.when(use, F.col("elapsed").cast("double"))
    return [
        F.count(price).alias("n"),
        _mean(price).alias("y_mean"),
        (F.var_pop(price) * F.count(price)).alias("syy"),
        *_moments(dist, price, "distance"),
        *_moments(elapsed, price, "elapsed"),
        (F.covar_pop(dist, elapsed) * F.count(price)).alias("distance_elapsed"),
    ]


def _is_complete() -> Column:
    return F.coalesce(
        F.col("price").isNotNull()
        & F.col("elapsed").isNotNull()
        & F.col("distance").isNotNull()
        & (F.col("price") >= 0),
        F.lit(False),
    )


def _unpivot_predictors(stats: DataFrame) -> DataFrame:
    rows = [
        F.struct(
            F.lit(p).alias("predictor"),
            F.col(f"{p}_mean").alias("x_mean"),
            F.col(f"{p}_sxx").alias("sxx"),
            F.col(f"{p}_sxy").alias("sxy"),
        )
        for p in PREDICTORS
    ]
    return stats.select("carrier", "n", "y_mean", "syy", F.inline(F.array(*rows)))


def fit_statistics(history: DataFrame) -> DataFrame:
    """Per carrier and predictor: ``n``, means, centred sums of squares and
    cross-products over the complete rows of a fare history.

    Both predictors are aggregated in the same pass (no row is duplicated);
    the tiny per-carrier result is then unpivoted.  Spark's variance and
    covariance aggregates are numerically stable and merge partial states."""
    stats = history.groupBy("carrier").agg(*_fit_aggregates(_is_complete()))
    return _unpivot_predictors(stats.filter(F.col("n") > 0))


def carrier_moments(valid: DataFrame, active_year: int = ACTIVE_YEAR, by: tuple[str, ...] = ("carrier",)) -> DataFrame:
    """Whether each carrier flew in the active year, and the moments of its
    complete rows of other years.  Both come from one aggregation, so the
    flights are read once and no join is needed."""
    rows = valid.select(
        *(c for c in by if c != "carrier"),
        "carrier",
        "year",
        F.col("avg_ticket_price").alias("price"),
        F.col("actual_elapsed_time").alias("elapsed"),
        "distance",
    )
    in_year = F.coalesce(F.col("year") == active_year, F.lit(False))
    return rows.groupBy(*by).agg(F.max(in_year).alias("active"), *_fit_aggregates(~in_year & _is_complete()))


def fit_statistics_from_valid(valid: DataFrame, active_year: int = ACTIVE_YEAR) -> DataFrame:
    """:func:`fit_statistics` of :func:`fare_history` in one aggregation over
    the valid flights."""
    return active_statistics(carrier_moments(valid, active_year))


def active_statistics(moments: DataFrame) -> DataFrame:
    """:func:`fit_statistics` of the active carriers from their moments."""
    return _unpivot_predictors(moments.filter(F.col("active") & (F.col("n") > 0)))


def merge_moments(parts: DataFrame) -> DataFrame:
    """The moments per carrier from those of parts of the flights, as if the
    flights had been read together.

    Sums of squares and products are moved from each part's means to the
    common ones, which stays exact where plain sums of squares would cancel."""
    carrier = Window.partitionBy("carrier")
    # Measured from the least mean, so that equal means stay equal to the last bit.
    mean = {
        c: F.min(c).over(carrier) + F.sum(F.col("n") * F.col(f"{c}_above")).over(carrier) / F.nullif(F.sum("n").over(carrier), F.lit(0))
        for c in ("y_mean", *(f"{p}_mean" for p in PREDICTORS))
    }
    parts = parts.select("*", *((F.col(c) - F.min(c).over(carrier)).alias(f"{c}_above") for c in mean))
    parts = parts.select("*", *(m.alias(f"all_{c}") for c, m in mean.items()))

    def moved(total: str, x: str, y: str) -> Column:
        return F.sum(F.col(total) + F.col("n") * (F.col(x) - F.col(f"all_{x}")) * (F.col(y) - F.col(f"all_{y}"))).alias(total)

    return parts.groupBy("carrier").agg(
        F.max("active").alias("active"),
        F.sum("n").alias("n"),
        *(F.first(f"all_{c}").alias(c) for c in mean),
        moved("syy", "y_mean", "y_mean"),
        moved("distance_elapsed", "distance_mean", "elapsed_mean"),
        *(moved(f"{p}_sxx", f"{p}_mean", f"{p}_mean") for p in PREDICTORS),
        *(moved(f"{p}_sxy", f"{p}_mean", "y_mean") for p in PREDICTORS),
    )


def joint_fare_fits(moments: DataFrame) -> DataFrame:
    """Per active carrier the least-squares plane ``price = intercept +
    per_mile * distance + per_minute * elapsed`` and its r2.

    The normal equations of two predictors are solved from the moments.  All
    four values are null when the flights fit more than one plane equally
    well: fewer than 3 rows, a constant distance or elapsed time, or points
    on one line (but for a share of 1e-12 of their spread, the limit of
    double precision).  r2 alone is null when only the price is constant."""
    dd, ee, de = F.col("distance_sxx"), F.col("elapsed_sxx"), F.col("distance_elapsed")
    dy, ey = F.col("distance_sxy"), F.col("elapsed_sxy")
    spread = dd * ee - de * de
    spread = F.when((F.col("n") >= 3) & (spread > dd * ee * 1e-12), spread)
    fits = moments.filter(F.col("active") & (F.col("n") > 0)).select(
        "*", ((dy * ee - ey * de) / spread).alias("per_mile"), ((ey * dd - dy * de) / spread).alias("per_minute")
    )
    explained = F.col("per_mile") * dy + F.col("per_minute") * ey
    return fits.select(
        "carrier",
        "n",
        (F.col("y_mean") - F.col("per_mile") * F.col("distance_mean") - F.col("per_minute") * F.col("elapsed_mean")).alias("intercept"),
        "per_mile",
        "per_minute",
        F.when(F.col("per_mile").isNotNull() & (F.col("syy") > 0), F.least(explained / F.nullif("syy", F.lit(0.0)), F.lit(1.0))).alias("r2"),
    )


def fits_from_statistics(stats: DataFrame) -> DataFrame:
    """Least-squares line ``price = intercept + slope * x`` and its r2.

    slope and intercept are NULL when x is constant or n < 2; r2 is NULL then
    and when the price is constant."""
    slope = F.when((F.col("n") >= 2) & (F.col("sxx") > 0), F.col("sxy") / F.col("sxx"))
    return (
        stats.withColumn("slope", slope)
        .withColumn("intercept", F.col("y_mean") - F.col("slope") * F.col("x_mean"))
        .withColumn("rss", F.greatest(F.col("syy") - F.col("slope") * F.col("sxy"), F.lit(0.0)))
        .withColumn(
            "r2",
            F.when(
                F.col("slope").isNotNull() & (F.col("syy") > 0),
                1 - F.col("rss") / F.col("syy"),
            ),
        )
    )


def fare_model_fits(history: DataFrame) -> DataFrame:
    """Two simple least-squares fits per carrier (distance and elapsed)."""
    return model_fits(fit_statistics(history))


def model_fits(stats: DataFrame) -> DataFrame:
    """Fits from :func:`fit_statistics` output."""
    return fits_from_statistics(stats).select("carrier", "predictor", "n", "slope", "intercept", "r2")


def fare_predictions(history: DataFrame, predictor: str = "distance", points=PREDICTION_POINTS) -> DataFrame:
    """Fitted price and 95% prediction interval per carrier at each point."""
    return predictions(fit_statistics(history), predictor, points)


def predictions(stats: DataFrame, predictor: str = "distance", points=PREDICTION_POINTS) -> DataFrame:
    """Predictions with intervals from :func:`fit_statistics` output."""
    from tarmac.functions.stats import student_t_quantile

    fits = fits_from_statistics(stats).filter(F.col("predictor") == predictor)
    df = F.col("n") - 2
    t = student_t_quantile(F.lit(0.975), df.cast("double"))
    x = F.col("x")
    fit = F.col("intercept") + F.col("slope") * x
    s2 = F.col("rss") / df
    half = F.col("t") * F.sqrt(
        s2 * (1 + 1 / F.col("n") + (x - F.col("x_mean")) ** 2 / F.col("sxx"))
    )
    usable = F.col("slope").isNotNull() & (F.col("n") >= 3)
    return (
        fits.withColumn("x", F.explode(F.array(*[F.lit(float(p)) for p in points])))
        .withColumn("t", F.when(F.col("n") >= 3, t))
        .select(
            "carrier",
            "x",
            fit.alias("fit"),
            F.when(usable, fit - half).alias("lower"),
            F.when(usable, fit + half).alias("upper"),
        )
    )


def cheapest_carrier(fits: DataFrame, predictor: str, points=PREDICTION_POINTS, k: int = 1) -> DataFrame:
    """Carriers ranked by the summed fitted price at the points, lowest
    first; NULL scores rank last and ties go to the smaller carrier."""
    score = sum((F.col("intercept") + F.col("slope") * float(p) for p in points), F.lit(0.0))
    return (
        fits.filter(F.col("predictor") == predictor)
        .select("carrier", score.alias("score"))
        .orderBy(F.asc_nulls_last("score"), "carrier")
        .limit(k)
    )


def compare_predictors(fits: DataFrame) -> DataFrame:
    """Which predictor explains price better: mean slope and the summed
    unexplained share ``1 - r2`` per predictor; the smaller sum is best and
    distance wins a tie."""
    per = fits.groupBy("predictor").agg(
        F.avg("slope").alias("mean_slope"),
        F.sum(1 - F.col("r2")).alias("unexplained"),
    )
    both = Window.partitionBy(F.lit(1))
    best_value = F.min("unexplained").over(both)
    distance_value = F.max(F.when(F.col("predictor") == "distance", F.col("unexplained"))).over(both)
    is_best = (
        F.when(F.col("unexplained").isNull(), F.lit(False))
        .when(F.col("predictor") == "distance", F.col("unexplained") == best_value)
        .otherwise(
            (F.col("unexplained") == best_value)
            & F.coalesce(distance_value != best_value, F.lit(True))
        )
    )
    all_null = F.min("unexplained").over(both).isNull()
    is_best = F.when(all_null, F.col("predictor") == "distance").otherwise(is_best)
    return per.select("predictor", "mean_slope", "unexplained", is_best.alias("is_best"))
