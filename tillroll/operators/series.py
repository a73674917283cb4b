"""Daily sales series: rollups, coverage, decomposition and forecast features.

A series is identified by its ``keys`` columns (``series_key`` for store
department series, ``country`` for sales by country).  Windows are
partitioned by the keys, so each series is one window partition; a series
spans at most a few years of days, which bounds every partition.  Lags and
rolling frames count observed rows, not calendar days: a missing day is
skipped, so ``lag_7`` need not be a week earlier.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.expr import join_null_safe
from tillroll.session import shuffle_partitions

KEYS = ("series_key",)
LAGS = (1, 2, 3, 7, 14, 30)
ROLLING = (7, 14, 30)
CALENDAR_FEATURES = ["day_of_week", "month", "quarter", "year", "day_of_year", "week_of_year",
                     "is_weekend"]
LAG_FEATURES = [f"lag_{n}" for n in LAGS]
ROLLING_FEATURES = [f"{s}_{n}" for n in ROLLING for s in ("mean", "std")]
FEATURES = CALENDAR_FEATURES + LAG_FEATURES + ROLLING_FEATURES


def _w(keys: Sequence[str], date: str = "day"):
    return Window.partitionBy(*keys).orderBy(date)


def observed(points: DataFrame, keys: Sequence[str] = KEYS, date: str = "day",
             value: str = "sales") -> DataFrame:
    """Rows with a value, one per series and day, partitioned by series.

    Rows sharing a series and day are copies of one point; the partitioning by
    series also serves the deduplication and every later window.  Their work is large
    for the size of the rows, so the number of partitions is fixed: Spark would merge
    them by size, down to about one a core.
    """
    keys = list(keys)
    return (points.where(F.col(value).isNotNull())
            .select(*keys, F.col(date).cast("date").alias(date), F.col(value).cast("double").alias(value))
            .repartition(shuffle_partitions(points.sparkSession), *keys)
            .dropDuplicates(keys + [date]))


def daily_sales(tx: DataFrame, keys: Sequence[str] = ("country",)) -> DataFrame:
    """Total line amount per series and observed calendar day; absent days stay absent."""
    return (tx.groupBy(*keys, F.to_date("invoice_ts").alias("date"))
            .agg(F.sum("total_sales").alias("sales")))


def week_end(day) -> F.Column:
    """The Sunday on or after ``day`` (weeks run Monday to Sunday)."""
    return F.date_add(day, 6 - F.weekday(day))


def weekly_sales(series: DataFrame, keys: Sequence[str] = KEYS, date: str = "day",
                 value: str = "sales") -> DataFrame:
    """Monday-to-Sunday sums labelled by the Sunday; weeks without rows are 0."""
    keys = list(keys)
    sums = (series.groupBy(*keys, week_end(F.col(date)).alias("week_end"))
            .agg(F.sum(value).alias("sales")))
    spine = (sums.groupBy(*keys).agg(F.min("week_end").alias("a"), F.max("week_end").alias("b"))
             .select(*keys, F.explode(F.sequence("a", "b", F.expr("INTERVAL 7 DAYS"))).alias("week_end")))
    out = join_null_safe(spine, sums, keys + ["week_end"], "left")
    return out.select(*keys, "week_end", F.coalesce("sales", F.lit(0.0)).alias("sales"))


def monthly_sales(series: DataFrame, keys: Sequence[str] = KEYS, date: str = "day",
                  value: str = "sales") -> DataFrame:
    """Calendar-month sums labelled by month end; months without rows are 0."""
    keys = list(keys)
    sums = (series.groupBy(*keys, F.trunc(F.col(date), "month").alias("m"))
            .agg(F.sum(value).alias("sales")))
    spine = (sums.groupBy(*keys).agg(F.min("m").alias("a"), F.max("m").alias("b"))
             .select(*keys, F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 MONTH"))).alias("m")))
    out = join_null_safe(spine, sums, keys + ["m"], "left")
    return out.select(*keys, F.last_day("m").alias("month_end"),
                      F.coalesce("sales", F.lit(0.0)).alias("sales"))


def series_coverage(series: DataFrame, keys: Sequence[str] = KEYS, date: str = "day") -> DataFrame:
    """Observed days, Sunday-ending weeks and calendar months spanned, first and last date."""
    keys = list(keys)
    g = series.groupBy(*keys).agg(F.count(F.lit(1)).alias("days"), F.min(date).alias("first_date"),
                                  F.max(date).alias("last_date"))
    weeks = F.datediff(week_end(F.col("last_date")), week_end(F.col("first_date"))) / 7 + 1
    months = F.months_between(F.trunc("last_date", "month"), F.trunc("first_date", "month")) + 1
    return g.select(*keys, "days", weeks.cast("bigint").alias("weeks"),
                    months.cast("bigint").alias("months"), "first_date", "last_date")


def seasonal_decompose(monthly: DataFrame, period: int = 12, keys: Sequence[str] = KEYS,
                       date: str = "month_end", value: str = "sales") -> DataFrame:
    """Additive decomposition with a centred 2x12 moving-average trend.

    Series with fewer than two periods of rows give no rows.  ``trend`` is NULL
    for the first and last ``period / 2`` rows; ``seasonal`` is the phase mean
    of ``observed - trend`` minus the mean over phases; ``resid`` is the rest.
    """
    keys = list(keys)
    half = period // 2
    w = _w(keys, date)
    y = F.col(value)
    t = (monthly.withColumn("t", F.row_number().over(w) - 1)
         .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(*keys))))
    t = t.where(F.col("n") >= 2 * period)
    full = F.sum(y).over(w.rowsBetween(-half, half))
    ends = F.lag(y, half).over(w) + F.lead(y, half).over(w)
    trend = F.when((F.col("t") >= half) & (F.col("t") <= F.col("n") - half - 1),
                   (full - 0.5 * ends) / float(period))
    t = t.withColumn("trend", trend).withColumn("phase", F.col("t") % period)
    phase_mean = F.avg(F.when(F.col("trend").isNotNull(), y - F.col("trend"))).over(
        Window.partitionBy(*keys, "phase"))
    t = t.withColumn("_pm", phase_mean)
    # mean of the per-phase means: each phase's mean counted once (on its first row)
    first_of_phase = F.row_number().over(Window.partitionBy(*keys, "phase").orderBy("t")) == 1
    t = t.withColumn("_first", first_of_phase)
    t = t.withColumn("_centre", F.avg(F.when(F.col("_first"), F.col("_pm"))).over(Window.partitionBy(*keys)))
    seasonal = F.col("_pm") - F.col("_centre")
    return t.select(*keys, date, y.alias("observed"), "trend", seasonal.alias("seasonal"),
                    (y - F.col("trend") - seasonal).alias("resid"))


def calendar_features(series: DataFrame, date: str = "day") -> DataFrame:
    """Day of week (Monday 0), month, quarter, year, day of year, ISO week, weekend flag."""
    d = F.col(date)
    return (series.withColumn("day_of_week", F.weekday(d).cast("int"))
            .withColumn("month", F.month(d).cast("int")).withColumn("quarter", F.quarter(d).cast("int"))
            .withColumn("year", F.year(d).cast("int")).withColumn("day_of_year", F.dayofyear(d).cast("int"))
            .withColumn("week_of_year", F.weekofyear(d).cast("int"))
            .withColumn("is_weekend", F.weekday(d).isin(5, 6).cast("int")))


def lag_features(series: DataFrame, lags: Sequence[int] = LAGS, keys: Sequence[str] = KEYS,
                 date: str = "day", value: str = "sales") -> DataFrame:
    """The value ``n`` observed rows earlier, for each ``n`` in ``lags``."""
    w = _w(keys, date)
    out = series
    for n in lags:
        out = out.withColumn(f"lag_{n}", F.lag(value, n).over(w))
    return out


def rolling_features(series: DataFrame, windows: Sequence[int] = ROLLING,
                     keys: Sequence[str] = KEYS, date: str = "day", value: str = "sales",
                     include_current: bool = True) -> DataFrame:
    """Trailing mean and sample deviation over ``n`` rows; NULL until the frame is full.

    With ``include_current`` (the default) the frame ends at the current row,
    so the day's own value is inside it; otherwise it ends the row before.
    """
    w = _w(keys, date)
    out = series
    for n in windows:
        frame = w.rowsBetween(1 - n, 0) if include_current else w.rowsBetween(-n, -1)
        full = F.count(value).over(frame) == n
        out = (out.withColumn(f"mean_{n}", F.when(full, F.avg(value).over(frame)))
               .withColumn(f"std_{n}", F.when(full, F.stddev_samp(value).over(frame))))
    return out


def supervised_frame(series: DataFrame, keys: Sequence[str] = KEYS, date: str = "day",
                     value: str = "sales") -> DataFrame:
    """Sales beside the 19 calendar, lag and rolling features, without incomplete rows."""
    keys = list(keys)
    f = rolling_features(lag_features(calendar_features(series, date), keys=keys, date=date, value=value),
                         keys=keys, date=date, value=value)
    return f.dropna(subset=FEATURES).select(*keys, date, value, *FEATURES)


def chronological_split(frame: DataFrame, fraction: float = 0.8, keys: Sequence[str] = KEYS,
                        date: str = "day") -> DataFrame:
    """Adds ``position`` (1-based in day order) and ``split``: the first floor(fraction n)
    rows of each series are 'train', the rest 'test'."""
    keys = list(keys)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    out = frame.withColumn("position", F.row_number().over(_w(keys, date)).cast("int")).withColumn("_n", n)
    split = F.when(F.col("position") <= F.floor(F.col("_n") * fraction), "train").otherwise("test")
    return out.withColumn("split", split).drop("_n")


def series_tail(series: DataFrame, n: int = 90, keys: Sequence[str] = KEYS, date: str = "day") -> DataFrame:
    """The last ``n`` observed days of each series, ``back`` = 1 for the latest."""
    keys = list(keys)
    back = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col(date).desc()))
    return series.withColumn("back", back.cast("int")).where(F.col("back") <= n)


def wide_scaled(split: DataFrame, features: Sequence[str] = tuple(FEATURES),
                keys: Sequence[str] = KEYS, date: str = "day") -> DataFrame:
    """Rows of ``split`` with every feature replaced by its z-score, in place.

    Means and population deviations come from each series' train rows (one
    window over the series, so one shuffle for all features); ``x - mean``
    when the deviation is 0.  Series without train rows are dropped.
    """
    w = Window.partitionBy(*keys)
    train = F.col("split") == "train"
    cols = []
    for c in features:
        x = F.col(c).cast("double")
        m = F.avg(F.when(train, x)).over(w)
        sd = F.stddev_pop(F.when(train, x)).over(w)
        cols.append(((x - m) / F.when(sd > 0, sd).otherwise(1.0)).alias(c))
    has_train = F.max(train.cast("int")).over(w) == 1
    return (split.select(*keys, date, "sales", "split", *cols, has_train.alias("_t"))
            .where("_t").drop("_t"))


def standardize_features(split: DataFrame, features: Sequence[str] = tuple(FEATURES),
                         keys: Sequence[str] = KEYS, date: str = "day") -> DataFrame:
    """``wide_scaled`` in long form: one row per series, day and feature with its ``z``."""
    scaled = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("z")) for c in features]))
    return (wide_scaled(split, features, keys, date).select(*keys, date, scaled.alias("kv"))
            .select(*keys, date, "kv.feature", "kv.z"))


def sales_slumps(series: DataFrame, share: float = 0.85, weeks: int = 8, keys: Sequence[str] = KEYS,
                 date: str = "day", value: str = "sales") -> DataFrame:
    """Runs of days that sold less than ``share`` of what is usual for the weekday.

    Usual is the median of the same weekday in the ``weeks`` weeks before.  Days without a
    row do not end a run, other days that are not low do.  Returns one row per run: its
    first and last day, low days, sales, usual_sales and missed, the difference.
    """
    keys = list(keys)
    day_number = F.datediff(F.col(date), F.lit("1970-01-01").cast("date"))
    same_weekday = Window.partitionBy(*keys, F.weekday(date)).orderBy(day_number).rangeBetween(-7 * weeks, -7)
    before, n = F.col("_before"), F.size("_before")
    median = (before[F.floor((n - 1) / 2).cast("int")] + before[F.floor(n / 2).cast("int")]) / 2
    usual = (series.where(~F.isnan(value)).withColumn("_before", F.sort_array(F.collect_list(value).over(same_weekday)))
             .withColumn("_usual", F.when(n > 0, median)))
    short = share * F.col("_usual") - F.col(value)
    low = F.coalesce((F.col("_usual") > 0) & (short > 1e-9 * F.col("_usual")), F.lit(False))
    run = F.count_if(~F.col("_low")).over(_w(keys, date).rowsBetween(Window.unboundedPreceding, 0))
    return (usual.withColumn("_low", low).withColumn("_run", run).where("_low").groupBy(*keys, "_run")
            .agg(F.min(date).alias("first_day"), F.max(date).alias("last_day"), F.count("*").alias("days"),
                 F.sum(value).alias("sales"), F.sum("_usual").alias("usual_sales"))
            .withColumn("missed", F.col("usual_sales") - F.col("sales")).drop("_run"))
