"""Series queries: daily sales, rollups, coverage, decomposition, features, split and
simple outlooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import models, outlook, series
from tillroll.operators.cleaning import clean_sales_lines
from tillroll.plans.lines import VALID_SALE_SQL
from tillroll.session import materialize
from tillroll.sources.tables import invoice_lines, series_points


def observed(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.observed(series_points(spark, base_dir))


OBSERVED_SQL = "SELECT DISTINCT series_key, day, sales FROM series_points WHERE sales IS NOT NULL"


def daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total sales per country and observed day over clean sales lines."""
    return series.daily_sales(clean_sales_lines(invoice_lines(spark, base_dir)), ["country"])


DAILY_SALES_SQL = f"""
SELECT country, CAST(invoice_ts AS DATE) AS date, sum(CAST(quantity AS DOUBLE) * price) AS sales
FROM invoice_lines WHERE {VALID_SALE_SQL} GROUP BY 1, 2
"""


def weekly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monday-to-Sunday sums per series, labelled by the Sunday, empty weeks 0."""
    return series.weekly_sales(observed(spark, base_dir))


WEEKLY_SALES_SQL = f"""
WITH o AS ({OBSERVED_SQL}),
s AS (SELECT series_key, CAST(day + to_days(CAST(7 - isodow(day) AS INTEGER)) AS DATE) AS week_end, sum(sales) AS sales
      FROM o GROUP BY 1, 2),
sp AS (SELECT series_key, unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY)) AS week_end
       FROM s GROUP BY 1)
SELECT sp.series_key, CAST(sp.week_end AS DATE) AS week_end, coalesce(s.sales, 0.0) AS sales
FROM sp LEFT JOIN s ON s.series_key = sp.series_key AND s.week_end = CAST(sp.week_end AS DATE)
"""


def monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar-month sums per series, labelled by month end, empty months 0."""
    return series.monthly_sales(observed(spark, base_dir))


MONTHLY_SALES_SQL = f"""
WITH o AS ({OBSERVED_SQL}),
s AS (SELECT series_key, date_trunc('month', day) AS m, sum(sales) AS sales FROM o GROUP BY 1, 2),
sp AS (SELECT series_key, unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS m FROM s GROUP BY 1)
SELECT sp.series_key, CAST(last_day(sp.m) AS DATE) AS month_end, coalesce(s.sales, 0.0) AS sales
FROM sp LEFT JOIN s ON s.series_key = sp.series_key AND s.m = CAST(sp.m AS DATE)
"""


def series_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed days, weeks and months spanned, first and last date per series."""
    return series.series_coverage(observed(spark, base_dir))


SERIES_COVERAGE_SQL = f"""
WITH o AS ({OBSERVED_SQL}),
g AS (SELECT series_key, count(*) AS days, min(day) AS first_date, max(day) AS last_date FROM o GROUP BY 1)
SELECT series_key, days,
       CAST(date_diff('day', CAST(first_date + to_days(CAST(7 - isodow(first_date) AS INTEGER)) AS DATE),
                      CAST(last_date + to_days(CAST(7 - isodow(last_date) AS INTEGER)) AS DATE)) / 7 + 1 AS BIGINT)
         AS weeks,
       CAST(date_diff('month', date_trunc('month', first_date), date_trunc('month', last_date)) + 1 AS BIGINT)
         AS months,
       first_date, last_date
FROM g
"""


def seasonal_decompose(spark: SparkSession, base_dir: str) -> DataFrame:
    """Additive trend, seasonal and residual parts of each series' monthly sales."""
    return series.seasonal_decompose(series.monthly_sales(observed(spark, base_dir)))


SEASONAL_DECOMPOSE_SQL = f"""
WITH m AS ({MONTHLY_SALES_SQL}),
t AS (SELECT *, row_number() OVER (PARTITION BY series_key ORDER BY month_end) - 1 AS t,
             count(*) OVER (PARTITION BY series_key) AS n FROM m),
tr AS (SELECT *, CASE WHEN t >= 6 AND t <= n - 7 THEN
         (sum(sales) OVER (PARTITION BY series_key ORDER BY month_end ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING)
          - 0.5 * lag(sales, 6) OVER (PARTITION BY series_key ORDER BY month_end)
          - 0.5 * lead(sales, 6) OVER (PARTITION BY series_key ORDER BY month_end)) / 12.0 END AS trend
       FROM t WHERE n >= 24),
ph AS (SELECT series_key, t % 12 AS phase, avg(sales - trend) AS pm FROM tr WHERE trend IS NOT NULL GROUP BY 1, 2),
c AS (SELECT series_key, avg(pm) AS centre FROM ph GROUP BY 1)
SELECT tr.series_key, tr.month_end, tr.sales AS observed, tr.trend, ph.pm - c.centre AS seasonal,
       tr.sales - tr.trend - (ph.pm - c.centre) AS resid
FROM tr JOIN ph ON ph.series_key = tr.series_key AND ph.phase = tr.t % 12 JOIN c ON c.series_key = tr.series_key
"""


def calendar_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar parts of every observed day of every series."""
    return series.calendar_features(observed(spark, base_dir))


CALENDAR_SQL = """CAST(isodow(day) - 1 AS INTEGER) AS day_of_week, CAST(month(day) AS INTEGER) AS month,
       CAST(quarter(day) AS INTEGER) AS quarter, CAST(year(day) AS INTEGER) AS year,
       CAST(dayofyear(day) AS INTEGER) AS day_of_year, CAST(weekofyear(day) AS INTEGER) AS week_of_year,
       CAST(CASE WHEN isodow(day) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend"""

CALENDAR_FEATURES_SQL = f"WITH o AS ({OBSERVED_SQL}) SELECT series_key, day, sales, {CALENDAR_SQL} FROM o"


def lag_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales 1, 2, 3, 7, 14 and 30 observed rows earlier."""
    return series.lag_features(observed(spark, base_dir))


_W = "OVER (PARTITION BY series_key ORDER BY day)"
LAGS_SQL = ", ".join(f"lag(sales, {n}) {_W} AS lag_{n}" for n in series.LAGS)
LAG_FEATURES_SQL = f"WITH o AS ({OBSERVED_SQL}) SELECT series_key, day, sales, {LAGS_SQL} FROM o"


def rolling_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing 7, 14 and 30-row means and sample deviations, current row included."""
    return series.rolling_features(observed(spark, base_dir))


def _roll(n: int) -> str:
    fr = f"OVER (PARTITION BY series_key ORDER BY day ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return (f"CASE WHEN count(sales) {fr} = {n} THEN avg(sales) {fr} END AS mean_{n}, "
            f"CASE WHEN count(sales) {fr} = {n} THEN stddev_samp(sales) {fr} END AS std_{n}")


ROLLING_SQL = ", ".join(_roll(n) for n in series.ROLLING)
ROLLING_FEATURES_SQL = f"WITH o AS ({OBSERVED_SQL}) SELECT series_key, day, sales, {ROLLING_SQL} FROM o"


def supervised_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales beside the nineteen features per series, without incomplete rows."""
    return series.supervised_frame(observed(spark, base_dir))


SUPERVISED_FRAME_SQL = f"""
WITH o AS ({OBSERVED_SQL}),
f AS (SELECT series_key, day, sales, {CALENDAR_SQL}, {LAGS_SQL}, {ROLLING_SQL} FROM o)
SELECT * FROM f WHERE {' AND '.join(c + ' IS NOT NULL' for c in series.FEATURES)}
"""


def _split(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.chronological_split(series.supervised_frame(observed(spark, base_dir)))


def chronological_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """First eighty percent of each series' supervised rows train, the rest test."""
    return _split(spark, base_dir).select("series_key", "day", "position", "split")


SPLIT_SQL = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY series_key ORDER BY day) AS INTEGER) AS position,
       CASE WHEN row_number() OVER (PARTITION BY series_key ORDER BY day)
                 <= floor(0.8 * count(*) OVER (PARTITION BY series_key)) THEN 'train' ELSE 'test' END AS split
FROM ({SUPERVISED_FRAME_SQL})
"""
CHRONOLOGICAL_SPLIT_SQL = f"SELECT series_key, day, position, split FROM ({SPLIT_SQL})"


def series_tail(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last ninety observed days of each series."""
    return series.series_tail(observed(spark, base_dir))


SERIES_TAIL_SQL = f"""
SELECT * FROM (SELECT series_key, day, sales,
       CAST(row_number() OVER (PARTITION BY series_key ORDER BY day DESC) AS INTEGER) AS back
       FROM ({OBSERVED_SQL})) WHERE back <= 90
"""


def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nineteen features scaled with each series' train means and deviations."""
    return series.standardize_features(_split(spark, base_dir))


def _std_sql() -> str:
    parts = [f"SELECT series_key, day, split, '{c}' AS feature, CAST({c} AS DOUBLE) AS x FROM s"
             for c in series.FEATURES]
    return f"""
WITH s AS ({SPLIT_SQL}), l AS ({' UNION ALL '.join(parts)}),
st AS (SELECT series_key, feature, avg(x) AS m, stddev_pop(x) AS sd FROM l WHERE split = 'train' GROUP BY 1, 2)
SELECT l.series_key, l.day, l.feature,
       CASE WHEN sd = 0 OR sd IS NULL THEN x - m ELSE (x - m) / sd END AS z
FROM l JOIN st USING (series_key, feature)
"""


STANDARDIZE_FEATURES_SQL = _std_sql()


def future_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The thirty calendar days after each series' last observed day."""
    return outlook.future_dates(observed(spark, base_dir))


FUTURE_DATES_SQL = f"""
WITH o AS ({OBSERVED_SQL}), l AS (SELECT series_key, max(day) AS last FROM o GROUP BY 1)
SELECT series_key, CAST(i AS INTEGER) AS i, CAST(last + to_days(CAST(i + 1 AS INTEGER)) AS DATE) AS date
FROM l, range(30) r(i)
"""


def _line_and_dates(spark: SparkSession, base_dir: str):
    obs = observed(spark, base_dir)
    split = series.chronological_split(series.supervised_frame(obs))
    return outlook.test_line(split), outlook.future_dates(obs), obs


def trend_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Thirty-day outlook on the least-squares line through the test-period sales."""
    line, dates, _ = _line_and_dates(spark, base_dir)
    return outlook.trend_forecast(line, dates)


LINE_SQL = f"""
SELECT series_key, avg(sales) - coalesce(regr_slope(sales, x), 0.0) * avg(x) AS a,
       coalesce(regr_slope(sales, x), 0.0) AS b, count(*) AS n
FROM (SELECT series_key, sales, CAST(row_number() OVER (PARTITION BY series_key ORDER BY day) - 1 AS DOUBLE) AS x
      FROM ({SPLIT_SQL}) WHERE split = 'test') GROUP BY 1
"""

TREND_FORECAST_SQL = f"""
WITH ln AS ({LINE_SQL}), fd AS ({FUTURE_DATES_SQL})
SELECT ln.series_key, fd.date, a + b * (n + i) AS forecast FROM ln JOIN fd USING (series_key)
"""


def outlook_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the trend outlook of every past month end was off the sales that followed."""
    return outlook.replay_outlooks(materialize(observed(spark, base_dir)))


OUTLOOK_BACKTEST_SQL = f"""
WITH o AS ({OBSERVED_SQL}),
placed AS (SELECT *, row_number() OVER (PARTITION BY series_key ORDER BY day) AS place FROM o),
cuts AS (
  SELECT series_key, last_day(day) AS month_end, max(day) AS last, max(place) AS rows_known,
         max(place) - 30 - floor(0.8 * (max(place) - 30)) AS n
  FROM placed GROUP BY 1, 2 HAVING max(place) > 30
),
lines AS (
  SELECT c.series_key, month_end, last, n, 
         CASE WHEN n > 1 THEN regr_slope(sales, place - rows_known + n - 1) ELSE 0 END AS b,
         avg(sales) - b * avg(place - rows_known + n - 1) AS a
  FROM cuts c JOIN placed p ON c.series_key = p.series_key AND place BETWEEN rows_known - n + 1 AND rows_known
  GROUP BY c.series_key, month_end, last, n, rows_known
),
compared AS (
  SELECT l.series_key, month_end, sales, a + b * (n + datediff('day', last, day) - 1) AS f
  FROM lines l JOIN o ON l.series_key = o.series_key AND datediff('day', last, day) BETWEEN 1 AND 30
)
SELECT series_key, month_end, count(*) AS days, sum(sales) AS actual_total, sum(f) AS forecast_total,
       avg(abs(sales - f)) AS mae, 100 * avg((sales BETWEEN 0.85 * f AND 1.15 * f)::INT) AS inside_pct
FROM compared GROUP BY 1, 2
"""


def sales_slumps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spells in which a series sold clearly less than usual for the weekday, and what was missed."""
    return series.sales_slumps(observed(spark, base_dir))


SALES_SLUMPS_SQL = f"""
WITH o AS (SELECT * FROM ({OBSERVED_SQL}) WHERE sales * 0 = 0),
usual AS (
  SELECT a.series_key, a.day, any_value(a.sales) AS sales, median(b.sales) AS usual
  FROM o a LEFT JOIN o b ON a.series_key = b.series_key AND b.day IN (
    a.day - 7, a.day - 14, a.day - 21, a.day - 28, a.day - 35, a.day - 42, a.day - 49, a.day - 56)
  GROUP BY 1, 2
),
marked AS (SELECT *, coalesce(usual > 0 AND 0.85 * usual - sales > 1e-9 * usual, false) AS low FROM usual),
runs AS (
  SELECT *, count(*) FILTER (NOT low) OVER (PARTITION BY series_key ORDER BY day) AS run FROM marked
)
SELECT series_key, min(day) AS first_day, max(day) AS last_day, count(*) AS days, sum(sales) AS sales,
       sum(usual) AS usual_sales, sum(usual) - sum(sales) AS missed
FROM runs WHERE low GROUP BY series_key, run
"""


def growth_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Thirty-day outlook growing the fitted last test value by one percent a day."""
    line, dates, _ = _line_and_dates(spark, base_dir)
    return outlook.growth_forecast(line, dates)


GROWTH_FORECAST_SQL = f"""
WITH ln AS ({LINE_SQL}), fd AS ({FUTURE_DATES_SQL})
SELECT ln.series_key, fd.date, (a + b * (n - 1)) * (1 + 0.01 * i) AS forecast FROM ln JOIN fd USING (series_key)
"""


def forecast_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """A fixed +/-15% band around each trend outlook value."""
    line, dates, _ = _line_and_dates(spark, base_dir)
    return outlook.forecast_bands(outlook.trend_forecast(line, dates))


FORECAST_BANDS_SQL = f"""
SELECT series_key, date, forecast AS forecasted_sales, 0.85 * forecast AS lower_bound,
       1.15 * forecast AS upper_bound FROM ({TREND_FORECAST_SQL})
"""


def forecast_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total, mean, peak and lowest day of each series' trend outlook."""
    line, dates, _ = _line_and_dates(spark, base_dir)
    return outlook.forecast_stats(outlook.trend_forecast(line, dates))


FORECAST_STATS_SQL = f"""
WITH f AS ({TREND_FORECAST_SQL})
SELECT series_key, sum(forecast) AS total, avg(forecast) AS mean,
       arg_min(date, (-forecast, date)) AS peak_date, max(forecast) AS peak_value,
       arg_min(date, (forecast, date)) AS low_date, min(forecast) AS low_value
FROM f GROUP BY 1
"""


def growth_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent change of the mean trend outlook against the last thirty observed days."""
    line, dates, obs = _line_and_dates(spark, base_dir)
    return outlook.growth_target(outlook.trend_forecast(line, dates), obs)


GROWTH_TARGET_SQL = f"""
WITH f AS ({TREND_FORECAST_SQL}), fm AS (SELECT series_key, avg(forecast) AS forecast_mean FROM f GROUP BY 1),
r AS (SELECT series_key, avg(sales) AS recent_mean FROM ({SERIES_TAIL_SQL}) WHERE back <= 30 GROUP BY 1)
SELECT series_key, recent_mean, forecast_mean,
       CASE WHEN recent_mean <> 0 THEN (forecast_mean / recent_mean - 1) * 100.0 END AS growth_pct
FROM fm JOIN r USING (series_key)
"""


def _linear(spark: SparkSession, base_dir: str) -> DataFrame:
    split = materialize(_split(spark, base_dir))
    wide = materialize(series.wide_scaled(split))
    return models.ols_predict(wide, models.ols_fit(wide))


def linear_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares forecast of each series' test rows from its train rows."""
    return (_linear(spark, base_dir).where(F.col("split") == "test")
            .select("series_key", "day", F.col("sales").cast("double").alias("actual"), "predicted"))
