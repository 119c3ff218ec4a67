"""Energy panel: country-by-year electricity demand, filters and per-entity trends.

Input: ``energy_panel`` (country, year, iso_code, population, electricity_demand,
electricity_generation, gdp).  Trends are fitted for every entity at once.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.attach import attach_groups
from tessera.operators.linear import error_measures, line_fit, line_predictions
from tessera.operators.ordering import with_positions
from tessera.sources.tables import read_table, written

# Trend setting (regParam, elasticNetParam); the grid pads each entity's range by a year.
TREND_SETTINGS = (3.0, 0.5)
DEFAULT_PREFIX = "Po"
PANEL_COLUMNS = ["country", "year", "iso_code", "population", "electricity_demand",
                 "electricity_generation", "gdp"]
PANEL_TYPES = {"country": "string", "year": "int", "iso_code": "string", "population": "bigint",
               "electricity_demand": "double", "electricity_generation": "double", "gdp": "double"}


def _panel(spark, data_dir):
    return read_table(spark, data_dir, "energy_panel")


def read_panel_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scan a headed (optionally gzip-compressed) panel CSV with inferred types.

    Types are inferred from the text, then conformed to the panel schema, so that a column
    whose values all fit in 32 bits still reads as the panel's 64-bit type.  A gzip file
    cannot be split, so it is read by one task; prefer many files or a columnar copy.
    """
    raw = (spark.read.option("header", True).option("inferSchema", True)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    return raw.select(*[F.col(c).cast(PANEL_TYPES[c]).alias(c) for c in PANEL_COLUMNS])


def prefix_since(panel: DataFrame, prefix: str = DEFAULT_PREFIX, since: int = 2000) -> DataFrame:
    """Rows whose country starts with ``prefix`` (case-sensitive) from year ``since`` on.

    Both predicates reach the Parquet scan (StringStartsWith and a year bound)."""
    return (panel.where(F.col("country").startswith(prefix) & (F.col("year") >= since))
            .select("country", "year", "population", "electricity_demand"))


def entity_rows(panel: DataFrame, entity: str | None = None) -> DataFrame:
    """One entity's years with known demand, numbered in year order.

    By default the entity is the first country in code-point order with any demand,
    chosen inside the plan as a scalar subquery."""
    known = panel.where(F.col("electricity_demand").isNotNull())
    target = F.lit(entity) if entity is not None else known.select(F.min("country")).scalar()
    rows = known.where(F.col("country") == target).select("year", "population", "electricity_demand")
    numbered = with_positions(rows, [("year", True)])
    return numbered.select(F.col("position").cast("int"), "year", "population", "electricity_demand")


def demand_trends(panel: DataFrame, reg: float = TREND_SETTINGS[0], alpha: float = TREND_SETTINGS[1]) -> DataFrame:
    """Per country: n, slope, intercept, rmse and r2 of the penalised demand-on-year line."""
    data = panel.select("country", F.col("year").cast("double").alias("year"), "electricity_demand")
    lines = line_fit(data, ["country"], "year", "electricity_demand", reg, alpha)
    scored = line_predictions(data, lines, ["country"], "year", "electricity_demand")
    errors = error_measures(scored, ["country"], "electricity_demand").select("country", "rmse", "r2")
    return lines.join(errors, "country").select("country", "n", "slope", "intercept", "rmse", "r2")


def trend_grid(panel: DataFrame, points: int = 100, pad: float = 1.0) -> DataFrame:
    """Each entity's trend at evenly spaced years over its range padded by ``pad`` years."""
    data = panel.select("country", F.col("year").cast("double").alias("year"), "electricity_demand")
    lines = line_fit(data, ["country"], "year", "electricity_demand", *TREND_SETTINGS)
    i = F.col("i")
    year_x = (F.col("lo") - F.lit(pad)) + i * (F.col("hi") - F.col("lo") + F.lit(2 * pad)) / F.lit(points - 1)
    grid = lines.select("country", "slope", "intercept", "lo", "hi",
                        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    return grid.select("country", i.cast("int").alias("i"), year_x.alias("year_x"),
                       (F.col("intercept") + F.col("slope") * year_x).alias("prediction"))


def demand_forecast(panel: DataFrame) -> DataFrame:
    """Each country's demand trend, its forecast for the year after its last known demand, and
    its rank by growth; the trend grid is stored beside it."""
    panel = written(panel, "energy-panel")
    written(trend_grid(panel), "energy-trend-grid")
    known = panel.where(F.col("electricity_demand").isNotNull() & F.col("year").isNotNull())
    yearly = known.groupBy("country", "year").agg(F.avg("electricity_demand").alias("demand"))
    last = yearly.groupBy("country").agg(F.max(F.struct("year", "demand")).alias("last"))
    trends = written(demand_trends(panel).join(last, "country"), "energy-trends")
    ranks = with_positions(trends.groupBy("slope").agg(F.count(F.lit(1)).alias("n")), [("slope", False)], running_sums=["n"])
    return (trends.join(ranks.select("slope", (F.col("cum_n") - F.col("n") + 1).alias("growth_rank")), "slope")
            .select("country", F.col("last.year").cast("int").alias("last_year"), F.col("last.demand").alias("last_demand"),
                    "slope", "r2", (F.col("intercept") + F.col("slope") * (F.col("last.year") + 1)).alias("forecast"),
                    "growth_rank"))


def demand_backtest(panel: DataFrame, reg: float = TREND_SETTINGS[0], alpha: float = TREND_SETTINGS[1]) -> DataFrame:
    """How each entity's trend of earlier years would have forecast every year with a known demand.

    Rows are added up per year first.  Running totals over the earlier years then give the line that
    ``demand_trends`` would fit to them, so all years are tested in one pass.  Returns country, year,
    actual (the year's mean demand), forecast and last_known (that of the latest earlier year).
    """
    earlier = Window.partitionBy("country").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    demand = F.col("electricity_demand")
    known = panel.where(demand.isNotNull())
    # Totals are taken from the first year's least demand on, which keeps equal demands exactly equal.
    first = (known.groupBy("country", "year").agg(F.min(demand).alias("least")).groupBy("country")
             .agg(F.min("year").alias("year_0"), F.min_by("least", "year").alias("demand_0")))
    y, x = demand - F.col("demand_0"), (F.col("year") - F.col("year_0")).cast("double")
    years = (attach_groups(known.select("country", "year", "electricity_demand"), first, ["country"])
             .groupBy("country", "year", "year_0", "demand_0")
             .agg(F.count("*").alias("n"), F.sum(y).alias("y"), F.sum(y * y).alias("yy"), F.sum(x).alias("x"),
                  F.sum(x * x).alias("xx"), F.sum(x * y).alias("xy"), F.min(demand).alias("low"), F.max(demand).alias("high"),
                  F.avg(y).alias("mean")))
    total = {c: F.sum(c).over(earlier) for c in ("n", "y", "yy", "x", "xx", "xy")}
    before = years.select("country", "year", "year_0", "demand_0", "mean", F.last("mean").over(earlier).alias("last"),
                          F.min("low").over(earlier).alias("low"), F.max("high").over(earlier).alias("high"),
                          *[v.alias(f"t_{c}") for c, v in total.items()]).where("t_n > 0")
    mean_x, mean_y = F.col("t_x") / F.col("t_n"), F.col("t_y") / F.col("t_n")
    spread = lambda squares, mean: F.sqrt(F.greatest(F.col(squares) / F.col("t_n") - mean * mean, F.lit(0.0)))
    sx, sy = spread("t_xx", mean_x), spread("t_yy", mean_y)
    z = (F.col("t_xy") / F.col("t_n") - mean_x * mean_y) / sx
    slope = F.when((sx > 0) & (sy > 0) & (F.col("low") < F.col("high")), F.signum(z) * F.greatest(F.abs(z) - reg * alpha, F.lit(0.0))
                   / (sx * (1 + reg * (1 - alpha) / sy))).otherwise(0.0)
    ahead = F.col("year") - F.col("year_0") - mean_x
    return before.select("country", "year", (F.col("demand_0") + F.col("mean")).alias("actual"),
                         (F.col("demand_0") + mean_y + slope * ahead).alias("forecast"),
                         (F.col("demand_0") + F.col("last")).alias("last_known"))


def backtest_errors(tested: DataFrame) -> DataFrame:
    """Mean absolute error of the forecast and of the last known demand, per country."""
    error = lambda column: F.avg(F.abs(F.col(column) - F.col("actual")))
    return tested.groupBy("country").agg(F.count("*").alias("n_years"), error("forecast").alias("forecast_error"),
                                         error("last_known").alias("last_known_error"))


# ================================================================= registered jobs

def energy_forecast_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past forecasts of every entity; the errors per entity are stored beside them."""
    tested = written(demand_backtest(_panel(spark, data_dir)), "demand-backtest")
    written(backtest_errors(tested), "demand-backtest-errors")
    return tested


def energy_prefix_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows of countries starting with 'Po' from 2000 on."""
    return prefix_since(_panel(spark, data_dir))


def energy_entity_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first entity's years with a known demand, in year order."""
    return entity_rows(_panel(spark, data_dir))


def energy_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalised linear demand trend of every entity, with RMSE and R^2."""
    return demand_trends(_panel(spark, data_dir))


def energy_trend_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entity's trend at 100 years spanning its range padded by one year."""
    return trend_grid(_panel(spark, data_dir))


def main(argv: list[str] | None = None) -> int:
    """Command line: filter a panel (Parquet folder/file or CSV) by country prefix and year.

    python -m tessera.plans.energy --input PATH [--prefix Po] [--since 2000] [--output DIR]
    """
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--input", required=True)
    parser.add_argument("--prefix", default=DEFAULT_PREFIX)
    parser.add_argument("--since", type=int, default=2000)
    parser.add_argument("--output")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("energy-prefix-filter").getOrCreate()
    if args.input.endswith((".csv", ".csv.gz")):
        panel = read_panel_csv(spark, args.input)
    else:
        panel = spark.read.parquet(args.input)
    out = prefix_since(panel, args.prefix, args.since)
    if args.output:
        out.write.mode("errorifexists").parquet(args.output)
    else:
        out.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())


# ---------------------------------------------------------------- oracle SQL (DuckDB)

PREFIX_FILTER_SQL = """
SELECT country, year, population, electricity_demand FROM energy_panel
WHERE starts_with(country, 'Po') AND year >= 2000
"""

ENTITY_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY year) AS INTEGER) AS position, year, population, electricity_demand
FROM energy_panel
WHERE electricity_demand IS NOT NULL
  AND country = (SELECT min(country) FROM energy_panel WHERE electricity_demand IS NOT NULL)
"""

DEMAND_TREND_SQL = """
WITH d AS (SELECT country, CAST(year AS DOUBLE) AS x, electricity_demand AS y FROM energy_panel
           WHERE electricity_demand IS NOT NULL),
s AS (SELECT country, count(*) AS n, avg(x) AS mx, avg(y) AS my, stddev_pop(x) AS sx, stddev_pop(y) AS sy,
             covar_pop(x, y) AS cxy FROM d GROUP BY country),
f AS (SELECT country, n, mx, my,
             CASE WHEN sx = 0 OR sy = 0 THEN 0.0
                  ELSE sign(cxy / sx) * greatest(abs(cxy / sx) - 3.0 * 0.5, 0.0) / (sx * (1 + 3.0 * 0.5 / sy)) END AS slope
      FROM s),
e AS (SELECT f.country, d.y, f.my, f.my - f.slope * f.mx + f.slope * d.x AS p FROM d JOIN f ON f.country = d.country)
SELECT f.country, f.n, f.slope, f.my - f.slope * f.mx AS intercept,
       (SELECT sqrt(avg((y - p) * (y - p))) FROM e WHERE e.country = f.country) AS rmse,
       (SELECT CASE WHEN sum((y - my) * (y - my)) = 0 THEN NULL
                    ELSE 1 - sum((y - p) * (y - p)) / sum((y - my) * (y - my)) END FROM e WHERE e.country = f.country) AS r2
FROM f
"""

TREND_GRID_SQL = """
WITH d AS (SELECT country, CAST(year AS DOUBLE) AS x, electricity_demand AS y FROM energy_panel
           WHERE electricity_demand IS NOT NULL),
s AS (SELECT country, avg(x) AS mx, avg(y) AS my, stddev_pop(x) AS sx, stddev_pop(y) AS sy,
             covar_pop(x, y) AS cxy, min(x) AS lo, max(x) AS hi FROM d GROUP BY country),
f AS (SELECT country, mx, my, lo, hi,
             CASE WHEN sx = 0 OR sy = 0 THEN 0.0
                  ELSE sign(cxy / sx) * greatest(abs(cxy / sx) - 3.0 * 0.5, 0.0) / (sx * (1 + 3.0 * 0.5 / sy)) END AS slope
      FROM s)
SELECT country, CAST(i AS INTEGER) AS i, (lo - 1) + i * (hi - lo + 2) / 99 AS year_x,
       (my - slope * mx) + slope * ((lo - 1) + i * (hi - lo + 2) / 99) AS prediction
FROM f, (SELECT unnest(range(100)) AS i)
"""
