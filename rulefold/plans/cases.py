"""Jobs over daily case reports: counts, filters, summaries, latest reports, ranks and the country export."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulefold.operators.analytics import approx_quantiles, describe_columns
from rulefold.operators.merge import latest_per_key
from rulefold.operators.shape import filter_ignore_case, rename
from rulefold.session import work_dir
from rulefold.sources.csv import read_csv
from rulefold.sources.tables import CASE_REPORTS, read_table

NATURAL_KEY = ["Country_Region", "Province_State", "County", "Date", "Target"]
RAW_TO_CLEAN = {
    "Country_Region": "country",
    "Population": "population",
    "Weight": "weight",
    "Date": "date",
    "Target": "target",
    "TargetValue": "targetValue",
}
CONFIRMED = "ConfirmedCases"


def _cases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "case_reports", CASE_REPORTS)


def case_reports_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows in the table, repeats and corrections included (answered from Parquet metadata where possible)."""
    return _cases(spark, root).agg(F.count("*").alias("n_rows"))


CASE_REPORTS_COUNT_SQL = "SELECT count(*) AS n_rows FROM case_reports"


def case_reports_filter_ignore_case(
    spark: SparkSession, root: str, country: str = "INDIA", target: str = "fatalities"
) -> DataFrame:
    """Reports whose country and target equal the parameters, ignoring case only."""
    return filter_ignore_case(_cases(spark, root), {"Country_Region": country, "Target": target})


CASE_REPORTS_FILTER_IGNORE_CASE_SQL = """
SELECT * FROM case_reports WHERE lower(Country_Region) = 'india' AND lower(Target) = 'fatalities'
"""

NUMERIC_COLUMNS = ["Population", "Weight", "TargetValue"]


def case_reports_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each numeric column."""
    return describe_columns(_cases(spark, root), NUMERIC_COLUMNS)


CASE_REPORTS_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"min({c})::DOUBLE AS min_value, max({c})::DOUBLE AS max_value FROM case_reports"
    for c in NUMERIC_COLUMNS
)


def case_value_sum_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Sum of reported values and row count per country and target, as stored."""
    return _cases(spark, root).groupBy("Country_Region", "Target").agg(
        F.count("*").alias("n_rows"), F.sum("TargetValue").alias("total_value")
    )


CASE_VALUE_SUM_BY_COUNTRY_SQL = """
SELECT Country_Region, Target, count(*) AS n_rows, sum(TargetValue) AS total_value
FROM case_reports GROUP BY 1, 2
"""


def latest_reports(cases: DataFrame) -> DataFrame:
    """The report with the greatest Id per natural key (NULL key parts compare equal)."""
    return latest_per_key(cases, NATURAL_KEY, ["Id"], day="Date")


def case_reports_latest(spark: SparkSession, root: str) -> DataFrame:
    """One report per region, day and target: the latest delivered."""
    return latest_reports(_cases(spark, root))


CASE_REPORTS_LATEST_SQL = """
SELECT Id, County, Province_State, Country_Region, Population, Weight, Date, Target, TargetValue FROM (
  SELECT *, row_number() OVER (PARTITION BY Country_Region, Province_State, County, Date, Target
                               ORDER BY Id DESC) AS rn
  FROM case_reports) WHERE rn = 1
"""


def case_weekly_totals(spark: SparkSession, root: str) -> DataFrame:
    """New values per country, target and week, over the latest report per natural key.

    Country names are trimmed and lower-cased and targets lower-cased before the latest
    report is kept, so spelling variants of one country and one target are one series
    and a correction delivered under another spelling still replaces the first report.
    Weeks start on Monday, in UTC whatever the session time zone (``week_start`` is a
    date). Both steps are partial and final aggregates, so a country holding a third of
    the reports sends one row per task and week.
    """
    keyed = _cases(spark, root).select(
        "Id", "Province_State", "County", "Date", "TargetValue",
        F.lower(F.trim("Country_Region")).alias("country"), F.lower("Target").alias("target"),
    )
    latest = latest_per_key(keyed, ["country", "Province_State", "County", "Date", "target"], ["Id"])
    day = F.floor(F.unix_seconds(F.col("Date")) / F.lit(86400))
    # The Unix epoch day 0 is a Thursday; the Monday before it is day -3.
    week_start = F.date_from_unix_date((F.floor((day + F.lit(3)) / F.lit(7)) * F.lit(7) - F.lit(3)).cast("int"))
    return latest.groupBy("country", "target", week_start.alias("week_start")).agg(
        F.count("*").alias("n_reports"), F.sum("TargetValue").alias("total_value")
    )


CASE_WEEKLY_TOTALS_SQL = """
WITH k AS (
  SELECT Id, Province_State, County, Date, TargetValue,
         lower(trim(Country_Region)) AS country_key, lower(Target) AS target_key
  FROM case_reports),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY country_key, Province_State, County, Date, target_key ORDER BY Id DESC) AS rn
    FROM k) WHERE rn = 1)
SELECT country_key AS country, target_key AS target,
       DATE '1970-01-01' + CAST(floor((floor(epoch(Date) / 86400) + 3) / 7) * 7 - 3 AS INTEGER) AS week_start,
       count(*) AS n_reports, sum(TargetValue) AS total_value
FROM latest GROUP BY 1, 2, 3
"""


def case_report_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Feed quality per country: reports, natural keys, keys corrected by a later report,
    and exact repeat deliveries.

    A key is corrected when more than one report id was delivered for it; an exact
    repeat is a row delivered again under the same id. These are what keeping the
    latest report per key removes. Three partial/final aggregates (per id, per key,
    per country), so a country holding a third of the rows is summarised in parallel.
    """
    per_id = _cases(spark, root).groupBy(*NATURAL_KEY, "Id").agg(F.count("*").alias("__rows"))
    per_key = per_id.groupBy(*NATURAL_KEY).agg(
        F.sum("__rows").alias("__rows"), F.count("*").alias("__ids")
    )
    return per_key.groupBy("Country_Region").agg(
        F.sum("__rows").alias("n_reports"),
        F.count("*").alias("n_keys"),
        F.sum(F.when(F.col("__ids") > 1, 1).otherwise(0)).cast("long").alias("n_corrected_keys"),
        (F.sum("__rows") - F.sum("__ids")).alias("n_repeats"),
    )


CASE_REPORT_CORRECTIONS_SQL = """
WITH per_id AS (
  SELECT Country_Region, Province_State, County, Date, Target, Id, count(*) AS r
  FROM case_reports GROUP BY ALL),
per_key AS (
  SELECT Country_Region, Province_State, County, Date, Target, sum(r) AS r, count(*) AS ids
  FROM per_id GROUP BY ALL)
SELECT Country_Region, sum(r)::BIGINT AS n_reports, count(*) AS n_keys,
       sum(CASE WHEN ids > 1 THEN 1 ELSE 0 END)::BIGINT AS n_corrected_keys,
       (sum(r) - sum(ids))::BIGINT AS n_repeats
FROM per_key GROUP BY Country_Region
"""


def case_day_dense_rank(spark: SparkSession, root: str) -> DataFrame:
    """Each country's days ranked by total confirmed cases, largest first, without gaps.

    A country has one row for each day here, so a plain window by country ranks them.
    """
    daily = (
        _cases(spark, root)
        .where(F.col("Target") == CONFIRMED)
        .groupBy("Country_Region", "Date")
        .agg(F.sum("TargetValue").alias("total"))
        .where(F.col("total").isNotNull())
    )
    return daily.withColumn("day_rank", F.dense_rank().over(Window.partitionBy("Country_Region").orderBy(F.desc("total"))))


CASE_DAY_DENSE_RANK_SQL = """
WITH g AS (
  SELECT Country_Region, Date, sum(TargetValue) AS total FROM case_reports
  WHERE Target = 'ConfirmedCases' GROUP BY 1, 2 HAVING sum(TargetValue) IS NOT NULL)
SELECT Country_Region, Date, total,
       dense_rank() OVER (PARTITION BY Country_Region ORDER BY total DESC)::INTEGER AS day_rank
FROM g
"""

QUANTILE_LEVELS = [0.05, 0.5, 0.95]


def case_value_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of daily values per target, with exact counts."""
    q = approx_quantiles(_cases(spark, root), "Target", "TargetValue", QUANTILE_LEVELS)
    return q.select(F.col("Target").alias("target"), "q", "n", "value")


def export_country_job(
    cases: DataFrame, country: str, target: str, export_path: str, report_path: str
) -> DataFrame:
    """Rename the raw columns, export one country's rows as CSV, and report its rows for one target.

    The country's rows are read once and kept (memory, then disk) for both outputs.
    The export fails if its folder exists. Returns the report, written to
    ``report_path`` so the cached rows can be released.
    """
    spark = cases.sparkSession
    country_rows = filter_ignore_case(rename(cases, RAW_TO_CLEAN), {"country": country})
    country_rows = country_rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        country_rows.write.mode("error").option("header", True).csv(export_path)
        filter_ignore_case(country_rows, {"target": target}).write.mode("error").parquet(report_path)
    finally:
        country_rows.unpersist()
    return spark.read.parquet(report_path)


def case_india_export_job(spark: SparkSession, root: str) -> DataFrame:
    """Export India's reports to CSV and return its confirmed-case rows."""
    base = work_dir(spark, "country_export")
    return export_country_job(_cases(spark, root), "India", CONFIRMED, f"{base}/export", f"{base}/report")


def case_csv_export_job(
    spark: SparkSession,
    csv_path: str,
    export_path: str,
    report_path: str,
    country: str = "India",
    target: str = CONFIRMED,
    **csv_options,
) -> DataFrame:
    """The country export job over raw case-report CSV files, column types inferred from the data.

    Feeds that arrive as CSV carry no types; inference costs one extra pass over the
    files, after which the job is the same as on the typed table.
    """
    cases = read_csv(spark, csv_path, header=True, infer_schema=True, **csv_options)
    return export_country_job(cases, country, target, export_path, report_path)


CASE_INDIA_EXPORT_JOB_SQL = """
SELECT Country_Region AS country, Population AS population, Weight AS weight, Date AS date,
       Target AS target, TargetValue AS targetValue
FROM case_reports WHERE lower(Country_Region) = 'india' AND lower(Target) = 'confirmedcases'
"""


def _latest_by_region(spark: SparkSession, root: str) -> DataFrame:
    """The latest report of each region, UTC day and target, under names that ignore case and outer spaces."""
    cases = _cases(spark, root).select(
        "Id", F.lower(F.trim("Country_Region")).alias("country"), F.col("Province_State").alias("province"), F.col("County").alias("county"),
        F.lower("Target").alias("target"), F.floor(F.unix_seconds("Date") / 86400).cast("int").alias("day"),
        F.col("Population").alias("population"), "TargetValue",
    )
    return latest_per_key(cases, ["country", "province", "county", "target", "day"], ["Id"], day="day")


def case_incidence_7day(spark: SparkSession, root: str) -> DataFrame:
    """New values of the last seven days per region, day and target, also per 100,000 inhabitants.

    Only the latest report of each region, day and target counts. One region has one row a
    day, so its window stays small however many regions report.
    """
    region = ["country", "province", "county", "target"]
    latest = _latest_by_region(spark, root)
    week = Window.partitionBy(*region).orderBy("day").rangeBetween(-6, 0)
    summed = latest.withColumn("new_7d", F.sum("TargetValue").over(week))
    per_100k = F.when(F.col("population") != 0, F.col("new_7d") * 100000 / F.col("population"))
    return summed.select(*region, F.date_from_unix_date("day").alias("date"), "population", "new_7d", per_100k.alias("per_100k"))


CASE_INCIDENCE_7DAY_SQL = """
WITH k AS (
  SELECT Id, lower(trim(Country_Region, ' ')) AS country, Province_State AS province, County AS county,
         lower(Target) AS target, Date::TIMESTAMP::DATE AS date, Population AS population, TargetValue AS v
  FROM case_reports),
r AS (SELECT DISTINCT ON (country, province, county, target, date) * FROM k
      ORDER BY country, province, county, target, date, Id DESC),
s AS (SELECT *, sum(v) OVER (PARTITION BY country, province, county, target ORDER BY date
                             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS new_7d FROM r)
SELECT country, province, county, target, date, population, new_7d,
       CASE WHEN population <> 0 THEN new_7d * 100000 / population END AS per_100k
FROM s
"""


def case_national_curve(spark: SparkSession, root: str) -> DataFrame:
    """New and cumulative values per country, target and day, counting no region twice.

    Reports come at three levels. A region's own value counts if it reported one, else the sum
    of the regions below it: counties make up a province, and provinces and the counties
    without a province make up a country. Each level is an aggregate with partial sums in
    every task. What is left for the running total is one row a day.
    """
    latest = _latest_by_region(spark, root)
    day = ["country", "target", "day"]
    value, county, province = F.col("TargetValue"), F.col("county"), F.col("province")
    provinces = latest.groupBy(*day, "province").agg(
        F.max(F.when(county.isNull(), value)).alias("own"), F.sum(F.when(county.isNotNull(), value)).alias("counties")
    )
    part = F.when(province.isNull(), F.col("counties")).otherwise(F.coalesce("own", "counties"))
    national = provinces.groupBy(*day).agg(F.coalesce(F.max(F.when(province.isNull(), F.col("own"))), F.sum(part)).alias("new_value"))
    so_far = Window.partitionBy("country", "target").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return national.select("country", "target", F.date_from_unix_date("day").alias("date"), "new_value", F.sum("new_value").over(so_far).alias("total"))


CASE_NATIONAL_CURVE_SQL = """
WITH k AS (
  SELECT Id, lower(trim(Country_Region, ' ')) AS country, Province_State AS province, County AS county,
         lower(Target) AS target, Date::TIMESTAMP::DATE AS date, TargetValue AS v
  FROM case_reports),
r AS (SELECT DISTINCT ON (country, province, county, target, date) * FROM k
      ORDER BY country, province, county, target, date, Id DESC),
days AS (SELECT DISTINCT country, target, date FROM r),
counties AS (
  SELECT country, target, date, province, sum(v) AS v FROM r WHERE county IS NOT NULL GROUP BY ALL),
own AS (SELECT country, target, date, province, v FROM r WHERE county IS NULL AND province IS NOT NULL),
provinces AS (
  SELECT country, target, date, coalesce(o.v, c.v) AS v
  FROM own o FULL JOIN (SELECT * FROM counties WHERE province IS NOT NULL) c USING (country, target, date, province)
  UNION ALL SELECT country, target, date, v FROM counties WHERE province IS NULL),
sums AS (SELECT country, target, date, sum(v) AS v FROM provinces GROUP BY ALL),
national AS (SELECT country, target, date, v FROM r WHERE county IS NULL AND province IS NULL),
n AS (SELECT country, target, date, coalesce(n.v, s.v) AS new_value
      FROM days LEFT JOIN national n USING (country, target, date) LEFT JOIN sums s USING (country, target, date))
SELECT country, target, date, new_value, sum(new_value) OVER (PARTITION BY country, target ORDER BY date) AS total
FROM n
"""
