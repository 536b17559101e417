"""What people earn, where few work, and how labour status changes from year to year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyframe import presets
from surveyframe.operators.joins import small_side
from surveyframe.operators.ordering import first_in_groups
from surveyframe.operators.profile import check_codes, missingness_by_cell
from surveyframe.operators.stats import weighted_quantiles
from surveyframe.plans.core import AGE_BAND_SQL, CORE_CTE_SQL, EMPLOYED_SQL, SurveyInputs, age_band, core_table, employed

STATUSES = ("1", "2", "3", "4")
LOWEST_AREAS = 10
REGION_COLUMNS = {"GOR9D": "2011", "GOR9DCENSUS2021": "2021"}  # and the code system each uses
PERIODS = ("before", "during", "after")


def weighted_pay_quantiles_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey-weighted quartiles of positive weekly pay per year and region, as pay values that occur there."""
    inputs = SurveyInputs.from_folder(spark, data_dir)
    paid = inputs.core().where("GROSS_WEEKLY_PAY > 0 AND WEIGHT > 0 AND YEAR IS NOT NULL AND REGION_CODE IS NOT NULL")
    found = weighted_quantiles(
        paid, ["YEAR", "REGION_CODE"], "GROSS_WEEKLY_PAY", "WEIGHT", {"q1": 0.25, "median": 0.5, "q3": 0.75}
    )
    names = small_side(inputs.region_lookup().select(F.col("region_code").alias("REGION_CODE"), "region_name"))
    name = F.coalesce("region_name", "REGION_CODE").alias("region_name")
    return found.join(names, "REGION_CODE", "left").select("YEAR", "REGION_CODE", name, "rows", "q1", "median", "q3")


def yearly_statuses(core: DataFrame) -> DataFrame:
    """``PERSON_ID``, ``YEAR`` and the labour status on which all rows of that person and year agree; others are left out."""
    known = core.where("PERSON_ID IS NOT NULL AND YEAR IS NOT NULL AND LABOUR_STATUS IS NOT NULL")
    ends = known.groupBy("PERSON_ID", "YEAR").agg(F.min("LABOUR_STATUS").alias("status"), F.max("LABOUR_STATUS").alias("_last"))
    return ends.where("status = _last").drop("_last")


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many people went from each labour status to each in the next year, and their share of the former."""
    following = Window.partitionBy("PERSON_ID").orderBy("YEAR")
    followed = yearly_statuses(core_table(spark, data_dir)).select(
        "YEAR",
        F.col("status").alias("from_status"),
        F.lead("YEAR").over(following).alias("next_year"),
        F.lead("status").over(following).alias("to_status"),
    )
    flows = followed.where("next_year = YEAR + 1").groupBy("YEAR", "from_status", "to_status").agg(F.count("*").alias("persons"))
    left = F.sum("persons").over(Window.partitionBy("YEAR", "from_status"))
    return flows.withColumn("pct", 100.0 * F.col("persons") / left)


def lowest_employment_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten local areas with the lowest employment rate in each year; of equal rates, the larger area first."""
    known = core_table(spark, data_dir).where("YEAR IS NOT NULL AND ITL3_CODE IS NOT NULL AND LABOUR_STATUS IS NOT NULL")
    areas = known.groupBy("YEAR", "ITL3_CODE").agg(F.count("*").alias("rows"), F.sum(employed()).alias("_employed"))
    areas = areas.withColumn("rate", 100.0 * F.col("_employed") / F.col("rows"))
    lowest = first_in_groups(areas, ["YEAR"], [F.asc("rate"), F.desc("rows"), F.asc("ITL3_CODE")], LOWEST_AREAS)
    return lowest.select("YEAR", "rank", "ITL3_CODE", "rows", "rate")


def status_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of each year's rows in each labour status, one column per status and one for any other code."""
    known = core_table(spark, data_dir).where("YEAR IS NOT NULL AND LABOUR_STATUS IS NOT NULL")
    shares = {f"status_{code}": F.col("LABOUR_STATUS") == code for code in STATUSES}
    shares["other"] = ~F.col("LABOUR_STATUS").isin(*STATUSES)
    return known.groupBy("YEAR").agg(*((100.0 * F.count_if(hit) / F.count("*")).alias(name) for name, hit in shares.items()))


def structural_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per core column, values missing because nobody in that year, country and status was asked, and the others."""
    return missingness_by_cell(core_table(spark, data_dir), ["YEAR", "COUNTRY_CODE", "LABOUR_STATUS"])


def validate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every coded survey variable and region code of each extract against its dictionary."""
    inputs = SurveyInputs.from_folder(spark, data_dir)
    labels = inputs.code_labels().select(F.upper("variable").alias("variable"), "code")
    regions = [
        inputs.region_lookup().where(F.col("code_system").isin(system, "2011+2021")).select(F.lit(column), "region_code")
        for column, system in REGION_COLUMNS.items()
    ]
    dictionary = labels.union(regions[0]).union(regions[1])
    variables = [row.variable for row in dictionary.select("variable").distinct().collect()]  # of two fixed small tables
    checked = [
        check_codes(extract, dictionary, [v for v in variables if v in extract.columns]).select(F.lit(period).alias("SOURCE_PERIOD"), "*")
        for period, extract in inputs.extracts()
    ]
    return checked[0].union(checked[1])


def pandemic_impact_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employment, part-time work, hours and pay before, during and after the pandemic, for several groups of people.

    Every row is counted once for each dimension it belongs to, in one aggregate. The
    exact median keeps one entry per distinct pay value, and pay is top-coded.
    """
    period = F.when(F.col("YEAR") == 2019, "before").when(F.col("YEAR").between(2020, 2021), "during")
    period = period.when(F.col("YEAR").between(2022, 2024), "after")
    members = {"all": F.lit("all"), "age_band": age_band(), "sex": F.col("SEX"), "country": F.col("COUNTRY_CODE"), "region": F.col("REGION_CODE")}
    member = F.explode(F.array(*(F.struct(F.lit(d).alias("dimension"), m.alias("member")) for d, m in members.items())))
    rows = core_table(spark, data_dir).withColumn("period", period).where("period IS NOT NULL").withColumn("_of", member)
    measures = {
        "employment_rate": 100.0 * F.avg(F.when(F.col("LABOUR_STATUS").isNotNull(), employed())),
        "part_time_share": 100.0 * F.avg(F.when(F.col("FULLTIME_PARTTIME").isin("1", "2"), (F.col("FULLTIME_PARTTIME") == "2").cast("int"))),
        "mean_hours": F.avg("HOURS_WORKED_WEEK"),
        "median_pay": F.median(F.when(F.col("GROSS_WEEKLY_PAY") > 0, F.col("GROSS_WEEKLY_PAY"))),
    }
    found = rows.where("_of.member IS NOT NULL").groupBy("_of.dimension", "_of.member", "period").agg(*(m.alias(n) for n, m in measures.items()))
    each = F.inline(F.array(*(F.struct(F.lit(n).alias("measure"), F.col(n).alias("value")) for n in measures)))
    wide = found.select("dimension", "member", "period", each).groupBy("dimension", "member", "measure").agg(
        *(F.max(F.when(F.col("period") == p, F.col("value"))).alias(p) for p in PERIODS)
    )
    return wide.select("*", *((F.col(p) - F.col("before")).alias(f"change_{p}") for p in PERIODS[1:]))


# Reference SQL (DuckDB) of the queries above, over the raw tables.

WEIGHTED_PAY_QUANTILES_BY_REGION_SQL = f"""
WITH {CORE_CTE_SQL}, paid AS (
  SELECT *, sum(WEIGHT) OVER (PARTITION BY YEAR, REGION_CODE ORDER BY GROSS_WEEKLY_PAY) AS held,
         sum(WEIGHT) OVER (PARTITION BY YEAR, REGION_CODE) AS total
  FROM core WHERE GROSS_WEEKLY_PAY > 0 AND WEIGHT > 0 AND YEAR IS NOT NULL AND REGION_CODE IS NOT NULL)
SELECT YEAR, REGION_CODE, coalesce(any_value(region_name), REGION_CODE) AS region_name, count(*) AS rows,
       min(GROSS_WEEKLY_PAY) FILTER (WHERE held / total >= 0.25 - 1e-10) AS q1,
       min(GROSS_WEEKLY_PAY) FILTER (WHERE held / total >= 0.5 - 1e-10) AS median,
       min(GROSS_WEEKLY_PAY) FILTER (WHERE held / total >= 0.75 - 1e-10) AS q3
FROM paid LEFT JOIN (SELECT region_code AS code, region_name FROM region_lookup) ON REGION_CODE = code
GROUP BY YEAR, REGION_CODE
"""

STATUS_TRANSITIONS_SQL = f"""
WITH {CORE_CTE_SQL}, agreed AS (
  SELECT PERSON_ID, YEAR, any_value(LABOUR_STATUS) AS status FROM core
  WHERE PERSON_ID IS NOT NULL AND YEAR IS NOT NULL AND LABOUR_STATUS IS NOT NULL
  GROUP BY PERSON_ID, YEAR HAVING count(DISTINCT LABOUR_STATUS) = 1),
flows AS (
  SELECT a.YEAR, a.status AS from_status, b.status AS to_status, count(*) AS persons
  FROM agreed a JOIN agreed b ON a.PERSON_ID = b.PERSON_ID AND b.YEAR = a.YEAR + 1 GROUP BY ALL)
SELECT *, 100.0 * persons / sum(persons) OVER (PARTITION BY YEAR, from_status) AS pct FROM flows
"""

LOWEST_EMPLOYMENT_AREAS_SQL = f"""
WITH {CORE_CTE_SQL}, areas AS (
  SELECT YEAR, ITL3_CODE, count(*) AS rows, 100.0 * sum({EMPLOYED_SQL}) / count(*) AS rate
  FROM core WHERE YEAR IS NOT NULL AND ITL3_CODE IS NOT NULL AND LABOUR_STATUS IS NOT NULL GROUP BY YEAR, ITL3_CODE)
SELECT YEAR, row_number() OVER (PARTITION BY YEAR ORDER BY rate, rows DESC, ITL3_CODE) AS rank, ITL3_CODE, rows, rate
FROM areas QUALIFY rank <= 10
"""

STATUS_YEAR_PIVOT_SQL = (
    f"WITH {CORE_CTE_SQL} SELECT YEAR, "
    + "".join(f"100.0 * count(*) FILTER (WHERE LABOUR_STATUS = '{s}') / count(*) AS status_{s}, " for s in STATUSES)
    + "100.0 * count(*) FILTER (WHERE LABOUR_STATUS NOT IN ('1', '2', '3', '4')) / count(*) AS other "
    "FROM core WHERE YEAR IS NOT NULL AND LABOUR_STATUS IS NOT NULL GROUP BY YEAR"
)


def _asked_sql(column: str) -> str:
    asked = f"count({column}) OVER (PARTITION BY YEAR, COUNTRY_CODE, LABOUR_STATUS) > 0"
    return (
        f"SELECT '{column}' AS variable, count(*) FILTER (WHERE NOT asked) AS structural, count(*) FILTER (WHERE asked) AS asked, "
        f"count(*) FILTER (WHERE asked AND missing) AS item_missing, "
        f"CASE WHEN count(*) FILTER (WHERE asked) > 0 THEN 100.0 * count(*) FILTER (WHERE asked AND missing) / "
        f"count(*) FILTER (WHERE asked) END AS item_missing_pct FROM (SELECT {asked} AS asked, {column} IS NULL AS missing FROM core)"
    )


STRUCTURAL_MISSINGNESS_SQL = f"WITH {CORE_CTE_SQL} " + " UNION ALL ".join(
    _asked_sql(c) for c in presets.CORE_COLUMNS if c not in ("YEAR", "COUNTRY_CODE", "LABOUR_STATUS")
)

_MEMBERS_SQL = {"all": "'all'", "age_band": AGE_BAND_SQL, "sex": "SEX", "country": "COUNTRY_CODE", "region": "REGION_CODE"}
_MEASURES_SQL = {
    "employment_rate": f"100.0 * avg({EMPLOYED_SQL}) FILTER (WHERE LABOUR_STATUS IS NOT NULL)",
    "part_time_share": "100.0 * count(*) FILTER (WHERE FULLTIME_PARTTIME = '2') / "
    "nullif(count(*) FILTER (WHERE FULLTIME_PARTTIME IN ('1', '2')), 0)",
    "mean_hours": "avg(HOURS_WORKED_WEEK)",
    "median_pay": "median(GROSS_WEEKLY_PAY) FILTER (WHERE GROSS_WEEKLY_PAY > 0)",
}


def _measure_sql(dimension: str, measure: str) -> str:
    of_years = [f"(SELECT {_MEASURES_SQL[measure]} FROM core WHERE {{0}} = m AND YEAR {years})" for years in ("= 2019", "IN (2020, 2021)", "IN (2022, 2023, 2024)")]
    before, during, after = (value.format(_MEMBERS_SQL[dimension]) for value in of_years)
    return (
        f"SELECT '{dimension}' AS dimension, m AS member, '{measure}' AS measure, {before} AS before, {during} AS during, {after} AS after "
        f"FROM (SELECT DISTINCT {_MEMBERS_SQL[dimension]} AS m FROM core WHERE YEAR BETWEEN 2019 AND 2024) WHERE m IS NOT NULL"
    )


PANDEMIC_IMPACT_STUDY_SQL = (
    f"WITH {CORE_CTE_SQL}, found AS (" + " UNION ALL ".join(_measure_sql(d, m) for d in _MEMBERS_SQL for m in _MEASURES_SQL) + ") "
    "SELECT *, during - before AS change_during, after - before AS change_after FROM found"
)
