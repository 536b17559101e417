"""People and areas followed over the years: linked records, replaced area codes, own pay growth, changes in local employment."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.operators.joins import small_side
from surveyframe.plans.core import CORE_CTE_SQL, EMPLOYED_SQL, core_table, employed
from surveyframe.sources.sinks import job_folder, write_table

AREA_COLUMNS = ("COUNTRY_CODE", "REGION_CODE", "COMBINED_AUTHORITY", "ITL2_CODE", "ITL3_CODE")
BASE_YEAR = 2019
CERTAIN = 1.96  # standard errors that chance exceeds once in twenty times
NEGLIGIBLE = 1e-9


# ---------------------------------------------------------------- people


def agreed(column: str) -> Column:
    """The one value that all non-null values of a group share, else null."""
    return F.when(F.min(column) == F.max(column), F.min(column))


def person_histories(records: DataFrame) -> DataFrame:
    """Years, labour statuses and contradictions of every person in ``records``.

    Records are first combined per person and year, so that what meets for one
    person is bounded by the number of years, however many records share an identifier.
    """
    yearly = records.groupBy("PERSON_ID", "YEAR").agg(
        F.count("*").alias("n"),
        agreed("LABOUR_STATUS").alias("status"),
        F.min("SEX").alias("first_sex"),
        F.max("SEX").alias("last_sex"),
        F.min("AGE").alias("youngest"),
        F.max("AGE").alias("oldest"),
    )
    people = yearly.groupBy("PERSON_ID").agg(
        F.sum("n").alias("records"),
        F.max("n").alias("most"),
        (F.min("first_sex") != F.max("last_sex")).alias("sexes_differ"),
        F.array_sort(F.collect_list(F.struct("YEAR", "status", "youngest", "oldest"))).alias("by_year"),
    )

    def impossible(earlier: Column, later: Column) -> Column:
        passed = later["YEAR"] - earlier["YEAR"]
        fell = (passed > 0) & (later["youngest"] < earlier["oldest"])
        return F.coalesce((passed >= 0) & (fell | (later["oldest"] - earlier["youngest"] > passed + 1)), F.lit(False))

    ages_differ = F.exists("by_year", lambda a: F.exists("by_year", lambda b: impossible(a, b)))
    problems = {"repeated year": F.col("most") > 1, "sex": F.col("sexes_differ"), "age": ages_differ}
    return people.select(
        "PERSON_ID",
        "records",
        F.col("by_year.YEAR").alias("years"),
        F.col("by_year.status").alias("statuses"),
        F.array_compact(F.array(*(F.when(holds, F.lit(name)) for name, holds in problems.items()))).alias("problems"),
    )


def link_job(core: DataFrame, out_dir: str) -> DataFrame:
    """Write people's histories, the linked panel of sound records and the quarantined rest; returns the histories."""
    spark = core.sparkSession
    known = core.where("YEAR IS NOT NULL AND PERSON_ID IS NOT NULL").distinct()
    records = spark.read.parquet(write_table(known, f"{out_dir}/records"))
    people = spark.read.parquet(write_table(person_histories(records), f"{out_dir}/histories"))
    for name, chosen in (("panel", "size(problems) = 0"), ("quarantine", "size(problems) > 0")):
        write_table(records.join(people.where(chosen), "PERSON_ID", "left_semi"), f"{out_dir}/{name}")
    return people


def link_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One history per person over both extracts, with what contradicts itself in it."""
    return link_job(core_table(spark, data_dir), job_folder(spark, "link_respondents", data_dir))


def year_effects(people: DataFrame) -> dict[int, float]:
    """Least-squares year constants of ``value`` = person constant + year constant, relative to the first year.

    ``people`` has one array ``by_year`` of (``YEAR``, ``n``, ``total``) for each person.
    Without the person constants, which follow from the others, the normal equations
    have one row per year; Spark adds up their entries over all people. Years that no
    chain of people links to the first one are left out.
    """
    own = people.select(
        F.explode("by_year").alias("x"),
        "by_year",
        F.aggregate("by_year", F.lit(0).cast("long"), lambda s, y: s + y["n"]).alias("n"),
        F.aggregate("by_year", F.lit(0.0), lambda s, y: s + y["total"]).alias("total"),
    )
    right = own.groupBy("x.YEAR").agg(F.sum(F.col("x.total") - F.col("x.n") * F.col("total") / F.col("n")).alias("b"))
    right = {r["YEAR"]: r["b"] for r in right.collect()}  # one row per year
    pairs = own.select("x", "n", F.explode("by_year").alias("y")).where("x.YEAR <> y.YEAR")
    pairs = pairs.groupBy(F.col("x.YEAR").alias("i"), F.col("y.YEAR").alias("j")).agg(F.sum(F.expr("x.n * y.n / n")).alias("a"))
    shared = {(r["i"], r["j"]): r["a"] for r in pairs.collect()}
    if not right:
        return {}
    linked, ahead = set(), [min(right)]
    while ahead:
        linked.add(year := ahead.pop())
        ahead += [j for i, j in shared if i == year and j not in linked]
    first, *rest = sorted(linked)
    effects = {first: 0.0}
    if rest:
        matrix = np.array([[-shared.get((i, j), 0.0) for j in rest] for i in rest])
        np.fill_diagonal(matrix, [sum(a for (i, _), a in shared.items() if i == year) for year in rest])
        effects.update(zip(rest, np.linalg.solve(matrix, [right[year] for year in rest]).tolist()))
    return effects


def pay_growth(core: DataFrame) -> DataFrame:
    """Growth of weekly pay since the first year: of the same people, and of everyone surveyed."""
    paid = core.where("YEAR IS NOT NULL AND GROSS_WEEKLY_PAY > 0")
    yearly = paid.groupBy("PERSON_ID", "YEAR").agg(F.count("*").alias("n"), F.sum(F.log("GROSS_WEEKLY_PAY")).alias("total"))
    people = yearly.groupBy("PERSON_ID").agg(F.collect_list(F.struct("YEAR", "n", "total")).alias("by_year"))
    years = people.select(F.size("by_year").alias("years"), F.inline("by_year")).groupBy("YEAR").agg(
        F.sum("n").alias("rows"), F.count_if(F.col("years") > 1).alias("linked_persons"), (F.sum("total") / F.sum("n")).alias("mean")
    )
    found = sorted(years.collect())  # one row per year
    effects = year_effects(people.where(F.size("by_year") > 1)) if found else {}
    first = found[0] if found else None
    if first and first["YEAR"] not in effects:
        effects = {first["YEAR"]: 0.0}

    def grown(by: float | None) -> float | None:
        return None if by is None else 100.0 * float(np.expm1(by))

    rows = [(r["YEAR"], r["rows"], r["linked_persons"], grown(effects.get(r["YEAR"])), grown(r["mean"] - first["mean"])) for r in found]
    return core.sparkSession.createDataFrame(
        rows, "YEAR int, rows bigint, linked_persons bigint, own_growth_pct double, overall_growth_pct double"
    )


def own_pay_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """How people's own weekly pay grew, apart from changes in who was surveyed."""
    return pay_growth(core_table(spark, data_dir))


# ---------------------------------------------------------------- areas


def code_successors(core: DataFrame, out_dir: str, columns: tuple[str, ...] = AREA_COLUMNS) -> DataFrame:
    """The code that replaced each retired code of ``columns``, judged by the people who held it in its last year.

    Only records of a code's last year, and of the year after it, take part in the join by person.
    """
    spark = core.sparkSession
    codes = F.inline(F.array(*(F.struct(F.lit(c).alias("variable"), F.col(c).alias("code")) for c in columns)))
    held = core.where("YEAR IS NOT NULL").select("PERSON_ID", "YEAR", codes).where("code IS NOT NULL")
    spans = held.groupBy("variable", "code").agg(F.max("YEAR").alias("last_year"))
    ends = spans.groupBy("variable").agg(F.max("last_year").alias("end"))
    retired = spans.join(F.broadcast(ends), "variable").where("last_year < end").drop("end")  # one row per column
    retired = spark.read.parquet(write_table(retired, f"{out_dir}/retired_codes"))

    leavers = held.withColumnRenamed("YEAR", "last_year").join(small_side(retired), ["variable", "code", "last_year"]).distinct()
    following = retired.select("variable", (F.col("last_year") + 1).alias("YEAR")).distinct()
    later = held.join(small_side(following), ["variable", "YEAR"]).distinct()
    later = later.select("variable", "PERSON_ID", (F.col("YEAR") - 1).alias("last_year"), F.col("code").alias("successor"))
    moves = leavers.join(later, ["variable", "PERSON_ID", "last_year"])
    people = moves.groupBy("variable", "code", "PERSON_ID").agg(F.collect_set("successor").alias("held"))
    followed = people.groupBy("variable", "code").agg(F.count("*").alias("followed"))
    moved = people.select("variable", "code", F.explode("held").alias("successor"))
    moved = moved.groupBy("variable", "code", "successor").agg(F.count("*").alias("moved"))
    best = moved.groupBy("variable", "code").agg(F.min(F.struct((-F.col("moved")).alias("less"), "successor")).alias("best"))
    found = retired.join(followed, ["variable", "code"], "left").join(best, ["variable", "code"], "left")
    found = found.select(
        "variable",
        "code",
        "last_year",
        F.col("best.successor").alias("successor"),
        F.coalesce("followed", F.lit(0)).cast("long").alias("followed"),
        F.coalesce(-F.col("best.less"), F.lit(0)).cast("long").alias("moved"),
    )
    found = spark.read.parquet(write_table(found, f"{out_dir}/successors"))

    # A successor is in use later than the code it replaces, so chains are no longer than there are last years.
    current = found.withColumn("current_code", F.col("successor"))
    step = found.where("successor IS NOT NULL").select("variable", F.col("code").alias("current_code"), F.col("successor").alias("_next"))
    for _ in range(found.select("last_year").distinct().count() - 1):
        current = current.join(step, ["variable", "current_code"], "left")
        current = current.withColumn("current_code", F.coalesce("_next", "current_code")).drop("_next")
    return current.select(*found.columns, "current_code")


def area_code_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which code replaced each retired area code."""
    return code_successors(core_table(spark, data_dir), job_folder(spark, "area_code_successors", data_dir))


def area_employment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted employment rate of each local area and year against 2019, with the standard error of the change.

    People surveyed in both years count as one unit each, so the error allows for their answers being alike.
    """
    return employment_changes(core_table(spark, data_dir), job_folder(spark, "area_employment_changes", data_dir))


def employment_changes(core: DataFrame, out_dir: str) -> DataFrame:
    """Changes as in :func:`area_employment_changes`; people and areas, which several steps read, are written to ``out_dir`` once."""
    spark = core.sparkSession
    known = core.where("WEIGHT > 0 AND YEAR IS NOT NULL AND ITL3_CODE IS NOT NULL AND LABOUR_STATUS IS NOT NULL")
    held = known.groupBy("ITL3_CODE", "YEAR", "PERSON_ID").agg(
        F.sum("WEIGHT").alias("weight"), F.sum(F.col("WEIGHT") * employed()).alias("working")
    )
    held = spark.read.parquet(write_table(held.where(F.col("YEAR") >= BASE_YEAR), f"{out_dir}/people"))
    areas = held.groupBy("ITL3_CODE", "YEAR").agg(F.sum("weight").alias("whole"), (F.sum("working") / F.sum("weight")).alias("share"))
    areas = spark.read.parquet(write_table(areas, f"{out_dir}/areas"))
    base = areas.where(F.col("YEAR") == BASE_YEAR).select("ITL3_CODE", F.col("share").alias("before"))
    later = areas.where(F.col("YEAR") > BASE_YEAR).join(base, "ITL3_CODE")  # one row per area and year

    parts = held.join(small_side(areas), ["ITL3_CODE", "YEAR"])
    parts = parts.withColumn("part", (F.col("working") - F.col("share") * F.col("weight")) / F.col("whole"))
    parts = parts.select("ITL3_CODE", "YEAR", "PERSON_ID", "part")
    compared = later.groupBy("ITL3_CODE").agg(F.collect_set("YEAR").alias("years"))
    earlier = parts.where(F.col("YEAR") == BASE_YEAR).join(small_side(compared), "ITL3_CODE")
    earlier = earlier.select("ITL3_CODE", F.explode("years").alias("YEAR"), "PERSON_ID", (-F.col("part")).alias("part"))
    units = parts.where(F.col("YEAR") > BASE_YEAR).union(earlier).groupBy("ITL3_CODE", "YEAR", "PERSON_ID").agg(F.sum("part").alias("u"))
    spread = units.groupBy("ITL3_CODE", "YEAR").agg(F.count("*").alias("persons"), F.sum(F.col("u") * F.col("u")).alias("squares"))

    def cleaned(value: Column) -> Column:
        return F.when(F.abs(value) < NEGLIGIBLE, 0.0).otherwise(value)

    n = F.col("persons")
    error = F.when(n > 1, 100.0 * F.sqrt(n / F.greatest(n - 1, F.lit(1)) * F.col("squares")))
    return (
        later.join(spread, ["ITL3_CODE", "YEAR"])
        .select(
            "ITL3_CODE",
            "YEAR",
            "persons",
            cleaned(100.0 * F.col("share")).alias("rate"),
            cleaned(100.0 * (F.col("share") - F.col("before"))).alias("change"),
            cleaned(error).alias("std_error"),
        )
        .withColumn("differs", F.abs("change") > CERTAIN * F.col("std_error"))
    )


# Reference SQL (DuckDB) of the queries above, over the raw tables.

LINK_RESPONDENTS_SQL = f"""
WITH {CORE_CTE_SQL}, records AS (SELECT DISTINCT * FROM core WHERE YEAR IS NOT NULL AND PERSON_ID IS NOT NULL),
yearly AS (
  SELECT PERSON_ID, YEAR, count(*) AS n, CASE WHEN count(DISTINCT LABOUR_STATUS) = 1 THEN min(LABOUR_STATUS) END AS status
  FROM records GROUP BY ALL),
aged AS (
  SELECT DISTINCT a.PERSON_ID FROM records a JOIN records b ON a.PERSON_ID = b.PERSON_ID AND a.YEAR <= b.YEAR
  WHERE (a.YEAR < b.YEAR AND b.AGE < a.AGE) OR b.AGE - a.AGE > b.YEAR - a.YEAR + 1),
sexed AS (SELECT PERSON_ID FROM records GROUP BY PERSON_ID HAVING count(DISTINCT SEX) > 1)
SELECT PERSON_ID, CAST(sum(n) AS BIGINT) AS records, list(YEAR ORDER BY YEAR) AS years, list(status ORDER BY YEAR) AS statuses,
       list_filter([CASE WHEN max(n) > 1 THEN 'repeated year' END,
                    CASE WHEN PERSON_ID IN (SELECT PERSON_ID FROM sexed) THEN 'sex' END,
                    CASE WHEN PERSON_ID IN (SELECT PERSON_ID FROM aged) THEN 'age' END], lambda x: x IS NOT NULL) AS problems
FROM yearly GROUP BY PERSON_ID
"""

AREA_CODE_SUCCESSORS_SQL = (
    f"WITH RECURSIVE {CORE_CTE_SQL}, held AS ("
    + " UNION ".join(f"SELECT '{c}' AS variable, {c} AS code, PERSON_ID, YEAR FROM core WHERE {c} IS NOT NULL AND YEAR IS NOT NULL" for c in AREA_COLUMNS)
    + """), spans AS (SELECT variable, code, max(YEAR) AS last_year FROM held GROUP BY ALL),
retired AS (SELECT * FROM spans s WHERE last_year < (SELECT max(last_year) FROM spans t WHERE t.variable = s.variable)),
moves AS (
  SELECT r.variable, r.code, a.PERSON_ID, b.code AS successor FROM retired r
  JOIN held a ON a.variable = r.variable AND a.code = r.code AND a.YEAR = r.last_year
  JOIN held b ON b.variable = r.variable AND b.PERSON_ID = a.PERSON_ID AND b.YEAR = r.last_year + 1),
best AS (
  SELECT variable, code, successor, count(*) AS moved FROM moves GROUP BY variable, code, successor
  QUALIFY row_number() OVER (PARTITION BY variable, code ORDER BY count(*) DESC, successor) = 1),
chain AS (
  SELECT variable, code, successor AS now, 1 AS depth FROM best
  UNION ALL SELECT c.variable, c.code, b.successor, depth + 1 FROM chain c JOIN best b ON b.variable = c.variable AND b.code = c.now)
SELECT r.variable, r.code, r.last_year, b.successor,
       (SELECT count(DISTINCT PERSON_ID) FROM moves m WHERE m.variable = r.variable AND m.code = r.code) AS followed,
       coalesce(b.moved, 0) AS moved,
       (SELECT arg_max(now, depth) FROM chain c WHERE c.variable = r.variable AND c.code = r.code) AS current_code
FROM retired r LEFT JOIN best b ON b.variable = r.variable AND b.code = r.code
"""
)

AREA_EMPLOYMENT_CHANGES_SQL = f"""
WITH {CORE_CTE_SQL}, known AS (
  SELECT ITL3_CODE, YEAR, PERSON_ID, WEIGHT, {EMPLOYED_SQL} AS e FROM core
  WHERE WEIGHT > 0 AND YEAR >= 2019 AND ITL3_CODE IS NOT NULL AND LABOUR_STATUS IS NOT NULL),
areas AS (SELECT ITL3_CODE, YEAR, sum(WEIGHT * e) / sum(WEIGHT) AS r, sum(WEIGHT) AS w FROM known GROUP BY ALL),
pairs AS (
  SELECT b.ITL3_CODE, b.YEAR, a.r AS r0, a.w AS w0, b.r, b.w FROM areas a JOIN areas b
  ON a.ITL3_CODE = b.ITL3_CODE AND a.YEAR = 2019 AND b.YEAR > 2019),
units AS (
  SELECT p.ITL3_CODE, p.YEAR, any_value(r) AS r, any_value(r0) AS r0,
         sum(CASE WHEN k.YEAR = 2019 THEN -WEIGHT * (e - r0) / w0 ELSE WEIGHT * (e - r) / w END) AS u
  FROM pairs p JOIN known k ON k.ITL3_CODE = p.ITL3_CODE AND k.YEAR IN (2019, p.YEAR) GROUP BY p.ITL3_CODE, p.YEAR, PERSON_ID),
found AS (
  SELECT ITL3_CODE, YEAR, count(*) AS persons, 100 * any_value(r) AS rate, 100 * (any_value(r) - any_value(r0)) AS change,
         CASE WHEN count(*) > 1 THEN 100 * sqrt(count(*) / (count(*) - 1) * sum(u * u)) END AS std_error
  FROM units GROUP BY ITL3_CODE, YEAR),
cleaned AS (
  SELECT ITL3_CODE, YEAR, persons, CASE WHEN abs(rate) < 1e-9 THEN 0 ELSE rate END AS rate,
         CASE WHEN abs(change) < 1e-9 THEN 0 ELSE change END AS change,
         CASE WHEN std_error < 1e-9 THEN 0 ELSE std_error END AS std_error FROM found)
SELECT *, abs(change) > 1.96 * std_error AS differs FROM cleaned
"""
