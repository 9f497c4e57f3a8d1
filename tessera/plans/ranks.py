"""Student rankings, tiles and percentiles.

Orderings over the whole student table, or within a department that may hold
a large share of it, run through ``ordered_scan`` (range partitioning plus a
carried segmented scan) instead of a window that gathers a group into one
task.  Ranks count ties the SQL way: rank skips, dense rank does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.numeric import exact_mean, round_half_away
from tessera.functions.rules import REPORT_GRADES, ladder, scholarship_amount
from tessera.functions.text import full_name
from tessera.operators.sequence import ntile, ordered_scan, percent_rank
from tessera.plans.registry import avg2_sql
from tessera.sources.tables import read_table


def gpa_desc() -> list:
    """GPA from high to low, NULL last, ties by student id."""
    return [F.col("gpa").desc_nulls_last(), F.col("student_id").asc()]


def gpa_asc() -> list:
    """GPA from low to high, NULL first, ties by student id."""
    return [F.col("gpa").asc_nulls_first(), F.col("student_id").asc()]


def _students(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, data_dir, "student").select(*cols)


def gpa_rank_in_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, rank and dense rank by GPA within each department."""
    scan = ordered_scan(_students(spark, data_dir, "student_id", "dept_id", "gpa"), gpa_desc(),
                        group_by=["dept_id"], tie_by=["gpa"])
    return scan.select(
        "student_id", "dept_id", "gpa",
        F.col("row_in_group").alias("position"),
        F.col("rank_in_group").alias("dept_rank"),
        F.col("dense_in_group").alias("dept_dense_rank"),
    )


GPA_RANK_IN_DEPARTMENT_SQL = """
SELECT student_id, dept_id, gpa,
       row_number() OVER (PARTITION BY dept_id ORDER BY gpa DESC NULLS LAST, student_id) AS position,
       rank() OVER (PARTITION BY dept_id ORDER BY gpa DESC NULLS LAST) AS dept_rank,
       dense_rank() OVER (PARTITION BY dept_id ORDER BY gpa DESC NULLS LAST) AS dept_dense_rank
FROM student
"""


def gpa_global_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row number, rank and dense rank of every student by GPA (NULL first)."""
    scan = ordered_scan(_students(spark, data_dir, "student_id", "gpa"), gpa_asc(), tie_by=["gpa"])
    return scan.select(
        "student_id", "gpa",
        F.col("row_in_group").alias("row_num"),
        F.col("rank_in_group").alias("gpa_rank"),
        F.col("dense_in_group").alias("gpa_dense_rank"),
    )


GPA_GLOBAL_RANK_SQL = """
SELECT student_id, gpa, row_number() OVER (ORDER BY gpa NULLS FIRST, student_id) AS row_num,
       rank() OVER (ORDER BY gpa NULLS FIRST) AS gpa_rank, dense_rank() OVER (ORDER BY gpa NULLS FIRST) AS gpa_dense_rank
FROM student
"""

CURVE = ((1, "A+"), (3, "A"), (5, "B"), (7, "C"))


def gpa_deciles(spark: SparkSession, data_dir: str, tiles: int = 10) -> DataFrame:
    """Equal-count tiles by GPA (descending) and a curved grade per tile."""
    scan = ordered_scan(_students(spark, data_dir, "student_id", "gpa"), gpa_desc())
    decile = ntile(F.col("row_in_group"), F.col("group_rows"), tiles)
    curved = None
    for top, label in CURVE:
        curved = F.when(decile <= top, label) if curved is None else curved.when(decile <= top, label)
    return scan.select("student_id", "gpa", decile.alias("decile"), curved.otherwise("D").alias("curved_grade"))


GPA_DECILES_SQL = """
SELECT student_id, gpa, d AS decile,
       CASE WHEN d = 1 THEN 'A+' WHEN d <= 3 THEN 'A' WHEN d <= 5 THEN 'B' WHEN d <= 7 THEN 'C' ELSE 'D' END AS curved_grade
FROM (SELECT student_id, gpa, ntile(10) OVER (ORDER BY gpa DESC NULLS LAST, student_id) AS d FROM student)
"""


def gpa_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent rank of each GPA among all students (NULL first)."""
    scan = ordered_scan(_students(spark, data_dir, "student_id", "gpa"), gpa_asc(), tie_by=["gpa"])
    return scan.select("student_id", "gpa", percent_rank(F.col("rank_in_group"), F.col("group_rows")).alias("pct_rank"))


GPA_PERCENTILE_SQL = """
SELECT student_id, gpa, percent_rank() OVER (ORDER BY gpa NULLS FIRST) AS pct_rank FROM student
"""


def department_gpa_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student with their department's GPA statistics and share.

    Statistics come from one grouped aggregate joined back on the (null-safe)
    department key; the aggregate has one row per department, so adaptive
    execution broadcasts it whenever it is small.
    """
    s = _students(spark, data_dir, "student_id", "dept_id", "gpa")
    stats = s.groupBy(F.col("dept_id").alias("_d")).agg(
        F.count(F.lit(1)).alias("dept_students"),
        exact_mean("gpa").alias("_mean"),
        F.min("gpa").alias("dept_min"),
        F.max("gpa").alias("dept_max"),
        F.stddev_samp("gpa").alias("dept_stddev"),
        F.sum("gpa").alias("_sum"),
    )
    j = s.join(stats, s["dept_id"].eqNullSafe(stats["_d"]))
    share = F.when(F.col("_sum") != 0, F.lit(100.0) * F.col("gpa") / F.col("_sum"))
    return j.select(
        "student_id", "dept_id", "gpa", "dept_students", F.col("_mean").cast("double").alias("dept_avg"), "dept_min", "dept_max", "dept_stddev",
        share.alias("share_pct"), (F.col("gpa").cast("decimal(20,10)") > F.col("_mean")).alias("above_avg"),
    )


DEPARTMENT_GPA_CONTEXT_SQL = """
SELECT student_id, dept_id, gpa, count(*) OVER w AS dept_students, avg(CAST(gpa AS DECIMAL(20,10))) OVER w AS dept_avg,
       min(gpa) OVER w AS dept_min, max(gpa) OVER w AS dept_max, stddev_samp(gpa) OVER w AS dept_stddev,
       CASE WHEN sum(gpa) OVER w <> 0 THEN 100.0 * gpa / sum(gpa) OVER w END AS share_pct,
       gpa > avg(CAST(gpa AS DECIMAL(20,10))) OVER w AS above_avg
FROM student WINDOW w AS (PARTITION BY dept_id)
"""


def student_rank_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label students by position in their department."""
    s = _students(spark, data_dir, "student_id", "dept_id", "gpa").where(F.col("dept_id").isNotNull())
    scan = ordered_scan(s, gpa_desc(), group_by=["dept_id"])
    pos, size = F.col("row_in_group"), F.col("group_rows")
    category = (
        F.when(pos == 1, "Top Student")
        .when(pos <= 3, "High Performer")
        .when(pos <= F.floor(size * 0.5), "Above Average")
        .otherwise("Below Average")
    )
    return scan.select(
        "student_id", "dept_id", "gpa", pos.alias("dept_pos"), size.alias("dept_size"), category.alias("category")
    )


STUDENT_RANK_CATEGORY_SQL = """
SELECT student_id, dept_id, gpa, p AS dept_pos, n AS dept_size,
       CASE WHEN p = 1 THEN 'Top Student' WHEN p <= 3 THEN 'High Performer'
            WHEN p <= floor(n * 0.5) THEN 'Above Average' ELSE 'Below Average' END AS category
FROM (SELECT *, row_number() OVER (PARTITION BY dept_id ORDER BY gpa DESC NULLS LAST, student_id) AS p,
             count(*) OVER (PARTITION BY dept_id) AS n FROM student WHERE dept_id IS NOT NULL)
"""


def top_students_per_department(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Students holding the top ``n`` distinct GPA values of their department.

    Dense ranks are computed over the distinct (department, GPA) pairs, an
    aggregate bounded by the number of GPA values, and joined back; ties are
    kept and no department is gathered into one task.
    """
    s = _students(spark, data_dir, "student_id", "dept_id", "gpa").where(
        F.col("dept_id").isNotNull() & F.col("gpa").isNotNull()
    )
    values = s.select("dept_id", "gpa").distinct()
    top = values.withColumn(
        "gpa_dense_rank", F.dense_rank().over(Window.partitionBy("dept_id").orderBy(F.col("gpa").desc())).cast("long")
    ).where(F.col("gpa_dense_rank") <= n)
    return s.join(top, ["dept_id", "gpa"]).select("dept_id", "student_id", "gpa", "gpa_dense_rank")


TOP_STUDENTS_PER_DEPARTMENT_SQL = """
SELECT dept_id, student_id, gpa, r AS gpa_dense_rank FROM (
  SELECT *, dense_rank() OVER (PARTITION BY dept_id ORDER BY gpa DESC) AS r FROM student
  WHERE dept_id IS NOT NULL AND gpa IS NOT NULL) WHERE r <= 3
"""


def _class_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    d = read_table(spark, data_dir, "department").select("dept_id", "dept_name")
    return read_table(spark, data_dir, "student").join(d, "dept_id")


def student_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-student report card: grade, scholarship, class and department
    rank, percentile and position against the rounded class average."""
    class_avg = read_table(spark, data_dir, "student").agg(
        F.round(exact_mean("gpa"), 2).cast("double").alias("class_avg")
    )
    rows = _class_rows(spark, data_dir).select(
        "student_id", full_name().alias("student_name"), "dept_name", "dept_id", "gpa"
    )
    s1 = ordered_scan(rows, gpa_desc(), tie_by=["gpa"]).select(
        "student_id", "student_name", "dept_name", "dept_id", "gpa", F.col("rank_in_group").alias("class_rank")
    )
    s2 = ordered_scan(s1, gpa_desc(), group_by=["dept_id"], tie_by=["gpa"]).select(
        *s1.columns, F.col("rank_in_group").alias("dept_rank")
    )
    # Percent rank runs over GPA ascending with NULL first; it follows from
    # the descending class rank and the size of each tie, so no third scan:
    # rank_asc = rows - rank_desc - ties + 2 for a GPA, and 1 for NULL.
    ties = rows.groupBy("gpa").agg(F.count(F.lit(1)).alias("_ties"))
    total = rows.agg(F.count(F.lit(1)).alias("_rows"))
    s3 = s2.join(ties, s2["gpa"].eqNullSafe(ties["gpa"])).drop(ties["gpa"]).crossJoin(F.broadcast(total))
    rank_asc = F.when(F.col("gpa").isNull(), F.lit(1)).otherwise(
        F.col("_rows") - F.col("class_rank") - F.col("_ties") + 2
    )
    pct = round_half_away(percent_rank(rank_asc, F.col("_rows")) * 100, 1).cast("double")
    return s3.crossJoin(F.broadcast(class_avg)).select(
        "student_id", "student_name", "dept_name", "gpa",
        ladder("gpa", REPORT_GRADES, "F").alias("grade"),
        scholarship_amount("gpa").alias("scholarship"),
        "class_rank", "dept_rank",
        pct.alias("percentile"),
        F.coalesce(F.col("gpa") > F.col("class_avg"), F.lit(False)).alias("above_avg"),
    )


STUDENT_SCORECARD_SQL = f"""
WITH a AS (SELECT {avg2_sql('gpa')} AS class_avg FROM student),
r AS (SELECT s.*, d.dept_name FROM student s JOIN department d USING (dept_id))
SELECT student_id, first_name || ' ' || last_name AS student_name, dept_name, gpa,
  CASE WHEN gpa >= 3.7 THEN 'A' WHEN gpa >= 3.3 THEN 'B+' WHEN gpa >= 3.0 THEN 'B' WHEN gpa >= 2.0 THEN 'C' ELSE 'F' END AS grade,
  CASE WHEN gpa >= 3.8 THEN 5000 WHEN gpa >= 3.5 THEN 3000 WHEN gpa >= 3.0 THEN 1000 ELSE 0 END::BIGINT AS scholarship,
  rank() OVER (ORDER BY gpa DESC NULLS LAST) AS class_rank,
  rank() OVER (PARTITION BY dept_id ORDER BY gpa DESC NULLS LAST) AS dept_rank,
  round(CAST(100 * percent_rank() OVER (ORDER BY gpa NULLS FIRST) AS DECIMAL(38,10)), 1)::DOUBLE AS percentile,
  coalesce(gpa > (SELECT class_avg FROM a), false) AS above_avg
FROM r
"""

QUARTILE_LABELS = {1: "Top 25%", 2: "Q2", 3: "Q3", 4: "Bottom 25%"}


def ranked_quartile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall and department dense rank, grade, quartile, gap to the class
    average and a department-leader flag per student."""
    class_avg = read_table(spark, data_dir, "student").agg(F.avg("gpa").alias("class_avg"))
    rows = _class_rows(spark, data_dir).select(
        "student_id", full_name().alias("student"), "dept_name", "dept_id", "gpa"
    )
    s1 = ordered_scan(rows, gpa_desc(), tie_by=["gpa"]).select(
        *rows.columns,
        F.col("dense_in_group").alias("class_rank"),
        ntile(F.col("row_in_group"), F.col("group_rows"), 4).alias("_q"),
    )
    s2 = ordered_scan(s1, gpa_desc(), group_by=["dept_id"], tie_by=["gpa"])
    quartile = None
    for q, label in QUARTILE_LABELS.items():
        quartile = F.when(F.col("_q") == q, label) if quartile is None else quartile.when(F.col("_q") == q, label)
    return s2.crossJoin(F.broadcast(class_avg)).select(
        "student_id", "student", "dept_name", "gpa", "class_rank",
        F.col("dense_in_group").alias("dept_rank"),
        ladder("gpa", REPORT_GRADES, "F").alias("grade"),
        quartile.alias("quartile"),
        round_half_away(F.col("gpa") - F.col("class_avg"), 2).cast("double").alias("vs_avg"),
        (F.col("dense_in_group") == 1).alias("dept_top"),
    )


RANKED_QUARTILE_REPORT_SQL = """
WITH r AS (SELECT s.*, d.dept_name FROM student s JOIN department d USING (dept_id)),
a AS (SELECT avg(gpa) AS class_avg FROM student)
SELECT student_id, first_name || ' ' || last_name AS student, dept_name, gpa,
  dense_rank() OVER (ORDER BY gpa DESC NULLS LAST) AS class_rank,
  dense_rank() OVER (PARTITION BY dept_id ORDER BY gpa DESC NULLS LAST) AS dept_rank,
  CASE WHEN gpa >= 3.7 THEN 'A' WHEN gpa >= 3.3 THEN 'B+' WHEN gpa >= 3.0 THEN 'B' WHEN gpa >= 2.0 THEN 'C' ELSE 'F' END AS grade,
  CASE ntile(4) OVER (ORDER BY gpa DESC NULLS LAST, student_id) WHEN 1 THEN 'Top 25%' WHEN 2 THEN 'Q2'
       WHEN 3 THEN 'Q3' ELSE 'Bottom 25%' END AS quartile,
  round(CAST(gpa - (SELECT class_avg FROM a) AS DECIMAL(38,10)), 2)::DOUBLE AS vs_avg,
  dense_rank() OVER (PARTITION BY dept_id ORDER BY gpa DESC NULLS LAST) = 1 AS dept_top
FROM r
"""


def register_new_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh consecutive ids above the current maximum for incoming students,
    in change order (the ids the changes carry are ignored)."""
    top = read_table(spark, data_dir, "student").agg(F.max("student_id").alias("_m"))
    incoming = read_table(spark, data_dir, "student_change").where(F.col("op") == "insert").select("change_id", "email")
    scan = ordered_scan(incoming, [F.col("change_id").asc()])
    return scan.crossJoin(F.broadcast(top)).select(
        "change_id", (F.col("_m") + F.col("row_in_group")).alias("new_student_id"), "email"
    )


REGISTER_NEW_STUDENTS_SQL = """
SELECT change_id, (SELECT max(student_id) FROM student) + row_number() OVER (ORDER BY change_id) AS new_student_id, email
FROM student_change WHERE op = 'insert'
"""


def add_column_default(df: DataFrame, name: str, value, data_type: str) -> DataFrame:
    """ALTER TABLE .. ADD COLUMN .. DEFAULT: every existing row gets the default."""
    return df.withColumn(name, F.lit(value).cast(data_type))


def add_student_status_column(spark: SparkSession, data_dir: str, default: str = "2024-09-01") -> DataFrame:
    """Backfill a new ``enrolled_since`` column with its default date."""
    s = add_column_default(read_table(spark, data_dir, "student"), "enrolled_since", default, "date")
    return s.select("student_id", "enrolled_since")


ADD_STUDENT_STATUS_COLUMN_SQL = "SELECT student_id, DATE '2024-09-01' AS enrolled_since FROM student"
