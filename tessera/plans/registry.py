"""University registry reports: joins, subqueries, grouping, rules, pivots."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.numeric import exact_mean, rounded_ratio
from tessera.functions.rules import RULE_GRADES, SCHOLARSHIPS, STANDING, ladder, scholarship_amount, scholarship_name
from tessera.functions.text import full_name, norm
from tessera.runtime import kept_output_dir
from tessera.sources.store import read_current, write_version
from tessera.sources.tables import read_table, table_path

SEMESTERS = ("2023-Fall", "2024-Spring", "2024-Summer", "2024-Fall", "2025-Spring", "2025-Summer", "2025-Fall")
# Grade points of the registry's letter grades, matched exactly.
GRADE_POINTS = {"A": 4, "B": 3, "C": 2, "D": 1, "F": 0}
STUDENT_STATUSES = ("active", "graduated", "on_leave", "withdrawn")


def semester_column(semester: str) -> str:
    """'2024-Spring' -> 's2024_spring'."""
    return "s" + semester.lower().replace("-", "_")


def avg2_sql(c: str) -> str:
    """DuckDB text for the mean of a column rounded half away from zero to two
    places, computed on integers so it is exact."""
    s, n = f"sum(CAST(round({c} * 1e10) AS HUGEINT))", f"(count({c}) * 100000000)"
    return f"(CASE WHEN count({c}) > 0 THEN sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) / 100.0 END)"


def _round2_mean(c: str) -> F.Column:
    return F.round(exact_mean(c), 2).cast("double")


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


# ------------------------------------------------------------ aggregates


def popular_courses(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Courses with at least ``n`` enrolments, with graded and student counts."""
    per_course = (
        _t(spark, data_dir, "enrollment")
        .groupBy("course_id")
        .agg(
            F.count(F.lit(1)).alias("enrollments"),
            F.count("grade").alias("graded"),
            F.count_distinct("student_id").alias("students"),
        )
        .where(F.col("enrollments") >= n)
    )
    course = _t(spark, data_dir, "course").select("course_id", "course_name")
    return per_course.join(course, "course_id", "left").select(
        "course_id", "course_name", "enrollments", "graded", "students"
    )


POPULAR_COURSES_SQL = """
SELECT e.course_id, c.course_name, e.enrollments, e.graded, e.students
FROM (SELECT course_id, count(*) AS enrollments, count(grade) AS graded, count(DISTINCT student_id) AS students
      FROM enrollment GROUP BY course_id HAVING count(*) >= 100) e
LEFT JOIN course c USING (course_id)
"""


def grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored grade's count and share of all enrolments (NULL grades
    count in the denominator and form their own row)."""
    enr = _t(spark, data_dir, "enrollment")
    total = enr.agg(F.count(F.lit(1)).alias("_total"))
    pct = rounded_ratio(F.col("enrollments") * 100, "_total", 1)
    return (
        enr.groupBy("grade")
        .agg(F.count(F.lit(1)).alias("enrollments"))
        .crossJoin(F.broadcast(total))
        .select("grade", "enrollments", pct.alias("pct"))
    )


GRADE_DISTRIBUTION_SQL = """
SELECT grade, count(*) AS enrollments,
       round(CAST(100 * count(*) AS DECIMAL(38,0)) / (SELECT count(*) FROM enrollment), 1)::DOUBLE AS pct
FROM enrollment GROUP BY grade
"""


def course_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per course and semester: the sorted student id list and distinct grades."""
    grades = F.array_sort(F.collect_set("grade"))
    return (
        _t(spark, data_dir, "enrollment")
        .groupBy("course_id", "semester")
        .agg(
            F.count(F.lit(1)).alias("students"),
            F.array_join(F.transform(F.sort_array(F.collect_list("student_id")), lambda x: x.cast("string")), ",").alias(
                "student_list"
            ),
            F.when(F.size(grades) > 0, F.array_join(grades, ",")).alias("grade_list"),
        )
    )


COURSE_ROSTERS_SQL = """
SELECT course_id, semester, count(*) AS students,
       string_agg(student_id::VARCHAR, ',' ORDER BY student_id) AS student_list,
       string_agg(DISTINCT grade, ',' ORDER BY grade) AS grade_list
FROM enrollment GROUP BY course_id, semester
"""


def department_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct students, courses, staff and enrolled students per department.

    Each child table is aggregated on its own before the join, so the counts
    never multiply each other (no fan-out between children).
    """
    dept = _t(spark, data_dir, "department").select("dept_id", "dept_name")
    students = _t(spark, data_dir, "student").groupBy("dept_id").agg(F.count_distinct("student_id").alias("students"))
    course = _t(spark, data_dir, "course").select("course_id", "dept_id")
    courses = course.groupBy("dept_id").agg(F.count_distinct("course_id").alias("courses"))
    staff = _t(spark, data_dir, "staff").groupBy("dept_id").agg(F.count_distinct("emp_id").alias("staff"))
    enrolled = (
        _t(spark, data_dir, "enrollment")
        .select("course_id", "student_id")
        .join(course, "course_id")
        .groupBy("dept_id")
        .agg(F.count_distinct("student_id").alias("enrolled_students"), F.count(F.lit(1)).alias("enrollments"))
    )
    out = dept
    for child in (students, courses, staff, enrolled):
        out = out.join(child, "dept_id", "left")
    counts = ["students", "courses", "staff", "enrolled_students", "enrollments"]
    return out.select("dept_id", "dept_name", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in counts])


DEPARTMENT_PROFILE_SQL = """
SELECT d.dept_id, d.dept_name,
  coalesce((SELECT count(DISTINCT student_id) FROM student s WHERE s.dept_id = d.dept_id), 0) AS students,
  coalesce((SELECT count(DISTINCT course_id) FROM course c WHERE c.dept_id = d.dept_id), 0) AS courses,
  coalesce((SELECT count(DISTINCT emp_id) FROM staff f WHERE f.dept_id = d.dept_id), 0) AS staff,
  coalesce((SELECT count(DISTINCT e.student_id) FROM enrollment e JOIN course c USING (course_id)
            WHERE c.dept_id = d.dept_id), 0) AS enrolled_students,
  coalesce((SELECT count(*) FROM enrollment e JOIN course c USING (course_id) WHERE c.dept_id = d.dept_id), 0) AS enrollments
FROM department d
"""


def department_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students and courses per department, zero when there are none."""
    dept = _t(spark, data_dir, "department").select("dept_id", "dept_name")
    s = _t(spark, data_dir, "student").groupBy("dept_id").agg(F.count(F.lit(1)).alias("students"))
    c = _t(spark, data_dir, "course").groupBy("dept_id").agg(F.count(F.lit(1)).alias("courses"))
    return dept.join(s, "dept_id", "left").join(c, "dept_id", "left").select(
        "dept_id", "dept_name",
        F.coalesce("students", F.lit(0)).alias("students"),
        F.coalesce("courses", F.lit(0)).alias("courses"),
    )


DEPARTMENT_HEADCOUNT_SQL = """
SELECT d.dept_id, d.dept_name,
  (SELECT count(*) FROM student s WHERE s.dept_id = d.dept_id) AS students,
  (SELECT count(*) FROM course c WHERE c.dept_id = d.dept_id) AS courses
FROM department d
"""


def courses_all_passing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Courses with enrolments and no enrolment graded exactly 'F'."""
    per_course = (
        _t(spark, data_dir, "enrollment")
        .groupBy("course_id")
        .agg(F.count(F.lit(1)).alias("enrollments"), F.count_if(F.col("grade") == "F").alias("_fails"))
        .where(F.col("_fails") == 0)
    )
    return _t(spark, data_dir, "course").join(per_course, "course_id").select("course_id", "course_name", "enrollments")


COURSES_ALL_PASSING_SQL = """
SELECT c.course_id, c.course_name, count(*) AS enrollments
FROM course c JOIN enrollment e USING (course_id)
GROUP BY c.course_id, c.course_name HAVING count(*) FILTER (WHERE e.grade = 'F') = 0
"""


def scholarship_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipients, cost and average GPA per scholarship tier."""
    return (
        _t(spark, data_dir, "student")
        .select("gpa", scholarship_name("gpa").alias("scholarship_type"), scholarship_amount("gpa").alias("amount"))
        .where(F.col("scholarship_type").isNotNull())
        .groupBy("scholarship_type")
        .agg(
            F.count(F.lit(1)).alias("recipients"),
            F.sum("amount").alias("total_cost"),
            _round2_mean("gpa").alias("avg_gpa"),
        )
    )


def _tier_sql(c: str = "gpa") -> str:
    return " ".join(f"WHEN {c} >= {b} THEN '{n}'" for b, n, _ in SCHOLARSHIPS)


def _amount_sql(c: str = "gpa") -> str:
    return "CASE " + " ".join(f"WHEN {c} >= {b} THEN {a}" for b, _, a in SCHOLARSHIPS) + " ELSE 0 END"


SCHOLARSHIP_BUDGET_SQL = f"""
SELECT tier AS scholarship_type, count(*) AS recipients, sum(amount)::BIGINT AS total_cost, {avg2_sql('gpa')} AS avg_gpa
FROM (SELECT gpa, CASE {_tier_sql()} END AS tier, {_amount_sql()} AS amount FROM student)
WHERE tier IS NOT NULL GROUP BY tier
"""


def student_metric_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary figures of the student body as (metric, value) rows."""
    s = _t(spark, data_dir, "student")
    one = s.agg(
        _round2_mean("gpa").alias("Average"),
        F.min("gpa").cast("double").alias("Minimum"),
        F.max("gpa").cast("double").alias("Maximum"),
        F.count(F.lit(1)).cast("double").alias("Total Students"),
        F.count_if(F.col("gpa") >= 3.0).cast("double").alias("Scholarship Recipients"),
        F.sum(scholarship_amount("gpa")).cast("double").alias("Total Scholarship $"),
    )
    return one.unpivot([], one.columns, "metric", "value")


STUDENT_METRIC_LIST_SQL = f"""
WITH a AS (SELECT {avg2_sql('gpa')} AS av, min(gpa) AS mn, max(gpa) AS mx, count(*) AS n,
                  count(*) FILTER (WHERE gpa >= 3.0) AS rec, sum({_amount_sql()}) AS cost FROM student)
SELECT 'Average' AS metric, av::DOUBLE AS value FROM a UNION ALL SELECT 'Minimum', mn FROM a
UNION ALL SELECT 'Maximum', mx FROM a UNION ALL SELECT 'Total Students', n FROM a
UNION ALL SELECT 'Scholarship Recipients', rec FROM a UNION ALL SELECT 'Total Scholarship $', cost FROM a
"""


def department_stats_for(spark: SparkSession, data_dir: str, dept_id: int = 1) -> DataFrame:
    """Statistics of one department, as a parameterized query.

    The department id is bound as a named parameter, so the same SQL text
    serves every id and the value reaches the Parquet scan as a pushed filter.
    """
    view = f"tessera_student_{_path_tag(data_dir)}"
    dview = f"tessera_department_{_path_tag(data_dir)}"
    _t(spark, data_dir, "student").createOrReplaceTempView(view)
    _t(spark, data_dir, "department").createOrReplaceTempView(dview)
    return spark.sql(
        f"""
        SELECT d.dept_id, d.dept_name, s.students, s.avg_gpa, s.min_gpa, s.max_gpa
        FROM {dview} d CROSS JOIN (
          SELECT count(*) AS students,
                 CAST(round(avg(CAST(gpa AS DECIMAL(20,10))), 2) AS DOUBLE) AS avg_gpa,
                 min(gpa) AS min_gpa, max(gpa) AS max_gpa
          FROM {view} WHERE dept_id = :dept_id) s
        WHERE d.dept_id = :dept_id
        """,
        args={"dept_id": dept_id},
    )


DEPARTMENT_STATS_FOR_SQL = f"""
SELECT d.dept_id, d.dept_name, s.students, s.avg_gpa, s.min_gpa, s.max_gpa
FROM department d, (SELECT count(*) AS students, {avg2_sql('gpa')} AS avg_gpa, min(gpa) AS min_gpa,
                           max(gpa) AS max_gpa FROM student WHERE dept_id = 1) s
WHERE d.dept_id = 1
"""


def refresh_department_summary(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Rebuild the stored per-department student summary in full."""
    summary = (
        _t(spark, data_dir, "student")
        .join(_t(spark, data_dir, "department").select("dept_id", "dept_name"), "dept_id")
        .groupBy("dept_id", "dept_name")
        .agg(F.count(F.lit(1)).alias("student_count"), _round2_mean("gpa").alias("avg_gpa"), F.max("gpa").alias("max_gpa"))
    )
    table_dir = table_dir or kept_output_dir(spark, "refresh_department_summary", data_dir)
    write_version(summary.coalesce(1), table_dir)
    return read_current(spark, table_dir)


REFRESH_DEPARTMENT_SUMMARY_SQL = f"""
SELECT d.dept_id, d.dept_name, count(*) AS student_count, {avg2_sql('s.gpa')} AS avg_gpa, max(s.gpa) AS max_gpa
FROM student s JOIN department d USING (dept_id) GROUP BY d.dept_id, d.dept_name
"""


# ---------------------------------------------------- joins and subqueries


def student_department_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every student with their department name, or 'Unassigned'."""
    d = _t(spark, data_dir, "department").select("dept_id", "dept_name")
    return _t(spark, data_dir, "student").join(d, "dept_id", "left").select(
        "student_id", "first_name", "last_name",
        F.coalesce("dept_name", F.lit("Unassigned")).alias("dept_name"),
        F.col("dept_name").isNotNull().alias("matched"),
    )


STUDENT_DEPARTMENT_LIST_SQL = """
SELECT s.student_id, s.first_name, s.last_name, coalesce(d.dept_name, 'Unassigned') AS dept_name,
       d.dept_id IS NOT NULL AS matched
FROM student s LEFT JOIN department d USING (dept_id)
"""


def students_with_top_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students with at least one enrolment graded exactly 'A'."""
    a = _t(spark, data_dir, "enrollment").where(F.col("grade") == "A").groupBy("student_id").agg(
        F.count(F.lit(1)).alias("a_count")
    )
    return _t(spark, data_dir, "student").join(a, "student_id").select("student_id", "first_name", "last_name", "a_count")


STUDENTS_WITH_TOP_GRADE_SQL = """
SELECT s.student_id, s.first_name, s.last_name, count(*) AS a_count
FROM student s JOIN enrollment e USING (student_id) WHERE e.grade = 'A'
GROUP BY s.student_id, s.first_name, s.last_name
"""


def students_vs_overall_gpa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students above the overall mean GPA, with the overall statistics."""
    s = _t(spark, data_dir, "student")
    stats = s.agg(exact_mean("gpa").alias("_mean"), F.min("gpa").alias("overall_min"), F.max("gpa").alias("overall_max"))
    return (
        s.select("student_id", "gpa")
        .crossJoin(F.broadcast(stats))
        .where(F.col("gpa").cast("decimal(20,10)") > F.col("_mean"))
        .withColumn("overall_avg", F.col("_mean").cast("double"))
        .select("student_id", "gpa", "overall_avg", "overall_min", "overall_max", (F.col("gpa") - F.col("overall_avg")).alias("diff"))
    )


STUDENTS_VS_OVERALL_GPA_SQL = """
SELECT student_id, gpa, a.overall_avg, a.overall_min, a.overall_max, gpa - a.overall_avg AS diff
FROM student, (SELECT avg(CAST(gpa AS DECIMAL(20,10))) AS overall_avg, min(gpa) AS overall_min, max(gpa) AS overall_max FROM student) a
WHERE gpa > a.overall_avg
"""


def best_student_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """All students of the department of the single best student."""
    s = _t(spark, data_dir, "student")
    best = (
        s.where(F.col("gpa").isNotNull())
        .orderBy(F.col("gpa").desc(), F.col("student_id"))
        .limit(1)
        .select(F.col("dept_id").alias("_best_dept"))
    )
    return s.join(F.broadcast(best), F.col("dept_id") == F.col("_best_dept"), "left_semi").select(
        "student_id", "dept_id", "gpa"
    )


BEST_STUDENT_DEPARTMENT_SQL = """
SELECT student_id, dept_id, gpa FROM student
WHERE dept_id = (SELECT dept_id FROM student WHERE gpa IS NOT NULL ORDER BY gpa DESC, student_id LIMIT 1)
"""


def students_above_department_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students above the mean GPA of their own (non-NULL) department."""
    s = _t(spark, data_dir, "student").where(F.col("dept_id").isNotNull())
    avg = s.groupBy("dept_id").agg(exact_mean("gpa").alias("dept_avg"))
    above = s.join(avg, "dept_id").where(F.col("gpa").cast("decimal(20,10)") > F.col("dept_avg"))
    return above.select("student_id", "dept_id", "gpa", F.col("dept_avg").cast("double").alias("dept_avg"))


STUDENTS_ABOVE_DEPARTMENT_AVERAGE_SQL = """
SELECT s.student_id, s.dept_id, s.gpa, a.dept_avg
FROM student s JOIN (SELECT dept_id, avg(CAST(gpa AS DECIMAL(20,10))) AS dept_avg FROM student WHERE dept_id IS NOT NULL GROUP BY dept_id) a
  USING (dept_id)
WHERE s.gpa > a.dept_avg
"""


def department_top_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students holding their department's highest GPA, ties kept."""
    s = _t(spark, data_dir, "student").where(F.col("dept_id").isNotNull())
    top = s.groupBy("dept_id").agg(F.max("gpa").alias("gpa"))
    return s.join(top, ["dept_id", "gpa"], "left_semi").select("dept_id", "student_id", "gpa")


DEPARTMENT_TOP_STUDENTS_SQL = """
SELECT dept_id, student_id, gpa FROM student s
WHERE dept_id IS NOT NULL AND gpa = (SELECT max(gpa) FROM student t WHERE t.dept_id = s.dept_id)
"""


def department_rank_by_gpa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments ranked by their students' mean GPA (ties share a rank).

    The window runs over one row per department, a small aggregate."""
    avg = (
        _t(spark, data_dir, "student")
        .where(F.col("gpa").isNotNull())
        .groupBy("dept_id")
        .agg(exact_mean("gpa").alias("avg_gpa"))
    )
    d = _t(spark, data_dir, "department").select("dept_id", "dept_name")
    return d.join(avg, "dept_id").withColumn(
        "dept_rank", F.rank().over(Window.orderBy(F.col("avg_gpa").desc())).cast("long")
    ).withColumn("avg_gpa", F.col("avg_gpa").cast("double"))


DEPARTMENT_RANK_BY_GPA_SQL = """
SELECT d.dept_id, d.dept_name, a.avg_gpa, rank() OVER (ORDER BY a.avg_gpa DESC) AS dept_rank
FROM department d JOIN (SELECT dept_id, avg(CAST(gpa AS DECIMAL(20,10))) AS avg_gpa FROM student WHERE gpa IS NOT NULL GROUP BY dept_id) a
  USING (dept_id)
"""


def students_in_richest_department_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students enrolled in any course of the department with the largest budget."""
    richest = _t(spark, data_dir, "department").orderBy(F.col("budget").desc(), F.col("dept_id")).limit(1).select("dept_id")
    courses = _t(spark, data_dir, "course").join(F.broadcast(richest), "dept_id", "left_semi").select("course_id")
    taken = (
        _t(spark, data_dir, "enrollment")
        .join(courses, "course_id", "left_semi")
        .groupBy("student_id")
        .agg(F.count_distinct("course_id").alias("courses"))
    )
    return _t(spark, data_dir, "student").join(taken, "student_id").select("student_id", "first_name", "last_name", "courses")


STUDENTS_IN_RICHEST_DEPARTMENT_COURSES_SQL = """
WITH r AS (SELECT dept_id FROM department ORDER BY budget DESC NULLS LAST, dept_id LIMIT 1),
c AS (SELECT course_id FROM course WHERE dept_id IN (SELECT dept_id FROM r))
SELECT s.student_id, s.first_name, s.last_name, count(DISTINCT e.course_id) AS courses
FROM student s JOIN enrollment e USING (student_id) WHERE e.course_id IN (SELECT course_id FROM c)
GROUP BY s.student_id, s.first_name, s.last_name
"""


def unmatched_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with no partner, as (kind, id), found with anti joins."""
    pairs = [
        ("shopper_no_orders", "shopper", "customer_id", "shop_order", "customer_id"),
        ("order_no_lines", "shop_order", "order_id", "order_item", "order_id"),
        ("course_no_enrollments", "course", "course_id", "enrollment", "course_id"),
        ("department_no_students", "department", "dept_id", "student", "dept_id"),
    ]
    out = None
    for kind, parent, pk, child, fk in pairs:
        c = _t(spark, data_dir, child).select(F.col(fk).alias("_k"))
        rows = _t(spark, data_dir, parent).join(c, F.col(pk) == F.col("_k"), "left_anti").select(
            F.lit(kind).alias("kind"), F.col(pk).alias("id")
        )
        out = rows if out is None else out.unionByName(rows)
    return out


UNMATCHED_RECORDS_SQL = """
SELECT 'shopper_no_orders' AS kind, customer_id AS id FROM shopper s
  WHERE NOT EXISTS (SELECT 1 FROM shop_order o WHERE o.customer_id = s.customer_id)
UNION ALL SELECT 'order_no_lines', order_id FROM shop_order o
  WHERE NOT EXISTS (SELECT 1 FROM order_item i WHERE i.order_id = o.order_id)
UNION ALL SELECT 'course_no_enrollments', course_id FROM course c
  WHERE NOT EXISTS (SELECT 1 FROM enrollment e WHERE e.course_id = c.course_id)
UNION ALL SELECT 'department_no_students', dept_id FROM department d
  WHERE NOT EXISTS (SELECT 1 FROM student s WHERE s.dept_id = d.dept_id)
"""


def department_set_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union, intersection and differences of departments with students and
    departments with courses, plus departments in neither."""
    a = _t(spark, data_dir, "student").where(F.col("dept_id").isNotNull()).select("dept_id").distinct()
    b = _t(spark, data_dir, "course").where(F.col("dept_id").isNotNull()).select("dept_id").distinct()
    union = a.union(b).distinct()
    neither = _t(spark, data_dir, "department").select("dept_id").subtract(union)
    parts = {
        "union": union,
        "both": a.intersect(b),
        "students_only": a.subtract(b),
        "courses_only": b.subtract(a),
        "neither": neither,
    }
    out = None
    for rel, df in parts.items():
        df = df.select(F.lit(rel).alias("relation"), "dept_id")
        out = df if out is None else out.unionByName(df)
    return out


DEPARTMENT_SET_COMPARE_SQL = """
WITH a AS (SELECT DISTINCT dept_id FROM student WHERE dept_id IS NOT NULL),
b AS (SELECT DISTINCT dept_id FROM course WHERE dept_id IS NOT NULL)
SELECT 'union' AS relation, dept_id FROM (SELECT dept_id FROM a UNION SELECT dept_id FROM b)
UNION ALL SELECT 'both', dept_id FROM (SELECT dept_id FROM a INTERSECT SELECT dept_id FROM b)
UNION ALL SELECT 'students_only', dept_id FROM (SELECT dept_id FROM a EXCEPT SELECT dept_id FROM b)
UNION ALL SELECT 'courses_only', dept_id FROM (SELECT dept_id FROM b EXCEPT SELECT dept_id FROM a)
UNION ALL SELECT 'neither', dept_id FROM (SELECT dept_id FROM department EXCEPT (SELECT dept_id FROM a UNION SELECT dept_id FROM b))
"""


def all_people_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """All people of the shop, the registry and staff with their source and
    the number of copies of each (source, name)."""
    people = (
        _t(spark, data_dir, "shopper").select(F.lit("shopper").alias("source"), full_name().alias("full_name"))
        .unionByName(_t(spark, data_dir, "student").select(F.lit("student").alias("source"), full_name().alias("full_name")))
        .unionByName(_t(spark, data_dir, "staff").select(F.lit("staff").alias("source"), F.col("name").alias("full_name")))
    )
    return people.groupBy("source", "full_name").agg(F.count(F.lit(1)).alias("copies"))


ALL_PEOPLE_UNION_SQL = """
SELECT source, full_name, count(*) AS copies FROM (
  SELECT 'shopper' AS source, first_name || ' ' || last_name AS full_name FROM shopper UNION ALL
  SELECT 'student', first_name || ' ' || last_name FROM student UNION ALL
  SELECT 'staff', name FROM staff) GROUP BY source, full_name
"""


def _path_tag(path: str) -> str:
    return hashlib.md5(path.encode()).hexdigest()[:10]


def attach_database(
    spark: SparkSession, database: str, data_dir: str, tables: tuple[str, ...], analyze: bool = False
) -> str:
    """Register tables of one folder as a catalog database of external tables
    (no data is copied, nothing is dropped), so queries can name
    ``database.table``.  The database name carries a tag of the folder, so
    two folders never share a database.  With ``analyze``, new tables get row
    counts and column statistics, which Spark's cost-based planner uses.
    Returns the database name."""
    name = f"{database}_{_path_tag(data_dir)}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")
    for t in tables:
        if not spark.catalog.tableExists(f"{name}.{t}"):
            spark.catalog.createTable(f"{name}.{t}", path=table_path(data_dir, t), source="parquet")
            if analyze:
                spark.sql(f"ANALYZE TABLE {name}.{t} COMPUTE STATISTICS FOR ALL COLUMNS")
    return name


def shoppers_also_students(
    spark: SparkSession, data_dir: str, shop_db: str = "tessera_shop", registry_db: str = "tessera_registry"
) -> DataFrame:
    """People in both the shop and the registry database, matched by
    normalized email across the two namespaces."""
    shop_db = attach_database(spark, shop_db, data_dir, ("shopper",))
    registry_db = attach_database(spark, registry_db, data_dir, ("student",))
    shopper = spark.table(f"{shop_db}.shopper").select("customer_id", norm("email").alias("email_key"))
    student = spark.table(f"{registry_db}.student").select("student_id", norm("email").alias("email_key"))
    return shopper.join(student, "email_key").select("customer_id", "student_id", "email_key")


SHOPPERS_ALSO_STUDENTS_SQL = """
SELECT s.customer_id, t.student_id, lower(trim(s.email)) AS email_key
FROM shopper s JOIN student t ON lower(trim(s.email)) = lower(trim(t.email))
"""


def student_role_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Public, advisor and registrar projections of the student table."""
    d = _t(spark, data_dir, "department").select("dept_id", "dept_name")
    s = _t(spark, data_dir, "student").join(d, "dept_id", "left")
    roles = {
        "public": ("student_id", "first_name", "last_name", "dept_name"),
        "advisor": ("student_id", "first_name", "last_name", "dept_name", "gpa", "status"),
        "registrar": ("student_id", "first_name", "last_name", "dept_name", "gpa", "status", "email", "birth_date"),
    }
    all_cols = roles["registrar"]
    out = None
    for role, cols in roles.items():
        v = s.select(
            F.lit(role).alias("role"),
            *[F.col(c) if c in cols else F.lit(None).cast(s.schema[c].dataType).alias(c) for c in all_cols],
        )
        out = v if out is None else out.unionByName(v)
    return out


STUDENT_ROLE_VIEWS_SQL = """
WITH s AS (SELECT s.*, d.dept_name FROM student s LEFT JOIN department d USING (dept_id))
SELECT 'public' AS role, student_id, first_name, last_name, dept_name, NULL::DOUBLE AS gpa, NULL::VARCHAR AS status,
       NULL::VARCHAR AS email, NULL::DATE AS birth_date FROM s
UNION ALL SELECT 'advisor', student_id, first_name, last_name, dept_name, gpa, status, NULL, NULL FROM s
UNION ALL SELECT 'registrar', student_id, first_name, last_name, dept_name, gpa, status, email, birth_date FROM s
"""


# ------------------------------------------------------------ rules


def grade_band_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letter grade, standing and pass/fail per student from threshold rules."""
    return _t(spark, data_dir, "student").select(
        "student_id", "gpa",
        ladder("gpa", RULE_GRADES, "F").alias("letter_grade"),
        ladder("gpa", STANDING, "Probation").alias("standing"),
        (F.col("gpa") >= 2.0).alias("passed"),
    )


GRADE_BAND_RULES_SQL = """
SELECT student_id, gpa,
  CASE WHEN gpa >= 3.7 THEN 'A' WHEN gpa >= 3.3 THEN 'B+' WHEN gpa >= 3.0 THEN 'B' WHEN gpa >= 2.7 THEN 'C+'
       WHEN gpa >= 2.0 THEN 'C' WHEN gpa >= 1.0 THEN 'D' ELSE 'F' END AS letter_grade,
  CASE WHEN gpa >= 3.5 THEN 'Honor Roll' WHEN gpa >= 2.0 THEN 'Good Standing' ELSE 'Probation' END AS standing,
  gpa >= 2.0 AS passed
FROM student
"""


# ---------------------------------------------------------- reports


def course_popularity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolments, department and sorted grade list per course.

    Grades are first counted per (course, grade), a partial aggregation, so a
    very large course ships a handful of counts rather than every grade.
    """
    enr = _t(spark, data_dir, "enrollment")
    per_grade = enr.where(F.col("grade").isNotNull()).groupBy("course_id", "grade").agg(F.count(F.lit(1)).alias("n"))
    grades = per_grade.groupBy("course_id").agg(F.array_sort(F.collect_list(F.struct("grade", "n"))).alias("g"))
    grade_text = F.array_join(F.flatten(F.transform("g", lambda x: F.array_repeat(x["grade"], x["n"].cast("int")))), ",")
    counts = enr.groupBy("course_id").agg(F.count(F.lit(1)).alias("enrollments"))
    d = _t(spark, data_dir, "department").select("dept_id", "dept_name")
    return (
        _t(spark, data_dir, "course")
        .join(d, "dept_id", "left")
        .join(counts, "course_id", "left")
        .join(grades, "course_id", "left")
        .select(
            "course_id", "course_name", "dept_name",
            F.coalesce("enrollments", F.lit(0)).alias("enrollments"),
            F.when(F.col("g").isNotNull(), grade_text).alias("grades"),
        )
    )


COURSE_POPULARITY_REPORT_SQL = """
SELECT c.course_id, c.course_name, d.dept_name,
       (SELECT count(*) FROM enrollment e WHERE e.course_id = c.course_id) AS enrollments,
       (SELECT string_agg(grade, ',' ORDER BY grade) FROM enrollment e
         WHERE e.course_id = c.course_id AND grade IS NOT NULL) AS grades
FROM course c LEFT JOIN department d USING (dept_id)
"""


def department_leaders_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department: size, mean GPA, overall mean and the top student.

    The top student comes from ``max_by`` in the grouped aggregate
    (highest GPA, then smallest id; a NULL GPA never leads)."""
    s = _t(spark, data_dir, "student")
    overall = s.agg(F.avg("gpa").alias("overall_avg"))
    rank_key = F.struct(F.col("gpa").isNotNull(), F.coalesce("gpa", F.lit(0.0)), -F.col("student_id"))
    per_dept = s.groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("student_count"),
        F.avg("gpa").alias("dept_avg"),
        F.max_by(F.struct("student_id", "gpa"), rank_key).alias("top"),
    )
    d = _t(spark, data_dir, "department").select("dept_id", "dept_name")
    return d.join(per_dept, "dept_id").crossJoin(F.broadcast(overall)).select(
        "dept_id", "dept_name", "student_count", "dept_avg", "overall_avg",
        F.col("top.student_id").alias("top_student_id"), F.col("top.gpa").alias("top_gpa"),
    )


DEPARTMENT_LEADERS_REPORT_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY dept_id ORDER BY gpa DESC NULLS LAST, student_id) AS rn FROM student)
SELECT d.dept_id, d.dept_name, count(*) AS student_count, avg(r.gpa) AS dept_avg,
       (SELECT avg(gpa) FROM student) AS overall_avg,
       max(CASE WHEN rn = 1 THEN r.student_id END) AS top_student_id, max(CASE WHEN rn = 1 THEN r.gpa END) AS top_gpa
FROM department d JOIN r USING (dept_id) GROUP BY d.dept_id, d.dept_name
"""


# ------------------------------------------------------- pivots


def grade_pivot_by_semester(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (student, course) with one grade column per semester."""
    cells = [F.max(F.when(F.col("semester") == s, F.col("grade"))).alias(semester_column(s)) for s in SEMESTERS]
    return _t(spark, data_dir, "enrollment").groupBy("student_id", "course_id").agg(*cells)


GRADE_PIVOT_BY_SEMESTER_SQL = "SELECT student_id, course_id, " + ", ".join(
    f"max(grade) FILTER (WHERE semester = '{s}') AS {semester_column(s)}" for s in SEMESTERS
) + " FROM enrollment GROUP BY student_id, course_id"


def _points() -> F.Column:
    out = None
    for g, p in GRADE_POINTS.items():
        out = F.when(F.col("grade") == g, F.lit(p)) if out is None else out.when(F.col("grade") == g, F.lit(p))
    return out


def semester_grade_point_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of mean grade points per semester and overall."""
    e = _t(spark, data_dir, "enrollment").withColumn("_pts", _points())
    cols = [F.avg(F.when(F.col("semester") == s, F.col("_pts"))).alias(semester_column(s)) for s in SEMESTERS]
    return e.agg(*cols, F.avg("_pts").alias("overall"))


_GRADE_POINTS_CASE = "CASE grade " + " ".join(f"WHEN '{g}' THEN {p}" for g, p in GRADE_POINTS.items()) + " END"
SEMESTER_GRADE_POINT_ROW_SQL = "SELECT " + ", ".join(
    f"avg({_GRADE_POINTS_CASE}) FILTER (WHERE semester = '{s}') AS {semester_column(s)}" for s in SEMESTERS
) + f", avg({_GRADE_POINTS_CASE}) AS overall FROM enrollment"

COURSE_PATTERNS = (("intro", "intro%"), ("advanced", "advanced%"), ("lab", "lab:%"))


def course_pattern_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student, the best grade in each group of courses defined by a
    case-insensitive name pattern; students without enrolments kept."""
    course = _t(spark, data_dir, "course").select("course_id", "course_name")
    e = _t(spark, data_dir, "enrollment").select("student_id", "course_id", "grade").join(course, "course_id")
    best = e.groupBy("student_id").agg(
        *[F.min(F.when(F.col("course_name").ilike(p), F.col("grade"))).alias(n) for n, p in COURSE_PATTERNS]
    )
    return _t(spark, data_dir, "student").select("student_id").join(best, "student_id", "left")


COURSE_PATTERN_PIVOT_SQL = """
SELECT s.student_id, b.intro, b.advanced, b.lab FROM student s LEFT JOIN (
  SELECT e.student_id,
         min(e.grade) FILTER (WHERE c.course_name ILIKE 'intro%') AS intro,
         min(e.grade) FILTER (WHERE c.course_name ILIKE 'advanced%') AS advanced,
         min(e.grade) FILTER (WHERE c.course_name ILIKE 'lab:%') AS lab
  FROM enrollment e JOIN course c USING (course_id) GROUP BY e.student_id) b USING (student_id)
"""


def department_status_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students by department and status, zero-filled, with a row total."""
    st = F.col("status")
    cols = [F.count_if(st == s).alias(s) for s in STUDENT_STATUSES]
    unknown = F.count_if(st.isNull() | ~st.isin(*STUDENT_STATUSES)).alias("unknown")
    return _t(spark, data_dir, "student").groupBy("dept_id").agg(*cols, unknown, F.count(F.lit(1)).alias("total"))


DEPARTMENT_STATUS_CROSSTAB_SQL = "SELECT dept_id, " + ", ".join(
    f"count(*) FILTER (WHERE status = '{s}') AS {s}" for s in STUDENT_STATUSES
) + ", count(*) FILTER (WHERE status IS NULL OR status NOT IN (" + ", ".join(
    f"'{s}'" for s in STUDENT_STATUSES
) + ")) AS unknown, count(*) AS total FROM student GROUP BY dept_id"

GPA_BANDS = (("b0_2", 0.0, 2.0, False), ("b2_3", 2.0, 3.0, False), ("b3_35", 3.0, 3.5, False), ("b35_4", 3.5, 4.0, True))


def gpa_band_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students per half-open GPA band and department (the top band is closed)."""
    g = F.col("gpa")
    cols = [
        F.count_if((g >= lo) & ((g <= hi) if closed else (g < hi))).alias(name) for name, lo, hi, closed in GPA_BANDS
    ]
    return _t(spark, data_dir, "student").groupBy("dept_id").agg(*cols)


GPA_BAND_HISTOGRAM_SQL = "SELECT dept_id, " + ", ".join(
    f"count(*) FILTER (WHERE gpa >= {lo} AND gpa {'<=' if closed else '<'} {hi}) AS {name}"
    for name, lo, hi, closed in GPA_BANDS
) + " FROM student GROUP BY dept_id"


# Course-mark bands of the weighted score (lower bounds on a 0-100 scale).
MARK_BANDS = ((90, "AA"), (85, "BA"), (80, "BB"), (75, "CB"), (65, "CC"), (55, "DC"), (50, "DD"))
MARK_WEIGHTS = {"midterm": "0.30", "final_exam": "0.30", "project": "0.40"}


def weighted_scores(marks: DataFrame, key: str = "enrollment_id") -> DataFrame:
    """Weighted score of midterm, final and project marks (30/30/40),
    rounded half away from zero to two places, and an eight-band letter
    taken from the unrounded score.  Arithmetic is on decimals, so a score
    of exactly 89.995 rounds up and exactly 90 earns the top band.  Without
    all three marks there is neither."""
    raw = None
    for c, w in MARK_WEIGHTS.items():
        term = F.col(c).cast("decimal(10,2)") * F.lit(w).cast("decimal(3,2)")
        raw = term if raw is None else raw + term
    return marks.select(
        key, *MARK_WEIGHTS,
        F.round(raw, 2).cast("double").alias("weighted_score"),
        F.when(raw.isNotNull(), ladder(raw, MARK_BANDS, "FF")).alias("letter"),
    )


def weighted_course_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weighted score of every enrolment that has marks."""
    return weighted_scores(_t(spark, data_dir, "course_mark"))


WEIGHTED_COURSE_SCORE_SQL = """
WITH m AS (SELECT *, midterm::DECIMAL(10,2) * 0.30 + final_exam::DECIMAL(10,2) * 0.30 + project::DECIMAL(10,2) * 0.40 AS s FROM course_mark)
SELECT enrollment_id, midterm, final_exam, project, round(s, 2)::DOUBLE AS weighted_score,
  CASE WHEN s >= 90 THEN 'AA' WHEN s >= 85 THEN 'BA' WHEN s >= 80 THEN 'BB' WHEN s >= 75 THEN 'CB' WHEN s >= 65 THEN 'CC'
       WHEN s >= 55 THEN 'DC' WHEN s >= 50 THEN 'DD' WHEN s IS NOT NULL THEN 'FF' END AS letter
FROM m
"""


def student_transcript(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits and credit-weighted averages per student and semester, for the
    semester and for all up to then."""
    points = F.try_element_at(F.create_map(*[F.lit(x) for g, p in zip("ABCDF", (4, 3, 2, 1, 0)) for x in (g, p)]), "grade")
    term = F.element_at(F.create_map(*map(F.lit, ("Spring", 1, "Summer", 2, "Fall", 3))), F.substring("semester", 6, 10))
    credits = F.col("credits")
    taken = (
        _t(spark, data_dir, "enrollment").where(F.col("semester").rlike(r"\A[0-9]{4}-(Spring|Summer|Fall)\z"))
        .join(_t(spark, data_dir, "course").where(credits.between(1, 6)).select("course_id", "credits"), "course_id")
        .withColumn("points", points).where("points is not null")
    )
    terms = taken.groupBy("student_id", "semester").agg(
        F.sum(credits).alias("attempted"), F.sum(F.when(F.col("points") > 0, credits).otherwise(0)).alias("earned"),
        F.sum(F.col("points") * credits).alias("quality"),
    )
    # One row per semester remains, so a student's window is short.
    so_far = Window.partitionBy("student_id").orderBy(F.substring("semester", 1, 4), term)
    total = {c: F.sum(c).over(so_far) for c in ("attempted", "earned", "quality")}
    return terms.select(
        "student_id", "semester", F.col("attempted").alias("credits_attempted"), F.col("earned").alias("credits_earned"),
        (F.col("quality") / F.col("attempted")).alias("term_gpa"), total["earned"].alias("total_earned"),
        (total["quality"] / total["attempted"]).alias("cumulative_gpa"),
    )


STUDENT_TRANSCRIPT_SQL = """
WITH e AS (SELECT student_id, semester, credits AS c, CASE grade WHEN 'A' THEN 4 WHEN 'B' THEN 3 WHEN 'C' THEN 2 WHEN 'D' THEN 1 WHEN 'F' THEN 0 END AS p,
             left(semester, 4) || CASE substr(semester, 6) WHEN 'Spring' THEN '1' WHEN 'Summer' THEN '2' ELSE '3' END AS o
           FROM enrollment JOIN course USING (course_id)
           WHERE credits BETWEEN 1 AND 6 AND regexp_full_match(semester, '[0-9]{4}-(Spring|Summer|Fall)')),
t AS (SELECT student_id, semester, o, sum(c) AS a, sum(CASE WHEN p > 0 THEN c ELSE 0 END) AS g, sum(p * c) AS q
      FROM e WHERE p IS NOT NULL GROUP BY ALL)
SELECT student_id, semester, a::BIGINT AS credits_attempted, g::BIGINT AS credits_earned, q / a AS term_gpa,
       (sum(g) OVER w)::BIGINT AS total_earned, (sum(q) OVER w) / (sum(a) OVER w) AS cumulative_gpa
FROM t WINDOW w AS (PARTITION BY student_id ORDER BY o)
"""
