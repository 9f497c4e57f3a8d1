"""Planning and judging courses: exam slots, comparable grade averages and scores
expected of students who haven't finished."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.runtime import cut_lineage, written
from tessera.sources.tables import read_table


def _place_exams(courses: pd.DataFrame) -> pd.DataFrame:
    """Give each course of one semester the lowest slot free of clashes."""
    courses = courses.sort_values(["students", "course_id"], ascending=[False, True])
    slots: dict[int, int] = {}
    for course, others in zip(courses["course_id"], courses["others"]):
        taken = {slots.get(o) for o in others}
        slots[course] = next(s for s in range(1, len(others) + 2) if s not in taken)
    return courses.assign(clashes=courses["others"].map(len), slot=courses["course_id"].map(slots)).drop(columns="others")


def exam_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """An exam slot per semester and course, so that no student has two at once.

    Spark reduces the enrolments to the pairs of courses that share a student.  The
    slots of a semester depend on each other, so one task places them; what it holds
    is bounded by the catalogue of courses, whatever the number of students.
    """
    taken = cut_lineage(read_table(spark, data_dir, "enrollment").select("semester", "student_id", "course_id").distinct())
    other = taken.withColumnRenamed("course_id", "other_id")
    clashes = (
        taken.join(other, ["semester", "student_id"]).where("course_id <> other_id")
        .groupBy("semester", "course_id").agg(F.collect_set("other_id").alias("others"))
    )
    courses = taken.groupBy("semester", "course_id").agg(F.count("*").alias("students")).join(
        clashes, ["semester", "course_id"], "left"
    ).withColumn("others", F.coalesce("others", F.array().cast("array<bigint>")))
    return courses.groupBy("semester").applyInPandas(
        _place_exams, "semester string, course_id long, students long, clashes long, slot long"
    )


def _solve(product, diagonal: np.ndarray, target: np.ndarray, tolerance: float = 1e-9) -> np.ndarray:
    """x with product(x) = target, by conjugate gradients scaled by the diagonal."""
    x, rest = np.zeros_like(target), target.copy()
    step = scaled = rest / diagonal
    size = rest @ scaled
    while np.abs(rest / diagonal).max(initial=0) > tolerance:
        image = product(step)
        length = size / (step @ image)
        x, rest = x + length * step, rest - length * image
        scaled = rest / diagonal
        size, before = rest @ scaled, size
        step = scaled + size / before * step
    return x


def adjusted_course_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each course's mean grade points, and what they would be if all courses had the
    same students.

    Points are explained by the overall mean, a number per student and one per course,
    by least squares that also keep these numbers small.  The students' numbers follow
    from the courses', which leaves one equation per course.  Its coefficients, one for
    each pair of courses that share students, are summed once and stay in Spark; only
    the numbers of the courses themselves pass through the driver.
    """
    points = F.try_element_at(F.create_map(*[F.lit(x) for g, p in zip("ABCDF", (4, 3, 2, 1, 0)) for x in (g, p)]), "grade")
    graded = (
        read_table(spark, data_dir, "enrollment").withColumn("points", points).where("points is not null")
        .groupBy("student_id", "course_id").agg(F.count("*").alias("n"), F.sum("points").alias("points"))
    )
    graded = cut_lineage(graded)
    courses = graded.groupBy("course_id").agg(F.sum("n").alias("n"), F.sum("points").alias("points")).orderBy("course_id").toPandas()
    mean = courses["points"].sum() / max(1, courses["n"].sum())
    students = graded.groupBy("student_id").agg(
        (F.sum("n") + 1).alias("weight"), (F.sum("points") - F.lit(float(mean)) * F.sum("n")).alias("excess")
    )
    # What a student's results say about each course, and about each pair of them.
    shared = graded.select("student_id", "course_id", "n").join(students, "student_id")
    pairs = written(
        shared.join(graded.select("student_id", F.col("course_id").alias("other_id"), F.col("n").alias("m")), "student_id")
        .groupBy("course_id", "other_id").agg(F.sum(F.col("n") * F.col("m") / F.col("weight")).alias("shared"))
    )

    ids = courses["course_id"]

    def by_course(df: DataFrame) -> np.ndarray:
        return df.toPandas().set_index("course_id")["value"].reindex(ids).to_numpy(float)

    def product(x: np.ndarray) -> np.ndarray:
        vector = spark.createDataFrame(pd.DataFrame({"other_id": ids, "x": x}), "other_id long, x double")
        return own * x - by_course(pairs.join(vector, "other_id").groupBy("course_id").agg(F.sum(F.col("shared") * F.col("x")).alias("value")))

    own = courses["n"].to_numpy(float) + 1
    explained = by_course(shared.groupBy("course_id").agg(F.sum(F.col("n") * F.col("excess") / F.col("weight")).alias("value")))
    target = courses["points"].to_numpy(float) - mean * courses["n"].to_numpy(float) - explained
    result = pd.DataFrame({
        "course_id": ids, "enrollments": courses["n"], "raw_average": courses["points"] / courses["n"],
        "adjusted_average": mean + _solve(product, own, target),
    })
    return spark.createDataFrame(result, "course_id long, enrollments long, raw_average double, adjusted_average double")


def predict_course_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weighted score expected of every enrolment that has a midterm but lacks
    other marks, and whether the student is likely to fail.

    A missing mark is predicted from the mean of the known ones, by a line fitted to
    all enrolments that have both, and kept within 0 and 100.
    """
    valid = [F.when(F.col(c).between(0, 100), F.col(c)).alias(c) for c in ("midterm", "final_exam", "project")]
    marks = (
        read_table(spark, data_dir, "enrollment").select("enrollment_id", "student_id", "course_id", "semester")
        .join(read_table(spark, data_dir, "course_mark").select("enrollment_id", *valid), "enrollment_id")
    )
    midterm = F.col("midterm")
    cases = {  # missing mark: what it is predicted from, with and without the third mark
        "final_exam": ((midterm + F.col("project")) / 2, midterm),
        "project": ((midterm + F.col("final_exam")) / 2, midterm),
    }
    lines = marks.agg(*[
        F.struct(F.regr_slope(mark, x).alias("slope"), F.regr_intercept(mark, x).alias("start")).alias(f"{mark}_{i}")
        for mark, known in cases.items() for i, x in enumerate(known)
    ]).first()

    def expected(mark: str):
        guesses = []
        for i, x in enumerate(cases[mark]):
            line = lines[f"{mark}_{i}"]
            guess = x if line["slope"] is None else F.lit(line["start"]) + F.lit(line["slope"]) * x
            guesses.append(F.when(x.isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(100.0), guess))))
        return F.coalesce(mark, *guesses)

    score = 0.3 * midterm + 0.3 * expected("final_exam") + 0.4 * expected("project")
    return (
        marks.where("midterm is not null and (final_exam is null or project is null)")
        .select("enrollment_id", "student_id", "course_id", "semester", score.alias("expected_score"))
        .withColumn("likely_fail", F.col("expected_score") < 50)
    )
