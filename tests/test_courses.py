"""Exam slots, adjusted averages and expected scores against plain versions."""

import numpy as np
from pyspark.sql import functions as F

from tessera.plans import courses
from tessera.sources.tables import SCHEMAS, read_table


def test_exam_slots_match_placing_courses_one_by_one(spark, small_dir):
    enrolled = read_table(spark, small_dir, "enrollment").toPandas()
    expected = {}
    for semester, rows in enrolled.groupby("semester"):
        takers = {c: set(r["student_id"]) for c, r in rows.groupby("course_id")}
        placed = {}
        for c in sorted(takers, key=lambda c: (-len(takers[c]), c)):
            clashes = [o for o in takers if o != c and takers[o] & takers[c]]
            slot = 1
            while slot in [placed.get(o) for o in clashes]:
                slot += 1
            placed[c] = slot
            expected[semester, c] = (len(takers[c]), len(clashes), slot)
    got = courses.exam_timetable(spark, small_dir).collect()
    assert {(r.semester, r.course_id): (r.students, r.clashes, r.slot) for r in got} == expected


def test_adjusted_averages_match_least_squares(spark, small_dir):
    rows = read_table(spark, small_dir, "enrollment").where("grade in ('A', 'B', 'C', 'D', 'F')").toPandas()
    points = rows["grade"].map(dict(A=4, B=3, C=2, D=1, F=0)).to_numpy(float)
    ids, course = np.unique(rows["course_id"], return_inverse=True)
    students, student = np.unique(rows["student_id"], return_inverse=True)
    size = len(ids) + len(students)
    known = np.zeros((len(rows), size))
    known[np.arange(len(rows)), course] = known[np.arange(len(rows)), len(ids) + student] = 1
    best = np.linalg.lstsq(np.vstack([known, np.eye(size)]), np.append(points - points.mean(), np.zeros(size)), rcond=None)[0]
    got = courses.adjusted_course_grades(spark, small_dir).orderBy("course_id").toPandas()
    assert list(got["course_id"]) == list(ids) and got["enrollments"].sum() == len(rows)
    np.testing.assert_allclose(got["adjusted_average"], points.mean() + best[: len(ids)], atol=1e-6)


def test_no_grades_give_no_averages(spark, scratch):
    spark.createDataFrame([], SCHEMAS["enrollment"]).write.parquet(f"{scratch}/enrollment.parquet")
    assert courses.adjusted_course_grades(spark, scratch).isEmpty() and courses.exam_timetable(spark, scratch).isEmpty()


def test_expected_scores_beat_simple_guesses(spark, mid_dir, scratch):
    marks = read_table(spark, mid_dir, "course_mark")
    hidden = F.pmod(F.xxhash64("enrollment_id"), F.lit(5)) == 0
    read_table(spark, mid_dir, "enrollment").write.parquet(f"{scratch}/enrollment.parquet")
    marks.select(
        "enrollment_id", "midterm", *[F.when(~hidden, F.col(c)).alias(c) for c in ("final_exam", "project")]
    ).write.parquet(f"{scratch}/course_mark.parquet")
    complete = marks.where("midterm between 0 and 100 and final_exam between 0 and 100 and project between 0 and 100").select(
        "enrollment_id", "midterm", hidden.alias("hidden"), F.expr("0.3 * midterm + 0.3 * final_exam + 0.4 * project").alias("score")
    )
    mean = complete.where("not hidden").agg(F.avg("score")).first()[0]
    found = courses.predict_course_scores(spark, scratch).join(complete.where("hidden"), "enrollment_id").toPandas()
    error = lambda guess: np.sqrt(np.mean((guess - found["score"]) ** 2))
    assert len(found) > 500 and error(found["expected_score"]) < min(error(found["midterm"]), error(mean))
    possible = (found["expected_score"] - 0.3 * found["midterm"]).between(0, 70)
    assert possible.all() and (found["likely_fail"] == (found["expected_score"] < 50)).all()
