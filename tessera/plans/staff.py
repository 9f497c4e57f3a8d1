"""Staff hierarchy: manager pairs, pay comparisons, tree walks and payroll."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.hierarchy import subtree_totals, walk_down
from tessera.sources.tables import read_table


def _staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staff")


def _managers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staff(spark, data_dir).select(
        F.col("emp_id").alias("_mgr_id"),
        F.col("name").alias("manager_name"),
        F.col("title").alias("manager_title"),
        F.col("salary").alias("manager_salary"),
    )


def staff_with_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staff member with the name and title of their manager."""
    return (
        _staff(spark, data_dir)
        .join(_managers(spark, data_dir), F.col("manager_id") == F.col("_mgr_id"), "left")
        .select("emp_id", "name", "manager_id", "manager_name", "manager_title")
    )


STAFF_WITH_MANAGER_SQL = """
SELECT e.emp_id, e.name, e.manager_id, m.name AS manager_name, m.title AS manager_title
FROM staff e LEFT JOIN staff m ON e.manager_id = m.emp_id
"""


def staff_paid_above_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff who earn strictly more than their existing manager."""
    return (
        _staff(spark, data_dir)
        .join(_managers(spark, data_dir), F.col("manager_id") == F.col("_mgr_id"))
        .where(F.col("salary") > F.col("manager_salary"))
        .select(
            "emp_id", "name", "salary", "manager_id", "manager_salary",
            (F.col("salary") - F.col("manager_salary")).alias("gap"),
        )
    )


STAFF_PAID_ABOVE_MANAGER_SQL = """
SELECT e.emp_id, e.name, e.salary, e.manager_id, m.salary AS manager_salary, e.salary - m.salary AS gap
FROM staff e JOIN staff m ON e.manager_id = m.emp_id WHERE e.salary > m.salary
"""


def staff_hierarchy_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member reachable from a root, with level, root, path and an
    indented name (two spaces per level)."""
    reached = walk_down(_staff(spark, data_dir), "emp_id", "manager_id", carry=("name",))
    return reached.select(
        "emp_id", "manager_id", "level", "root_id",
        F.array_join(F.transform("path_ids", lambda x: x.cast("string")), "/").alias("path"),
        F.concat(F.repeat(F.lit("  "), F.col("level").cast("int")), F.col("name")).alias("indented_name"),
    )


STAFF_HIERARCHY_LEVELS_SQL = """
WITH RECURSIVE t(emp_id, manager_id, level, root_id, path, indented_name) AS (
  SELECT emp_id, manager_id, 0::BIGINT, emp_id, emp_id::VARCHAR, name FROM staff WHERE manager_id IS NULL
  UNION ALL
  SELECT s.emp_id, s.manager_id, t.level + 1, t.root_id, t.path || '/' || s.emp_id::VARCHAR,
         repeat('  ', (t.level + 1)::INTEGER) || s.name
  FROM staff s JOIN t ON s.manager_id = t.emp_id)
SELECT * FROM t
"""


def staff_subtree_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reachable member: direct reports, all reports and subtree salary."""
    totals = subtree_totals(_staff(spark, data_dir), "emp_id", "manager_id", "salary")
    return totals.select("emp_id", "direct_reports", "reports", F.col("subtree_total").alias("subtree_salary"))


STAFF_SUBTREE_PAYROLL_SQL = """
WITH RECURSIVE t(emp_id, manager_id, salary, path) AS (
  SELECT emp_id, manager_id, salary, [emp_id] FROM staff WHERE manager_id IS NULL
  UNION ALL
  SELECT s.emp_id, s.manager_id, s.salary, list_append(t.path, s.emp_id) FROM staff s JOIN t ON s.manager_id = t.emp_id),
a AS (SELECT unnest(path) AS emp_id, coalesce(salary, 0) AS salary FROM t)
SELECT r.emp_id,
       (SELECT count(*) FROM t c WHERE c.manager_id = r.emp_id) AS direct_reports,
       (SELECT count(*) - 1 FROM a WHERE a.emp_id = r.emp_id) AS reports,
       (SELECT sum(salary) FROM a WHERE a.emp_id = r.emp_id) AS subtree_salary
FROM t r
"""
