"""Row rules, key checks and reference checks that report every violation.

A rule is a (name, pass condition) pair.  As with SQL CHECK constraints a
condition that evaluates to NULL passes; a not-null rule is written as
``col.isNotNull()`` and so fails on NULL.  Instead of stopping at the first
bad row, every row gets the array of rules it breaks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, Column]


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Names of the rules a row breaks, in rule order (empty when valid)."""
    if not rules:
        return F.array().cast("array<string>")
    return F.filter(
        F.array(*[F.when(~F.coalesce(cond, F.lit(True)), F.lit(name)) for name, cond in rules]),
        lambda x: x.isNotNull(),
    )


def with_parent_flag(child: DataFrame, fk: str, parent: DataFrame, pk: str, flag: str) -> DataFrame:
    """Add ``flag``: true when a non-NULL ``fk`` matches no ``pk`` of
    ``parent``.  Parent keys are de-duplicated first so the join cannot fan out."""
    keys = parent.select(F.col(pk).alias(f"_pk_{flag}")).where(F.col(f"_pk_{flag}").isNotNull()).distinct()
    j = child.join(keys, child[fk] == keys[f"_pk_{flag}"], "left")
    return j.withColumn(flag, F.col(fk).isNotNull() & F.col(f"_pk_{flag}").isNull()).drop(f"_pk_{flag}")


def duplicate_rows(df: DataFrame, keys: Sequence[Column], names: Sequence[str]) -> DataFrame:
    """Key values (none of them NULL) that occur more than once, with counts."""
    named = df.select(*[k.alias(n) for k, n in zip(keys, names)])
    not_null = F.lit(True)
    for n in names:
        not_null = not_null & F.col(n).isNotNull()
    return named.where(not_null).groupBy(*names).agg(F.count(F.lit(1)).alias("occurrences")).where("occurrences > 1")


def assert_valid(report: DataFrame, valid_col: str = "valid", what: str = "rows") -> None:
    """Fail the job (with ``raise_error``, evaluated on the executors) when any
    row of ``report`` is not valid."""
    bad = report.agg(F.count_if(~F.col(valid_col)).alias("_bad"))
    bad.select(F.when(F.col("_bad") > 0, F.raise_error(F.concat(F.lit(f"rejected {what}: "), F.col("_bad").cast("string"))))).collect()
