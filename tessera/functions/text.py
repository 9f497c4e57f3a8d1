"""Text helpers."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: str | Column) -> Column:
    """Trimmed and lower-cased text: the comparison key for codes, emails and
    categories typed by people."""
    return F.lower(F.btrim(col_of(c), F.lit(" \t\n\r\f\v")))


@lru_cache(maxsize=1)
def _case_folds() -> dict[str, str]:
    """What Unicode case folding makes of characters that are lower case already."""
    return {c: c.casefold() for c in map(chr, range(0x110000)) if c == c.lower() and c != c.casefold()}


def folded(c: str | Column) -> Column:
    """Text under Unicode case folding, for comparing names whatever their case:
    'ß' equals 'ss' and the ligature 'ﬁ' equals 'fi'."""
    lower, folds = F.lower(col_of(c)), _case_folds()
    table = F.create_map(*[F.lit(x) for pair in folds.items() for x in pair])
    by_letter = F.transform(F.split(lower, ""), lambda x: F.coalesce(table[x], x))
    return F.when(lower.rlike(f"[{''.join(folds)}]"), F.array_join(by_letter, "")).otherwise(lower)


def norm_or(c: str | Column, default: str) -> Column:
    """``norm`` with a label for NULL."""
    return F.coalesce(norm(c), F.lit(default))


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """First name, a space and last name as stored; NULL if either is NULL."""
    return F.concat(col_of(first), F.lit(" "), col_of(last))


def money_text(cents: str | Column) -> Column:
    """Cents as a dollar amount with exactly two decimals and no thousands
    separator, computed exactly on decimals."""
    return (col_of(cents).cast("decimal(38,0)") / F.lit(100)).cast("decimal(38,2)").cast("string")


def literal_like(fragment: str) -> str:
    """Escape LIKE wildcards so that ``fragment`` matches literally."""
    return fragment.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")
