"""Reusable threshold rules: ordered (lower bound, label) ladders.

A ladder is evaluated top to bottom and the first bound the value reaches
wins, exactly like a searched CASE.  Keeping the thresholds as data lets one
rule set be shared by every report that grades, awards or bands rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import col_of

# Letter grades of the scorecard and quartile reports (GPA lower bounds).
REPORT_GRADES = ((3.7, "A"), (3.3, "B+"), (3.0, "B"), (2.0, "C"))
# Letter grades of the grading rule set, which also has C+ and D.
RULE_GRADES = ((3.7, "A"), (3.3, "B+"), (3.0, "B"), (2.7, "C+"), (2.0, "C"), (1.0, "D"))
STANDING = ((3.5, "Honor Roll"), (2.0, "Good Standing"))
# Scholarship tiers: GPA lower bound, tier name, amount in dollars.
SCHOLARSHIPS = ((3.8, "Full Merit", 5000), (3.5, "Partial Merit", 3000), (3.0, "Encouragement", 1000))
# Order discount tiers: subtotal lower bound in cents, rate.
DISCOUNTS = ((50000, "0.20"), (20000, "0.10"), (10000, "0.05"))


def ladder(value: str | Column, steps: Sequence[tuple[Any, Any]], default: Any = None) -> Column:
    """``CASE WHEN v >= b1 THEN l1 WHEN v >= b2 THEN l2 ... ELSE default END``."""
    v = col_of(value)
    out = None
    for bound, label in steps:
        lab = label if isinstance(label, Column) else F.lit(label)
        out = F.when(v >= F.lit(bound), lab) if out is None else out.when(v >= F.lit(bound), lab)
    dflt = default if isinstance(default, Column) else F.lit(default)
    return dflt if out is None else out.otherwise(dflt)


def scholarship_name(gpa: str | Column) -> Column:
    return ladder(gpa, [(b, n) for b, n, _ in SCHOLARSHIPS])


def scholarship_amount(gpa: str | Column) -> Column:
    return ladder(gpa, [(b, a) for b, _, a in SCHOLARSHIPS], 0).cast("long")


def lookup(value: str | Column, mapping: dict[str, str]) -> Column:
    """Exact code-to-label lookup; unmatched and NULL give NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), col_of(value))
