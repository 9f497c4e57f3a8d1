"""Payments ledger: posting transfer batches all-or-nothing, and projecting
balances forward with compound interest.

Posting is sequential by definition: a batch is accepted only if no account
ends negative given the batches accepted before it.  ``batch_decisions`` keeps
the parts that really depend on each other small:

1. One running sum per account gives the lowest and the highest balance before
   each open batch, whatever becomes of the open batches before it.  A batch that
   even the lowest balances can pay is accepted, one that the highest can't is
   rejected.
2. Accounts whose lowest balance stays above zero can't reject anything, so their
   legs are dropped.
3. Open batches that share an account at risk, directly or in turn, form a group.
   Groups don't affect each other.  Each is settled in batch order by one task, at
   most ``LEGS_AT_ONCE`` legs at a time.

What a long group leaves open goes into another pass, where its bounds are closer.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.groups import linked_groups
from tessera.operators.sequence import PART, POS, ordered_scan, range_ordered, scan_keys
from tessera.runtime import cut_lineage, fresh_output_dir
from tessera.sources.store import read_current, write_together
from tessera.sources.tables import read_table

#: Legs of a group that one task settles in a pass: some 200 MB and a few seconds.
LEGS_AT_ONCE = 1_000_000


def transfer_legs(transfers: DataFrame) -> DataFrame:
    """Net change per (batch, account) of the valid transfers of each batch.

    Invalid rows (amount <= 0, or from and to the same account) are ignored;
    a deposit has no debit leg.
    """
    valid = transfers.where(
        (F.col("amount_cents") > 0)
        & (F.col("from_account_id").isNull() | (F.col("from_account_id") != F.col("to_account_id")))
    )
    legs = valid.select(
        "batch_id",
        F.explode(
            F.array(
                F.struct(F.col("to_account_id").alias("account_id"), F.col("amount_cents").alias("delta")),
                F.struct(F.col("from_account_id").alias("account_id"), (-F.col("amount_cents")).alias("delta")),
            )
        ).alias("leg"),
    ).select("batch_id", "leg.*")
    return legs.where(F.col("account_id").isNotNull()).groupBy("batch_id", "account_id").agg(F.sum("delta").alias("delta"))


def _settle(legs: pa.Table) -> pa.Table:
    """Decide the open batches of one group in order.  The last one is left open if
    not all of its legs are there."""
    columns = legs.sort_by("batch_id").select(["batch_id", "account_id", "delta", "balance", "accepted", "batch_legs"])
    moved, decided = defaultdict(int), []
    for batch, rows in groupby(zip(*[c.to_pylist() for c in columns]), itemgetter(0)):
        rows = list(rows)
        accepted, size = rows[0][4:]
        if accepted is None:
            if len(rows) < size:
                break
            accepted = all(balance + moved[account] + delta >= 0 for _, account, delta, balance, *_ in rows)
            decided.append((batch, accepted))
        if accepted:
            for _, account, delta, *_ in rows:
                moved[account] += delta
    batches, verdicts = zip(*decided) if decided else ((), ())
    return pa.table({"batch_id": pa.array(batches, pa.int64()), "settled": pa.array(verdicts, pa.bool_())})


def _settled_groups(legs: DataFrame) -> DataFrame:
    """(batch_id, settled) for open batches, from ``legs`` with the balance before
    each, the lowest one after it, and accepted (NULL while open)."""
    open_legs = legs.where("accepted is null")
    at_risk = open_legs.groupBy("account_id").agg(F.min("lowest").alias("lowest")).where("lowest < 0").select("account_id")
    links = open_legs.join(at_risk, "account_id").select("account_id", "batch_id")
    sizes = links.groupBy("batch_id").agg(F.count(F.lit(1)).alias("batch_legs"))
    grouped = legs.join(linked_groups(links, "account_id", "batch_id"), "account_id").join(sizes, "batch_id", "left")
    first = ordered_scan(grouped, [F.col("batch_id").asc(), F.col("account_id").asc()], ["group"])
    return first.where(F.col("row_in_group") <= LEGS_AT_ONCE).groupBy("group").applyInArrow(_settle, "batch_id long, settled boolean")


def batch_decisions(legs: DataFrame) -> DataFrame:
    """(batch_id, accepted) for every batch that has legs."""
    order, groups = [F.col("batch_id").asc()], ["account_id"]
    # fixed: the leg's batch was accepted in an earlier pass; base: what batches
    # accepted before the leg have added up to until then.
    rows = range_ordered(legs, scan_keys(order, groups)).withColumns({"fixed": F.lit(False), "base": F.lit(0).cast("long")})
    decided = []
    while True:
        delta, fixed, none = F.col("delta"), F.col("fixed"), F.lit(0)
        moves = rows.withColumns({
            "low": F.when(fixed, delta).otherwise(F.least(delta, none)),
            "high": F.when(fixed, delta).otherwise(F.greatest(delta, none)),
            "sure": F.when(fixed, delta).otherwise(none),
        })
        scan = ordered_scan(moves, order, group_by=groups, sum_cols=["low", "high", "sure"], presorted=True)
        still = scan.where(~fixed).withColumns({
            "balance": F.col("base") + F.col("cum_sure"),
            "lowest": F.col("base") + F.col("cum_low") - F.col("low") + delta,
            "highest": F.col("base") + F.col("cum_high") - F.col("high") + delta,
        })
        verdict = still.groupBy("batch_id").agg(
            F.when(F.min("lowest") >= 0, True).when(F.min("highest") < 0, False).alias("accepted")
        )
        rows = cut_lineage(
            still.join(verdict, "batch_id").select(*groups, "batch_id", "delta", "balance", "lowest", PART, POS, "accepted")
        )
        if not rows.where("accepted is null").isEmpty():
            known = F.coalesce("accepted", "settled").alias("accepted")
            rows = cut_lineage(
                rows.join(_settled_groups(rows), "batch_id", "left")
                .select(*groups, "batch_id", "delta", "balance", PART, POS, known)
            )
        decided.append(rows.where("accepted is not null").select("batch_id", "accepted").distinct())
        rows = (
            rows.where("coalesce(accepted, true)").withColumn("fixed", F.col("accepted").isNotNull())
            .select(*groups, "batch_id", "delta", F.col("balance").alias("base"), PART, POS, "fixed")
        )
        if rows.where(~F.col("fixed")).isEmpty():
            return reduce(DataFrame.union, decided)


def post_transfers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Post transfer batches whole or not at all; store every batch's status
    and the new balances, and return the balances."""
    transfers = read_table(spark, data_dir, "transfer")
    legs = transfer_legs(transfers)
    # A batch without a valid transfer changes nothing and is accepted.
    status = cut_lineage(
        transfers.select("batch_id").distinct().join(batch_decisions(legs), "batch_id", "left")
        .select("batch_id", F.coalesce("accepted", F.lit(True)).alias("accepted"))
    )
    balances = (
        legs.join(status, "batch_id")
        .groupBy("account_id")
        .agg(F.sum(F.when(F.col("accepted"), F.col("delta")).otherwise(F.lit(0))).alias("balance_cents"))
    )
    out_dir = out_dir or fresh_output_dir(spark, "post_transfers")
    write_together({"batch_status": status, "balances": balances}, out_dir)
    return read_current(spark, out_dir, name="balances")


def account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, the net change of every accepted batch in batch order
    with the balance after it.  The house account may carry a large share
    of all legs, so the running balance is an ``ordered_scan`` by account."""
    legs = transfer_legs(read_table(spark, data_dir, "transfer"))
    status = batch_decisions(legs)
    accepted = legs.join(status.where("accepted").select("batch_id"), "batch_id")
    scan = ordered_scan(accepted, [F.col("batch_id").asc()], group_by=["account_id"], sum_cols=["delta"])
    return scan.select(
        "account_id", "batch_id", F.col("delta").alias("change_cents"), F.col("cum_delta").alias("balance_cents")
    )


def account_compound_schedule(
    spark: SparkSession, data_dir: str, rate: str = "0.10", years: int = 10
) -> DataFrame:
    """Every account's opening deposits projected year by year, rounding the
    balance half away from zero to cents at each step (as a bank would),
    which a closed-form power of (1 + rate) does not reproduce."""
    opening = (
        read_table(spark, data_dir, "transfer")
        .where(F.col("from_account_id").isNull() & (F.col("amount_cents") > 0))
        .groupBy(F.col("to_account_id").alias("account_id"))
        .agg(F.sum("amount_cents").alias("cents"))
        .where(F.col("cents") > 0)
    )
    start = (F.col("cents").cast("decimal(38,0)") / 100).cast("decimal(20,2)")
    factor = F.lit(1) + F.lit(rate).cast("decimal(10,4)")
    path = F.aggregate(
        F.sequence(F.lit(1), F.lit(years)),
        F.array(start),
        lambda acc, _: F.concat(acc, F.array(F.round(F.element_at(acc, -1) * factor, 2).cast("decimal(20,2)"))),
    )
    steps = opening.select("account_id", F.posexplode(path).alias("year", "balance"))
    prev = F.lag("balance").over(Window.partitionBy("account_id").orderBy("year"))
    return steps.select(
        "account_id",
        F.col("year").cast("long").alias("year"),
        "balance",
        F.coalesce(F.col("balance") - prev, F.lit(0)).cast("decimal(20,2)").alias("interest"),
    )


ACCOUNT_COMPOUND_SCHEDULE_SQL = """
WITH RECURSIVE o AS (
  SELECT to_account_id AS account_id, CAST(CAST(sum(amount_cents) AS DECIMAL(38,0)) / 100 AS DECIMAL(20,2)) AS b
  FROM transfer WHERE from_account_id IS NULL AND amount_cents > 0 GROUP BY to_account_id HAVING sum(amount_cents) > 0),
s(account_id, year, balance, interest) AS (
  SELECT account_id, 0::BIGINT, b, CAST(0 AS DECIMAL(20,2)) FROM o
  UNION ALL
  SELECT account_id, year + 1, CAST(round(balance * 1.10, 2) AS DECIMAL(20,2)),
         CAST(round(balance * 1.10, 2) - balance AS DECIMAL(20,2)) FROM s WHERE year < 10)
SELECT * FROM s
"""
