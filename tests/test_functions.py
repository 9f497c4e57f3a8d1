"""Column helpers on small made-up rows, including odd values."""

from decimal import Decimal

from pyspark.sql import functions as F

from tessera.functions import json as J
from tessera.functions.numeric import least_strict, round_half_away
from tessera.functions.rules import RULE_GRADES, ladder, lookup
from tessera.functions.text import full_name, money_text, norm


def test_json_getters_are_typed(spark):
    # Made-up payloads: mixed types, JSON null, a digit string, truncated text.
    rows = [
        ('{"user_id": 12, "total": 10.5, "page": "/a", "flag": true, "n": null}',),
        ('  {"user_id": "0042", "total": 3, "page": 7}  ',),
        ('{"user_id": "12a", "total": "9.99"}',),
        ('{"user_id": 1.0}',),
        ('{"user_id": ',),
        ("[1, 2]",),
        (None,),
    ]
    df = spark.createDataFrame(rows, "d string")
    v = J.parse("d")
    got = df.select(
        J.is_object(v).alias("obj"),
        J.get_id(v, "user_id").alias("uid"),
        J.get_number(v, "total", "decimal(18,2)").alias("total"),
        J.get_str(v, "page").alias("page"),
        J.get_bool(v, "flag").alias("flag"),
        J.json_kind(J.field(v, "n")).alias("n_kind"),
    ).collect()
    assert [r["obj"] for r in got] == [True, True, True, True, False, False, False]
    assert [r["uid"] for r in got] == [12, 42, None, None, None, None, None]
    assert [r["total"] for r in got] == [Decimal("10.50"), Decimal("3.00"), None, None, None, None, None]
    assert [r["page"] for r in got] == ["/a", None, None, None, None, None, None]
    assert got[0]["flag"] is True and got[0]["n_kind"] == "null"


def test_money_and_rounding(spark):
    df = spark.createDataFrame([(1999,), (-5,), (0,), (None,)], "c long")
    assert [r[0] for r in df.select(money_text("c")).collect()] == ["19.99", "-0.05", "0.00", None]
    d = spark.createDataFrame([(1.005,), (2.675,), (-1.005,), (None,)], "x double")
    assert [r[0] for r in d.select(round_half_away("x", 2).cast("double")).collect()] == [1.01, 2.68, -1.01, None]


def test_rules_and_lookups(spark):
    df = spark.createDataFrame([(3.7,), (3.69,), (1.0,), (None,), (-1.0,)], "g double")
    assert [r[0] for r in df.select(ladder("g", RULE_GRADES, "F")).collect()] == ["A", "B+", "D", "F", "F"]
    s = spark.createDataFrame([("pending",), ("Pending",), (None,)], "s string")
    assert [r[0] for r in s.select(lookup("s", {"pending": "P"})).collect()] == ["P", None, None]


def test_text_helpers(spark):
    df = spark.createDataFrame([("  Ünal ", "Öz", " A@B.com "), ("Jo", None, None)], "f string, l string, e string")
    got = df.select(full_name("f", "l"), norm("e"), least_strict(F.lit(3), F.lit(None).cast("int"))).collect()
    assert got[0][0] == "  Ünal  Öz" and got[0][1] == "a@b.com" and got[0][2] is None
    assert got[1][0] is None and got[1][1] is None
