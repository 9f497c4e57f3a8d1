"""Jobs on a few made-up rows whose results are written out by hand."""

import datetime as dt
import re

import pytest

from tessera.functions import json
from tessera.plans import changes, customers, ledger, ranks, registry, shop, shop_time
from tessera.sources.store import read_current
from tessera.sources.tables import SCHEMAS
from tessera.streaming import events as stream_events
from tessera.streaming import orders as stream_orders


@pytest.fixture()
def store(spark, scratch):
    def write(**tables):
        for name, rows in tables.items():
            full = [tuple(r.get(c) for c in SCHEMAS[name].names) for r in rows]
            spark.createDataFrame(full, SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
        return scratch

    return write


@pytest.fixture()
def berlin(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def at(text):
    return dt.datetime.fromisoformat(text)


def test_mean_is_taken_before_rounding(spark, store):
    d = store(
        department=[{"dept_id": 3, "dept_name": "Maths"}],
        student=[{"student_id": i, "gpa": g, "dept_id": 3, "email": "e", "first_name": "f", "last_name": "l"} for i, g in enumerate((3.005, 3.001))],
    )
    assert registry.department_stats_for(spark, d, dept_id=3).first()["avg_gpa"] == 3.0


def test_batch_without_valid_transfer_is_accepted(spark, store, scratch):
    move = lambda b, a, to, cents, src=None: {  # a transfer of a made-up ledger
        "transfer_id": a, "batch_id": b, "from_account_id": src, "to_account_id": to, "amount_cents": cents, "requested_at": at("2025-01-01"),
    }
    d = store(transfer=[move(1, 1, 1, 100), move(2, 2, 2, -5), move(3, 3, 2, 500, 1), move(4, 4, 2, 60, 1), move(5, 5, 3, 50, 2)])
    balances = {r.account_id: r.balance_cents for r in ledger.post_transfers(spark, d, f"{scratch}/out").collect()}
    status = {r.batch_id: r.accepted for r in read_current(spark, f"{scratch}/out", name="batch_status").collect()}
    assert status == {1: True, 2: True, 3: False, 4: True, 5: True} and balances == {1: 40, 2: 10, 3: 50}


def test_names_and_addresses_compare_without_case_and_space(spark, store):
    rows = [
        {"customer_id": 1, "first_name": "A", "last_name": "Groß", "email": "\tA@x.org\n"}, {"customer_id": 2, "first_name": "B😀", "last_name": "Ι", "email": "b@x.org"},
        {"customer_id": 3, "first_name": "C", "last_name": "D", "email": "a@X.org "}, {"customer_id": 4, "first_name": "C", "last_name": "D", "email": " "},
        {"customer_id": 5, "first_name": "C", "last_name": "D", "email": " "},
    ]
    d = store(shopper=rows, shop_order=[{"order_id": 1, "customer_id": 3, "order_date": at("2025-01-01"), "total_cents": 5}])
    assert [r.customer_id for r in shop.shopper_name_search(spark, d, "GROSS").collect()] == [1]
    assert {r.customer_id for r in shop.shopper_by_email(spark, d, ["a@x.org"]).collect()} == {1, 3}
    assert {len(r.card) for r in shop.shopper_contact_card(spark, d).collect()} == {22}
    merged = {r.customer_id: (r.accounts, r.orders, r.spend_cents) for r in customers.merge_duplicate_shoppers(spark, d).collect()}
    assert merged == {1: (2, 1, 5), 2: (1, 0, 0), 4: (1, 0, 0), 5: (1, 0, 0)}


def test_results_do_not_depend_on_the_time_zone(spark, store, scratch, berlin):
    # In Berlin the hour from two to three of that night does not exist.
    night = ["2025-03-30 01:30", "2025-03-30 02:30", "2025-03-30 03:30"]
    d = store(
        shop_order=[{"order_id": i, "customer_id": 1, "order_date": at(t)} for i, t in enumerate(night)],
        app_event=[{"event_id": i, "event_type": "login", "ts": at(t), "data": '{"user_id": 1}'} for i, t in enumerate(night)],
    )
    gaps = [r.gap_days for r in shop_time.order_gap_days(spark, d).orderBy("order_id").collect()]
    assert gaps[0] is None and gaps[1:] == pytest.approx([1 / 24, 1 / 24])
    stream_events.run_count_stream(spark, f"{d}/app_event.parquet", f"{scratch}/out", pattern="*.parquet")
    hours = {r.hour_start.hour for r in stream_events.read_hourly(spark, f"{scratch}/out").collect()}
    assert hours == {1, 2, 3}


def test_admitted_students_take_defaults_for_columns_left_out(spark, store):
    new = lambda i, sid, **more: {  # an admission made up for the test
        "change_id": i, "batch_id": 1, "op": "insert", "student_id": sid, "first_name": "F", "last_name": "L", "email": "e", "status": "withdrawn", **more,
    }
    d = store(student=[{"student_id": 1, "first_name": "F", "last_name": "L", "email": "e"}],
              student_change=[new(1, 1), new(2, 2, email=None), new(3, 2), new(4, 2), new(5, 3, gpa=2.5)])
    got = {r.student_id: (r.gpa, r.status, r.birth_date) for r in changes.admit_students(spark, d).collect()}
    assert got == {2: (None, "active", None), 3: (2.5, "active", None)}
    less = changes.admit_students(spark, d, ["student_id", "first_name", "last_name", "email"]).collect()
    assert {r.gpa for r in less} == {0.0}


def test_status_stream_survives_late_changes_and_restarts(spark, scratch):
    rows = [(1, 7, " Shipped", at("2025-01-03")), (2, 7, None, at("2025-01-09")), (3, 7, "pending", at("2025-01-01")), (4, 7, "shipped", at("2025-01-03")), (5, 8, "pending", at("2025-01-01"))]
    for i, part in enumerate((rows[:2], rows[2:])):
        spark.createDataFrame(part, SCHEMAS["order_status_history"]).write.parquet(f"{scratch}/in/{i}")
        for _ in range(2):
            stream_orders.run_status_stream(spark, f"{scratch}/in", f"{scratch}/out", pattern="*.parquet")
    # A batch that is appended again after a crash counts once.
    spark.read.parquet(f"{scratch}/out/status").write.mode("append").parquet(f"{scratch}/again")
    spark.read.parquet(f"{scratch}/again").write.mode("append").parquet(f"{scratch}/out/status")
    got = {r.order_id: (r.status, r.changed_at, r.changes) for r in stream_orders.read_status(spark, f"{scratch}/out").collect()}
    assert got == {7: ("shipped", at("2025-01-03"), 3), 8: ("pending", at("2025-01-01"), 1)}


def _students(*gpas):
    return [{"student_id": i, "gpa": g, "dept_id": d, "email": "e", "first_name": "f", "last_name": "l"} for i, (d, g) in enumerate(gpas)]


def test_equal_marks_are_neither_above_their_mean_nor_ranked_apart(spark, store):
    d = store(
        department=[{"dept_id": i, "dept_name": str(i)} for i in (1, 2, 3)],
        student=_students((1, 3.3), (1, 3.3), (1, 3.3), (2, 3.3), (3, 1.0), (3, 2.0)),
    )
    assert [(r.student_id, r.dept_avg) for r in registry.students_above_department_average(spark, d).collect()] == [(5, 1.5)]
    assert {r.dept_id: r.dept_rank for r in registry.department_rank_by_gpa(spark, d).collect()} == {1: 1, 2: 1, 3: 3}
    assert [r.student_id for r in ranks.department_gpa_context(spark, d).where("above_avg").collect()] == [5]


def test_shares_and_prices_are_rounded_once(spark, store):
    d = store(
        enrollment=[{"enrollment_id": i, "grade": "A" if i < 3 else "B"} for i in range(80)],
        product=[
            {"product_id": i, "price_cents": int(i < 19999), "category": "C" if i % 2 else None, "specs": '{"brand": "x", "brand": "b"}'}
            for i in range(40000)
        ],
    )
    assert {r.grade: r.pct for r in registry.grade_distribution(spark, d).collect()} == {"A": 3.8, "B": 96.3}
    got = {(r.grouping, r.group_value): r for r in customers.catalog_brand_report(spark, d).collect()}
    brand = got["brand", "b"]
    assert (brand.products, brand.avg_price_cents, brand.members) == (40000, 0, ",".join(["c"] * 20000))
    assert got["category", "c"].members == "b" and got["category", None].products == 20000


def test_addresses_listed_twice_match_once(spark, store):
    d = store(shopper=[{"customer_id": i, "email": "Jo@Example.org", "first_name": "J", "last_name": "ﬁnk" if i else "Groſs"} for i in range(2)])
    assert [r.customer_id for r in shop.shopper_by_email(spark, d).orderBy("customer_id").collect()] == [0, 1]
    assert [[r.customer_id for r in shop.shopper_name_search(spark, d, f).collect()] for f in ("FI", "OSS", "ß")] == [[1], [0], [0]]


def test_whole_numbers_past_64_bits_are_integers(spark):
    df = spark.createDataFrame([('{"a": 123456789012345678901234567890, "b": 1.50, "b": 2.0}',)], "j string")
    v = json.parse("j")
    assert df.select(json.json_kind(json.field(v, "a")), json.json_kind(json.field(v, "b"))).first()[:] == ("integer", "decimal")


def test_statistics_change_the_join_order(spark, mid_dir):
    df = customers.cancelled_revenue_by_city(spark, mid_dir)
    session = df.sparkSession

    def first_join():
        """The key of the innermost join."""
        plan = session.sql(query)._jdf.queryExecution().optimizedPlan().toString()
        lowest = max(plan.splitlines(), key=lambda line: len(line) - len(line.lstrip(" :+-")) if "Join" in line else -1)
        return re.search(r"\((\w+)#", lowest)[1]

    db = next(r[0] for r in session.sql("SHOW DATABASES").collect() if r[0].startswith("tessera_analyzed"))
    query = f"""SELECT s.city, p.category FROM {db}.order_item i JOIN {db}.product p ON i.product_id = p.product_id
        JOIN {db}.shop_order o ON i.order_id = o.order_id JOIN {db}.shopper s ON o.customer_id = s.customer_id
        WHERE o.status = 'cancelled'"""
    with_statistics = first_join()
    session.conf.set("spark.sql.cbo.enabled", "false")
    assert (with_statistics, first_join()) == ("customer_id", "product_id")
