"""Scores, channels, offers and forecasts on made-up rows and on held-out orders."""

import datetime as dt
import json
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.plans import marketing
from tessera.sources.store import read_current
from tessera.sources.tables import SCHEMAS, read_table

START = dt.datetime(2025, 3, 1)


def write(spark, folder, **tables):
    for name, rows in tables.items():
        full = [tuple(r.get(c) for c in SCHEMAS[name].names) for r in rows]
        spark.createDataFrame(full, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def event(i, kind, hours, **data):
    return {"event_id": i, "event_type": kind, "ts": START + dt.timedelta(hours=hours), "data": json.dumps(data)}


def test_purchases_belong_to_the_latest_recent_view(spark, scratch):
    rows = [  # made-up events
        event(1, "page_view", 0, user_id=1, referrer="Mail"), event(2, " Page_View", 0, user_id="1", referrer=" ads "),
        event(3, "page_view", 5, user_id=1, referrer=" "), event(4, "purchase", 720, user_id=1, total=2.5),
        event(5, "purchase", 720.5, user_id=1, total="9"), event(6, "purchase", 0, user_id=1, total=1),
        event(7, "purchase", 1, user_id=2, total=4), event(8, "purchase", 1, total=4),
    ]
    got = marketing.purchase_attribution(spark, write(spark, scratch, app_event=rows + rows[3:4])).collect()
    assert {(r.month, r.channel): (r.purchases, float(r.revenue)) for r in got} == {
        ("2025-03", "ads"): (2, 3.5), ("2025-03", "none"): (2, 4.0),
    }


def test_offers_come_from_a_customers_own_group(spark, scratch):
    dice = random.Random(5)
    baskets = {c: dice.sample(range(c % 10 * 50, c % 10 * 50 + 50), dice.choice((5, 8, 45))) for c in range(1000)}
    write(
        spark, scratch,
        product=[{"product_id": i, "product_name": "p", "price_cents": 1, "is_active": i < 500} for i in range(510)],
        shop_order=[{"order_id": c, "customer_id": c, "order_date": START} for c in baskets],
        order_item=[{"item_id": 0, "order_id": c, "product_id": p, "quantity": 1, "unit_price": 1} for c, b in baskets.items() for p in b],
    )
    offers = {}
    for r in marketing.recommend_products(spark, scratch).orderBy("customer_id", "position").collect():
        offers.setdefault(r.customer_id, []).append((r.position, r.product_id))
    assert all([p for p, _ in offers[c]] == list(range(1, 11)) for c in baskets)
    assert all(len({i for _, i in offers[c]} - set(b)) == 10 and max(i for _, i in offers[c]) < 500 for c, b in baskets.items())
    own = [i // 50 == c % 10 for c, b in baskets.items() if len(b) <= 40 for _, i in offers[c]]
    assert np.mean(own) > 0.9


def test_candidates_are_added_up_without_a_shuffle(spark, small_dir, monkeypatch):
    offers = marketing.recommend_products(spark, small_dir)
    moved = r"hashpartitioning\(customer_id#\d+L?, other_id"
    assert not re.search(moved, offers._jdf.queryExecution().executedPlan().toString())
    monkeypatch.setattr(marketing, "SENT_PRODUCTS", 0)
    monkeypatch.setattr(marketing, "TASK_PURCHASES", 100)
    assert sorted(offers.collect()) == sorted(marketing.recommend_products(spark, small_dir).collect())


def test_few_products_leave_fewer_offers(spark, scratch):
    write(
        spark, scratch, product=[{"product_id": i, "product_name": "p", "price_cents": 1, "is_active": True} for i in range(4)],
        shop_order=[{"order_id": 1, "customer_id": 7, "order_date": START}],
        order_item=[{"item_id": 1, "order_id": 1, "product_id": 2, "quantity": 1, "unit_price": 1}],
    )
    assert [r[:] for r in marketing.recommend_products(spark, scratch).orderBy("position").collect()] == [(7, 1, 0), (7, 2, 1), (7, 3, 3)]


def test_forecast_beats_repeating_the_last_period(spark, mid_dir, scratch):
    orders, lines = read_table(spark, mid_dir, "shop_order"), read_table(spark, mid_dir, "order_item")
    errors = []
    for i, end in enumerate((dt.datetime(2025, 4, 1), dt.datetime(2025, 8, 1), dt.datetime(2025, 12, 1))):
        known = f"{scratch}/{i}"
        orders.where(F.col("order_date") <= end).write.parquet(f"{known}/shop_order.parquet")
        lines.write.parquet(f"{known}/order_item.parquet")
        read_table(spark, mid_dir, "product").write.parquet(f"{known}/product.parquet")
        month = dt.timedelta(days=28)

        def units(since, until):
            span = orders.where((F.col("order_date") > since) & (F.col("order_date") <= until))
            return dict(lines.where("quantity > 0").join(span, "order_id").groupBy("product_id").agg(F.sum("quantity")).collect())

        before, after = units(end - month, end), units(end, end + month)
        forecast = marketing.restock_forecast(spark, known).collect()
        real = np.array([after.get(r.product_id, 0) for r in forecast])
        errors.append([
            np.sqrt(np.mean((np.array(guess) - real) ** 2))
            for guess in ([r.expected_units for r in forecast], [before.get(r.product_id, 0) for r in forecast])
        ])
    ours, repeated = np.mean(errors, axis=0)
    assert ours < repeated


def test_no_orders_means_no_demand(spark, scratch):
    write(spark, scratch, product=[{"product_id": 1, "stock_qty": None, "is_active": True}], shop_order=[], order_item=[])
    assert marketing.restock_forecast(spark, scratch).first()[:] == (1, None, 0.0, 0)


@pytest.fixture()
def erased(spark, scratch):
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2025, 6, 1)
    person = {"first_name": "A", "last_name": "B", "email": "a@example.org"}
    events = [  # made-up events
        event(1, "signup", 0, user_id="1", email="a@example.org", note=None, total=1.5), event(2, "signup", 0, user_id=2, email="a@example.org"),
        event(3, "login", 0, user_id=1), {"event_id": 4, "event_type": "signup", "ts": START, "data": '{"user_id": 1, "em'},
        event(5, "signup", 0, user_id=1, email=None),
    ]
    write(
        spark, scratch, app_event=events + events[:1],
        shopper=[{"customer_id": i, "created_at": t, **person} for i, t in enumerate((None, old, old, new))],
        shop_order=[{"order_id": 1, "customer_id": 2, "order_date": new}, {"order_id": 2, "customer_id": 1, "order_date": old}],
    )
    return marketing.erase_inactive_shoppers(spark, scratch, f"{scratch}/out")


def test_erasure_reaches_events_and_sets_unreadable_ones_aside(spark, scratch, erased):
    assert {r.customer_id: (r.erased, r.email) for r in erased.collect()} == {
        0: (True, None), 1: (True, None), 2: (False, "a@example.org"), 3: (False, "a@example.org"),
    }
    events = [(r.event_id, json.loads(r.data)) for r in read_current(spark, f"{scratch}/out", name="app_event").orderBy("event_id").collect()]
    clean = {"user_id": "1", "note": None, "total": 1.5}
    assert events == [(1, clean), (1, clean), (2, {"user_id": 2, "email": "a@example.org"}), (3, {"user_id": 1}), (5, {"user_id": 1})]
    assert [r.event_id for r in read_current(spark, f"{scratch}/out", name="quarantine").collect()] == [4]
