import datetime as dt
import os
import time

import pytest
from tidemark.plans import rental as R


@pytest.fixture(params=["UTC", "Asia/Tokyo"])
def zone(request):
    before = os.environ.get("TZ")
    os.environ["TZ"] = request.param
    time.tzset()
    yield request.param
    os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
    time.tzset()


def test_balance_worked_by_hand(spark, zone):
    """Customer 1: two rentals at 2.00, 3 days allowed.  One came back 2.5 days late, the
    other 0.5 days: 3 whole days together.  Of two payments of 4.00 one is after the date."""
    t = dt.datetime
    renter = spark.createDataFrame([(1,), (2,)], "customer_id long")
    rental = spark.createDataFrame([
        (1, t(2026, 1, 1), 7, 1, t(2026, 1, 6, 12), t(2026, 1, 7)), (2, t(2026, 1, 10), 7, 1, t(2026, 1, 13, 12), t(2026, 1, 14)),
        (3, t(2026, 2, 1), 7, 1, None, t(2026, 2, 1))],
        "rental_id long, rental_date timestamp_ntz, inventory_id long, customer_id long, return_date timestamp_ntz, last_update timestamp_ntz")
    inventory = spark.createDataFrame([(7, 5)], "inventory_id long, film_id long")
    film = spark.createDataFrame([(5, 2, 3)], "film_id long, rate int, rental_duration int") \
        .selectExpr("film_id", "cast(rate as decimal(4,2)) rental_rate", "rental_duration")
    payment = spark.createDataFrame([(1, 1, 1, 1, 4, t(2026, 1, 31, 23, 59)), (2, 1, 1, 2, 4, t(2026, 2, 1))],
                                    "payment_id long, customer_id long, staff_id long, rental_id long, a int, payment_date timestamp_ntz") \
        .selectExpr("payment_id", "customer_id", "staff_id", "rental_id", "cast(a as decimal(5,2)) amount", "payment_date")
    got = R.customer_balance(renter, rental, inventory, film, payment, t(2026, 1, 31, 23, 59, 59)).orderBy("customer_id").collect()
    assert [tuple(map(float, r)) for r in got] == [(1, 4, 3, 4, 3), (2, 0, 0, 0, 0)]


def test_rewards_refuse_zero_thresholds(spark):
    for bad in ({"min_purchases": 0}, {"min_amount": "0.00"}):
        with pytest.raises(ValueError):
            R.rewards_report(None, None, dt.date(2026, 6, 15), **bad)
