"""Stockouts, account statements and corrections, worked by hand on small made-up tables."""

import datetime as dt
from decimal import Decimal

import pytest

from tidemark.plans import corrections, rental

RENTAL = "rental_id long, rental_date timestamp_ntz, inventory_id long, customer_id long, return_date timestamp_ntz, staff_id long, last_update timestamp_ntz"
PAYMENT = "payment_id long, customer_id long, staff_id long, rental_id long, amount decimal(5,2), payment_date timestamp_ntz"


def at(day, hour=0):
    return dt.datetime(2025, 1, day, hour)


def rentals(spark, rows):
    """(id, out, copy, customer, back[, written on])"""
    full = [(i, out, copy, who, back, 1, (more or [at(28)])[0]) for i, out, copy, who, back, *more in rows]
    return spark.createDataFrame(full, RENTAL)


def payments(spark, rows):
    return spark.createDataFrame([(i, 1, 1, r, Decimal("2.50"), at(3)) for i, r in rows], PAYMENT)


@pytest.fixture
def read(spark, tmp_path):
    return lambda run, table: spark.read.parquet(f"{tmp_path}/{run}/{table}")


def test_double_rentals_merge_once(spark, tmp_path, read):
    rented = rentals(spark, [(5, at(1), 1, 1, None), (6, at(1), 1, 1, at(3)), (9, at(1), 1, 1, at(4)), (7, at(1), 1, 2, None), (8, at(2), 1, 1, at(3))])
    paid = payments(spark, [(1, 5), (2, 6), (3, 6), (3, 6), (4, 77)])
    found = corrections.merge_double_rentals(rented, paid, f"{tmp_path}/1").collect()
    assert sorted(map(tuple, found)) == [(6, 5, at(4), 2), (9, 5, at(4), 0)]
    assert sorted((r.rental_id, r.return_date) for r in read(1, "rental").collect()) == [(5, at(4)), (7, None), (8, at(3))]
    assert sorted((r.payment_id, r.rental_id) for r in read(1, "payment").collect()) == [(1, 5), (2, 5), (3, 5), (4, 77)]
    assert corrections.merge_double_rentals(read(1, "rental"), read(1, "payment"), f"{tmp_path}/2").count() == 0


def test_purge_keeps_payments(spark, tmp_path, read):
    rented = rentals(spark, [(1, at(1), 1, 1, None, at(1)), (1, at(1), 1, 1, at(3), at(3)), (1, at(1), 1, 1, at(3), at(3)), (2, at(1), 1, 1, None), (3, at(1), 1, 1, at(9))])
    found = corrections.purge_rentals(rented, payments(spark, [(1, 1), (2, 1), (3, 2), (4, 77)]), at(9), f"{tmp_path}/1").collect()
    assert list(map(tuple, found)) == [(1, 3, 2)]
    assert sorted((r.payment_id, r.rental_id or 0) for r in read(1, "payment").collect()) == [(1, 0), (2, 0), (3, 2), (4, 77)]
    assert sorted(r.rental_id for r in read(1, "rental").collect()) == [2, 3]
    assert corrections.purge_rentals(read(1, "rental"), read(1, "payment"), at(9), f"{tmp_path}/2").count() == 0


def test_staff_renumbering_is_blocked_by_rentals(spark, tmp_path, read):
    db = {"staff": spark.createDataFrame([(1,), (2,), (3,)], "staff_id long"),
          "store": spark.createDataFrame([(1, 2), (2, 1)], "store_id long, manager_staff_id long"),
          "rental": rentals(spark, [(1, at(1), 1, 1, None), (1, at(1), 1, 1, at(2))]),
          "payment": spark.createDataFrame([(1, 1, 2, 1, Decimal(1), at(1)), (1, 1, 2, 1, Decimal(1), at(1)), (2, 1, 1, 1, Decimal(1), at(1))], PAYMENT)}
    requests = spark.createDataFrame([(1, -1), (2, -2)], "old_id long, new_id long")
    found = corrections.renumber_staff(db, requests, f"{tmp_path}/1").collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1, 0, 0), (2, -2, 0, 1, 1), (3, 3, 0, 0, 0)]
    assert sorted(r.staff_id for r in read(1, "staff").collect()) == [-2, 1, 3]
    assert sorted(map(tuple, read(1, "store").collect())) == [(1, -2), (2, 1)]
    assert sorted(r.staff_id for r in read(1, "payment").collect()) == [-2, -2, 1]
