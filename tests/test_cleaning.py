"""Cleaning rules on small made-up rows, including odd values."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tidemark.functions import cleaning as C
from tidemark.plans import customer_etl as E


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("o")).first().o


def test_names(spark):
    assert one(spark, C.clean_name, "  anne-marie o'neil ") == "Anne-Marie O'Neil"
    assert one(spark, C.clean_name, "ZEYNEP") == "Zeynep"
    assert one(spark, C.clean_name, "ǆep-ǆ") == "Ǆep-Ǆ"
    assert one(spark, C.clean_name, "   ") is None
    assert one(spark, C.clean_name, None) is None
    # idempotent
    assert one(spark, C.clean_name, "Anne-Marie O'Neil") == "Anne-Marie O'Neil"


def test_full_name(spark):
    df = spark.createDataFrame([("A", None), (None, None), ("A", "B")], "f string, l string")
    assert [r.n for r in df.select(C.full_name("f", "l").alias("n")).collect()] == ["A", "", "A B"]


def test_emails(spark):
    assert one(spark, C.clean_email, "  Ali.Veli@Example.COM ") == "ali.veli@example.com"
    assert one(spark, C.clean_email, "ali.veli@example.com\n") is None  # trailing newline is not trimmed
    assert one(spark, C.clean_email, "ali[at]example.com") is None
    assert one(spark, C.clean_email, "ali@example") is None
    assert one(spark, C.clean_email, "çiğdem@example.com") is None


def test_phones(spark):
    for raw in ("+90 532 111 2233", "0532-111-2233", "(532) 111-2233", "5321112233", "905321112233"):
        assert one(spark, C.clean_phone, raw) == "+905321112233"
    for raw in ("9005321112233", "532111223", "abc", None):
        assert one(spark, C.clean_phone, raw) is None


def test_numbers(spark):
    assert one(spark, C.clean_age, " 34 ") == 34
    for raw in ("+7", "-4", "121", "99999999999", "otuz", "3 4", "1e2"):
        assert one(spark, C.clean_age, raw) is None
    assert one(spark, C.clean_age, "007") == 7
    assert one(spark, C.clean_quantity, "0") is None
    assert one(spark, C.clean_quantity, "2147483647") == 2147483647
    assert one(spark, C.clean_quantity, "2147483648") is None
    assert one(spark, C.clean_money, "1.005") == Decimal("1.01")
    assert one(spark, C.clean_money, "1.0049999") == Decimal("1.00")
    assert one(spark, C.clean_money, "9999999999.99") == Decimal("9999999999.99")
    assert one(spark, C.clean_money, "9999999999.995") is None
    for raw in ("-12.00", "12,50", "1e3", "12 .5"):
        assert one(spark, C.clean_money, raw) is None
    assert one(spark, C.clean_money, "0") == Decimal("0.00")


def test_dates(spark):
    assert one(spark, C.clean_date, "2025-03-15") == dt.date(2025, 3, 15)
    assert one(spark, C.clean_date, " 15/03/2025") == dt.date(2025, 3, 15)
    assert one(spark, C.clean_date, "15.03.2025") == dt.date(2025, 3, 15)
    for raw in ("2025/15/03", "2025-02-30", "2025-13-01", "15-03-2025", None):
        assert one(spark, C.clean_date, raw) is None


def test_bands(spark):
    df = spark.createDataFrame([(5, 1, "249.99"), (24, 1, "250.00"), (49, 1, "999.99"), (80, 4, "250.00"),
                                (None, None, "1.00")], "a int, q int, p string")
    df = df.withColumn("p", F.col("p").cast("decimal(12,2)"))
    out = df.select(C.age_group("a").alias("g"), C.customer_segment("q", "p").alias("s")).collect()
    assert [(r.g, r.s) for r in out] == [("18-24", "Yeni"), ("18-24", "Standart"), ("35-49", "Standart"),
                                         ("50+", "Premium"), (None, None)]


def test_city_lookup(spark):
    aliases = spark.createDataFrame([("ankara", "Ankara", "TR"), ("demir ova", "Demirova", "TR")],
                                    "city_alias string, city_name string, country_code string")
    # made-up raw cities for the test
    df = spark.createDataFrame([(1, " ANKARA "), (2, "Paris"), (3, None), (4, "İstanbul"), (5, "demir ova")],
                               "id long, city_raw string")
    out = {r.id: (r.city, r.country_code) for r in C.standardize_city(df, "city_raw", aliases).collect()}
    assert out == {1: ("Ankara", "TR"), 2: ("Bilinmiyor", "TR"), 3: ("Bilinmiyor", "TR"),
                   4: ("Bilinmiyor", "TR"), 5: ("Demirova", "TR")}


def _staging(spark, rows):
    cols = ", ".join(f"{c} string" for c in E.RAW_COLUMNS)
    schema = f"staging_id long, source_file string, {cols}, loaded_at timestamp"
    return spark.createDataFrame(rows, schema)


def _row(i, email="a@b.co", phone="5321112233", age="30", date="2025-01-01", qty="1", price="10.00"):
    # made-up customer order for the test
    return (i, "f.csv", "Ali", "Veli", email, phone, age, "ankara", "TR", date, "100", qty, price,
            dt.datetime(2025, 1, 2))


def test_routing_edge_cases(spark, tmp_path):
    aliases = spark.createDataFrame([("ankara", "Ankara", "TR")], "city_alias string, city_name string, country_code string")
    staging = _staging(spark, [
        _row(1, email="x@y.co", age="30", date="2025-01-01"),
        _row(2, email="x@y.co", age="200", date="2025-02-01"),   # newer but invalid: both rejected
        _row(3, email="s@y.co", date="2025-01-01"),
        _row(4, email="s@y.co", date="2025-01-01"),             # same date: higher id wins
        _row(5, email="d@y.co", date="2025-02-30"),
        _row(6, email="q@y.co", qty="1000", price="9999999999.00"),
        _row(7, email="n@y.co\n"),
        _row(8, email="k@y.co", age="5"),
    ])
    out = E.run_customer_etl(staging, aliases, str(tmp_path / "run"), dt.datetime(2026, 1, 1))
    rej = {r.staging_id: r.reject_reason for r in out["rejected_records"].collect()}
    assert rej == {1: E.REASON_DUPLICATE, 2: E.REASON_AGE, 3: E.REASON_DUPLICATE, 5: E.REASON_DATE,
                   6: E.REASON_OTHER, 7: E.REASON_EMAIL}
    fin = {r.source_staging_id: r for r in out["final_customers"].collect()}
    assert sorted(fin) == [4, 8]
    assert fin[8].age_group == "18-24" and fin[8].city == "Ankara"
    assert [r.customer_id for r in sorted(fin.values(), key=lambda r: r.source_staging_id)] == [1, 2]
    recon = out["reconciliation"].first()
    assert (recon.staging_count, recon.final_count, recon.rejected_count) == (8, 2, 6)


def test_history_has_a_row_per_unchanged_period(spark):
    aliases = spark.createDataFrame([("ankara", "Ankara", "TR")], "city_alias string, city_name string, country_code string")
    rows = [_row(1, date="2025-01-01"), _row(2, date="2025-01-05"),                      # no change
            _row(3, date="2025-01-09", price="300.00"), _row(4, date="2025-01-09"),     # the later row speaks for the day
            _row(5, date="2025-02-01", price="300.00"), _row(6, date="2025-02-02", age="999"),  # a change; an invalid row
            _row(7, date="2025-03-01"),                                                 # back to the first values
            _row(8, email="x@y.co", date="2025-03-01")]
    for order in (rows, rows[::-1]):
        found = E.dimension_history(_staging(spark, order), aliases).collect()
        assert sorted((r.email, r.valid_from, r.valid_to or dt.date.max, r.customer_segment, r.full_name) for r in found) == [
            ("a@b.co", dt.date(2025, 1, 1), dt.date(2025, 2, 1), "Yeni", "Ali Veli"),
            ("a@b.co", dt.date(2025, 2, 1), dt.date(2025, 3, 1), "Standart", "Ali Veli"),
            ("a@b.co", dt.date(2025, 3, 1), dt.date.max, "Yeni", "Ali Veli"), ("x@y.co", dt.date(2025, 3, 1), dt.date.max, "Yeni", "Ali Veli")]


def test_far_future_load_time(spark, tmp_path):
    aliases = spark.createDataFrame([("ankara", "Ankara", "TR")], "city_alias string, city_name string, country_code string")
    staging = _staging(spark, [_row(1), _row(2)]).withColumn("loaded_at", F.expr("timestamp'9999-12-31 23:59:59'"))
    out = E.run_customer_etl(staging, aliases, str(tmp_path / "run"), dt.datetime(2026, 1, 1))
    assert out["final_customers"].count() == 1 and out["rejected_records"].count() == 1
    assert {tuple(r) for r in E.ranked_candidates(staging, aliases).select("source_staging_id", "rn").collect()} == {(2, 1), (1, 2)}


def test_empty_input(spark, tmp_path):
    aliases = spark.createDataFrame([("ankara", "Ankara", "TR")], "city_alias string, city_name string, country_code string")
    out = E.run_customer_etl(_staging(spark, []), aliases, str(tmp_path / "run"), dt.datetime(2026, 1, 1))
    assert [tuple(r) for r in E.acceptance_rates(out["reconciliation"]).collect()] == [
        ("staging", 0, None), ("final", 0, None), ("rejected", 0, None)]
    assert all(r.fill_rate is None for r in E.fill_rates(out["final_customers"]).collect())


def test_publication_gate_finds_broken_rows(spark):
    # made-up accepted rows: a repeated (email, phone), a bad phone and an age out of range
    rows = [
        (1, 10, "A B", "a@b.co", "+905321112233", 30, "25-34", "Yeni", "Ankara", "TR", dt.date(2025, 1, 1), 1, 1,
         Decimal("1.00"), Decimal("1.00"), dt.datetime(2026, 1, 1)),
        (2, 11, "A B", "a@b.co", "+905321112233", 130, "50+", "Yeni", "Ankara", "TR", dt.date(2025, 1, 1), 1, 1,
         Decimal("1.00"), Decimal("1.00"), dt.datetime(2026, 1, 1)),
        (3, 12, "A B", "c@b.co", "0532", 30, "25-34", "Yeni", "Ankara", "TR", dt.date(2025, 1, 1), 1, 1,
         Decimal("1.00"), Decimal("1.00"), dt.datetime(2026, 1, 1)),
    ]
    final = spark.createDataFrame(rows, E.FINAL_SCHEMA)
    got = {r.rule_name: r.violations for r in E.accepted_violations(final).collect()}
    assert got == {"age_range": 1, "phone_format": 1, "unique(email,phone)": 2}
    clean = final.where("customer_id = 1")
    assert E.accepted_violations(clean).count() == 0
