"""Properties of the cleaning rules over generated strings (one Spark job per property)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions import cleaning as C

TEXT = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=20)
SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=200))
def test_name_cleaning_is_idempotent_and_case_blind(spark, values):
    df = frame(spark, values).select(
        C.clean_name("v").alias("a"), C.clean_name(C.clean_name("v")).alias("b"),
        C.clean_name(F.concat(F.lit("  "), F.upper("v"), F.lit(" "))).alias("c"))
    for v, r in zip(values, df.collect()):
        assert r.a == r.b
        if v.isascii() and v.strip(" ") == v.strip():
            assert r.c == r.a


@SETTINGS
@given(st.lists(st.from_regex(r"[A-Za-z0-9._%+-]{1,8}@[A-Za-z0-9-]{1,8}\.[A-Za-z]{2,4}", fullmatch=True),
                min_size=1, max_size=200))
def test_valid_emails_survive_case_and_outer_spaces(spark, values):
    df = frame(spark, values).select(
        C.clean_email("v").alias("a"), C.clean_email(F.concat(F.lit("  "), F.upper("v"), F.lit(" "))).alias("b"))
    for v, r in zip(values, df.collect()):
        assert r.a == v.lower() and r.b == r.a


@SETTINGS
@given(st.lists(st.from_regex(r"5[0-9]{9}", fullmatch=True), min_size=1, max_size=200),
       st.sampled_from(["+90 {a} {b} {c}", "0{a}-{b}-{c}", "({a}) {b}-{c}", "90{a}{b}{c}", "{a}.{b}.{c}"]))
def test_phone_punctuation_never_matters(spark, values, shape):
    shaped = [shape.format(a=v[:3], b=v[3:6], c=v[6:]) for v in values]
    df = frame(spark, shaped).select(C.clean_phone("v").alias("p"))
    assert [r.p for r in df.collect()] == ["+90" + v for v in values]


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=10**13), min_size=1, max_size=200))
def test_money_rounds_half_up_from_thousandths(spark, cents):
    texts = [f"{c // 1000}.{c % 1000:03d}" for c in cents]
    got = [r.p for r in frame(spark, texts).select(C.clean_money("v").alias("p")).collect()]
    for c, p in zip(cents, got):
        rounded = (c + 5) // 10
        if rounded > 999999999999:
            assert p is None
        else:
            assert p is not None and int(p * 100) == rounded
