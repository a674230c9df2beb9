"""CSV staging and dump-text readers on small hand-written files (made up for the tests)."""

import datetime as dt
from decimal import Decimal

import pytest
from tidemark.sources.dump_text import read_dump_text


def test_dump_text_escapes_and_types(spark, tmp_path):
    lines = [
        "1\t\\N\t\ta\\\\tb\\tc\tt\t\\\\x0aff\t{a,\"b,c\",NULL}\t2024-01-01 10:00:00.5\t1.50",
        "\\.", "", "",
    ]
    (tmp_path / "t").mkdir()
    (tmp_path / "t" / "part").write_text("\n".join(lines) + "\n", encoding="utf-8")
    schema = ("id long, n string, e string, s string, b boolean, bin binary, arr array<string>, "
              "ts timestamp_ntz, d decimal(4,2)")
    from pyspark.sql.types import _parse_datatype_string
    rows = read_dump_text(spark, str(tmp_path / "t"), _parse_datatype_string(schema)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.id == 1 and r.n is None and r.e == "" and r.s == "a\\tb\tc" and r.b is True
    assert bytes(r.bin) == b"\x0a\xff" and r.arr == ["a", "b,c", None]
    assert r.ts == dt.datetime(2024, 1, 1, 10, 0, 0, 500000) and r.d == Decimal("1.50")


def test_dump_text_wrong_field_count_fails(spark, tmp_path):
    (tmp_path / "t").mkdir()
    (tmp_path / "t" / "part").write_text("1\t2\t3\n\\.\n", encoding="utf-8")
    from pyspark.sql.types import _parse_datatype_string
    with pytest.raises(Exception):
        read_dump_text(spark, str(tmp_path / "t"), _parse_datatype_string("a long, b long")).collect()
