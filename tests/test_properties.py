"""Property checks of the strict text parsers against plain-Python rules, and a format/parse round trip."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.functions.core import strict_double, strict_long
from quarry.plans import payments as pay
from quarry.sources.tables import MONTHS, PAYMENT_LINES_SCHEMA

INT64 = (-(2 ** 63), 2 ** 63 - 1)


def python_long(text):
    if text is None:
        return None
    m = re.fullmatch(r"[ \t\n\x0b\f\r]*([+-]?[0-9]+)[ \t\n\x0b\f\r]*", text)
    if not m:
        return None
    value = int(m.group(1))
    return value if INT64[0] <= value <= INT64[1] else None


def python_double(text):
    if text is None:
        return None
    m = re.fullmatch(r"[ \t\n\x0b\f\r]*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))[ \t\n\x0b\f\r]*", text)
    return float(m.group(1)) if m else None


texts = st.lists(st.one_of(st.none(), st.text(alphabet=" \t0123456789+-.xeE", max_size=25)), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(texts)
def test_strict_numbers_follow_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(strict_long("v").alias("i"), strict_double("v").alias("d")).collect()
    assert [r.i for r in got] == [python_long(v) for v in values]
    assert [r.d for r in got] == [python_double(v) for v in values]


safe_text = st.text(alphabet="abcdefghijklmnopqrstuvwxyzABC -_:T0123456789/", max_size=12)
records = st.tuples(
    st.integers(*INT64), st.integers(*INT64),
    st.integers(-10 ** 9, 10 ** 9).map(lambda c: c / 100),
    safe_text, safe_text, safe_text, safe_text, safe_text,
    st.integers(0, 3000), st.lists(st.integers(0, 1), min_size=12, max_size=12),
)


@settings(max_examples=10, deadline=None)
@given(st.lists(records, min_size=1, max_size=20))
def test_payment_lines_round_trip(spark, recs):
    lines = []
    expected = []
    for i, (pid, oid, amount, status, method, ts, house, created, year, months) in enumerate(recs):
        fields = [str(pid), str(oid), repr(amount), status, method, ts, house, created, str(year)] + [str(m) for m in months]
        lines.append(("f.csv", i, ",".join(fields)))
        expected.append((pid, oid, amount, status, method, ts, house, created, year, *months))
    df = spark.createDataFrame(lines, PAYMENT_LINES_SCHEMA)
    cols = ["pay_id", "order_id", "amount", "status", "payment_method", "payment_timestamp", "house_id", "created",
            "year", *MONTHS]
    got = [tuple(r) for r in pay.parse_payment_lines(df).select(*cols).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
