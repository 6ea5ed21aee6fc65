"""Parsers of survey text, checked against plain-Python reference readings."""

import datetime as dt
import math
import re
from decimal import ROUND_HALF_UP, Decimal

from fieldlens.functions.text import (age_years, birth_date, decimal_prefix, is_number,
                                      iso_instant)

BIRTH_TEXTS = ["1994-12-22", "1968-7-4", "1970", "2023-02-30", "abc", "31/12/1980",
               " 1981-01-15", "1980-01-01T10:00", "1980-01-01 extra", "1980-01-01\n",
               "2030-05-05", "", None, "2024-02-29", "2023-02-29", "1980-1-1x"]


def python_birth(text):
    if text is None:
        return None
    m = re.match(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", text)
    if not m:
        return None
    rest = text[m.end():]
    if rest and rest[0] not in " T":
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def test_birth_date_and_age(spark):
    df = spark.createDataFrame([(t,) for t in BIRTH_TEXTS], "t string")
    rows = df.select("t", birth_date("t").alias("b"),
                     age_years(birth_date("t"), "2024-07-01").alias("a")).collect()
    for r in rows:
        expected = python_birth(r["t"])
        assert r["b"] == expected, r["t"]
        if expected is None:
            assert r["a"] is None
        else:
            assert r["a"] == math.floor((dt.date(2024, 7, 1) - expected).days / 365)


def python_decimal(text):
    m = re.match(r" *([+-]?)([0-9]+)(?:\.([0-9]+))?", text)
    if not m:
        return Decimal(0)
    v = Decimal(f"{m.group(1)}{m.group(2)}.{m.group(3) or '0'}")
    v = v.quantize(Decimal(1), rounding=ROUND_HALF_UP)
    bound = Decimal(9999999999)
    return max(-bound, min(bound, v))


def test_decimal_prefix(spark):
    texts = ["2.5", "12kg", "abc", "-3", "12345678901", " 15", "-2.5", "0.49", "9999999999.7",
             "+7", "", "007", "-0.4", "1.", ".5", "3.14159", "  -12.50x"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", decimal_prefix("t").alias("v")).collect()}
    for t in texts:
        assert got[t] == python_decimal(t), t


def test_is_number(spark):
    cases = {"1.5": True, "-3": True, "1.5 ": False, " 15": False, "3kg": False, "n/a": False,
             "1.": False, ".5": False, "12\n": False, "": False, "0007": True}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["ok"] for r in df.select("t", is_number("t").alias("ok")).collect()}
    assert got == cases


def test_iso_instant(spark):
    df = spark.createDataFrame([("2022-05-03T15:16:31.972+07:00",), ("2022-05-03",),
                                ("2022-05-03T15:16:31",), ("garbage",), ("2022-05-03T08:16:31Z",)],
                               "t string")
    got = [r["v"] for r in df.select(iso_instant("t").alias("v")).collect()]
    assert got[0] == dt.datetime(2022, 5, 3, 8, 16, 31, 972000)
    assert got[1] is None and got[2] is None and got[3] is None
    assert got[4] == dt.datetime(2022, 5, 3, 8, 16, 31)
