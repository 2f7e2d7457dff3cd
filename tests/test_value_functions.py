"""Value cleaning and reading on odd hand-made values, against plain Python."""

import decimal
import math
import re

from pyspark.sql import functions as F

from statline.functions.numbers import normalize_code, read_double, read_integer
from statline.functions.text import clean_text
from statline.functions.variants import as_array, cell_text, mark_numbers

ODD = [None, "", " ", " ", "12", " 12 ", "+12", "-12", "12.0", "12.9", "-12.9", ".5", "5.",
       "-.5", "1e3", "1E-2", "-1.5e1", "1d", "1f", "0x1p3", "12x", "N/A", "nan", "-inf",
       "Infinity", "1_000", "١٢", "9223372036854775807", "9223372036854775808",
       "-9223372036854775808", "9.3e18", "1e400", "12　", " x y ", "00", "0",
       "7", "123", "x"]
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def expected_int(t):
    if t is None:
        return None
    s = t.strip()
    if not NUMBER.fullmatch(s):
        return None
    v = int(decimal.Decimal(s))
    return v if -2**63 <= v < 2**63 else None


def expected_double(t):
    if t is None:
        return None
    s = t.strip()
    if NUMBER.fullmatch(s) or re.fullmatch(r"[+-]?(nan|inf|infinity)", s.lower()):
        return float(s)
    return None


def test_readers_match_python(spark):
    df = spark.createDataFrame([(v,) for v in ODD], "t string")
    rows = df.select("t", read_integer(F.col("t")).alias("i"), read_double(F.col("t")).alias("d"),
                     clean_text(F.col("t")).alias("c"),
                     clean_text(clean_text(F.col("t"))).alias("cc"),
                     normalize_code(clean_text(F.col("t"))).alias("code")).collect()
    for r in rows:
        assert r["i"] == expected_int(r["t"]), r["t"]
        want = expected_double(r["t"])
        got = r["d"]
        assert (want is None and got is None) or (
            want is not None and got is not None
            and (math.isnan(want) and math.isnan(got) or want == got)), r["t"]
        cleaned = None if r["t"] is None else (r["t"].strip() or None)
        assert r["c"] == cleaned and r["cc"] == cleaned, repr(r["t"])
        code = cleaned if not (cleaned and len(cleaned) == 1 and cleaned.isdigit()
                               and cleaned.isascii()) else "0" + cleaned
        assert r["code"] == code


def test_integers_are_truncated_exactly(spark):
    cases = {"9.9999999999999999999e0": 9, "1.50": 1, "-1e3": -1000, "12.5e1": 125, ".5": 0, "1e30": None, "0e99999999999": 0,
             "7e-99999999999": 0, "9223372036854775807": 2**63 - 1, "9223372036854775808": None, "922337203685477580.7e1": 2**63 - 1,
             "1d": None, "": None, "e5": None}
    rows = spark.createDataFrame([(k,) for k in cases], "t string").select("t", read_integer(F.col("t")).alias("n")).collect()
    assert {r["t"]: r["n"] for r in rows} == cases


def test_numbers_keep_their_spelling(spark):
    # Made-up JSON: numbers beside text that looks like numbers, escapes, long text and nested values.
    cells = '[1.50, 1e3, 1E+30, 0.0, -0, 12, "7", "a\\\\\\"3, 4", "", null, true, {"k": [1.0, "2"]}, "' + "x1 " * 50_000 + '"]'
    values = spark.createDataFrame([(cells,)], "j string").select(
        F.transform(as_array(F.try_parse_json(mark_numbers(F.col("j")))), cell_text)).first()[0]
    assert values[:-1] == ["1.50", "1e3", "1E+30", "0.0", "-0", "12", "7", 'a\\"3, 4', "", None, "true", '{"k":[1.0,"2"]}']
    assert values[-1] == "x1 " * 50_000
    malformed = spark.createDataFrame([("[01]",), ("[1.]",), ("[-]",), ("[1x]",), ("[1 2]",)], "j string")
    assert malformed.where(F.try_parse_json(mark_numbers(F.col("j"))).isNotNull()).count() == 0
