"""Column functions on hand-built rows, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tagstream.functions.hashtags import extract_hashtags, join_hashtags
from tagstream.functions.times import (
    parse_event_time,
    persian_day,
    persian_month,
    persian_year,
    send_time_shape,
    tehran_wall_clock,
)

ZWNJ = "‌"
COMBINING_ACUTE = "́"


def _one_col(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_hashtag_rule(spark):
    cases = {
        "#a#b": ["a", "b"],
        "#A #a #a": ["A", "a", "a"],
        "a#b ##c # d": ["b", "c"],
        "x#a": ["a"],
        "#نبض_بازار و #۱۴۰۳": ["نبض_بازار", "۱۴۰۳"],
        "#x²": ["x²"],
        f"#ab{ZWNJ}cd": ["ab"],
        f"#ae{COMBINING_ACUTE}f": ["ae"],
        "no tags": [],
        "": [],
        "#\n#\t#": [],
    }
    df = _one_col(spark, list(cases))
    got = {r.s: r.t for r in df.select("s", extract_hashtags(F.col("s")).alias("t")).collect()}
    assert got == cases
    assert df.sparkSession.range(1).select(
        extract_hashtags(F.lit(None).cast("string")).alias("t")).first().t is None


def test_join_hashtags(spark):
    df = spark.createDataFrame([([],), (None,), (["a", "b"],)], "t array<string>")
    assert [r.j for r in df.select(join_hashtags(F.col("t")).alias("j")).collect()] == [
        "", None, "a,b"]


def test_event_time_shapes(spark):
    # Made up for the test: well-formed, malformed and impossible timestamps.
    values = ["2024-01-01T22:00:00Z", "2024-01-01T22:00:00+03:30", "2024-01-01T22:00:00.5Z",
              "x", "", None, "2024-02-30T10:00:00Z", "2024-01-01t22:00:00Z",
              "۲۰۲۴-01-01T22:00:00Z", "2024-01-01T22:00:00-05:00", "2024-01-01T25:00:00Z"]
    df = _one_col(spark, values).select("s", parse_event_time(F.col("s")).alias("t"),
                                        send_time_shape(F.col("s")).alias("shape"))
    got = {r.s: (r.t, r.shape) for r in df.collect()}
    assert got["2024-01-01T22:00:00Z"] == (dt.datetime(2024, 1, 1, 22, 0), "utc")
    assert got["2024-01-01T22:00:00+03:30"] == (dt.datetime(2024, 1, 1, 18, 30), "offset")
    assert got["2024-01-01T22:00:00-05:00"] == (dt.datetime(2024, 1, 2, 3, 0), "offset")
    assert got["2024-01-01T22:00:00.5Z"] == (None, "fractional")
    assert got[None] == (None, "missing")
    for bad in ["x", "", "2024-02-30T10:00:00Z", "2024-01-01t22:00:00Z",
                "۲۰۲۴-01-01T22:00:00Z", "2024-01-01T25:00:00Z"]:
        assert got[bad] == (None, "other"), bad


def test_tehran_wall_clock_is_shifted_once(spark):
    df = _one_col(spark, ["2024-01-01T22:00:00Z"])
    local = df.select(tehran_wall_clock(parse_event_time(F.col("s"))).alias("t")).first().t
    assert local == dt.datetime(2024, 1, 2, 1, 30)


def test_persian_parts_are_text_slices(spark):
    df = _one_col(spark, ["1403/01/05 10:00", "1403/1", "", None, "۱۴۰۳/۰۱/۰۵"])
    got = [(r.y, r.m, r.d) for r in df.select(persian_year(F.col("s")).alias("y"),
                                              persian_month(F.col("s")).alias("m"),
                                              persian_day(F.col("s")).alias("d")).collect()]
    assert got == [("1403", "01", "05"), ("1403", "1", ""), ("", "", ""), (None, None, None),
                   ("۱۴۰۳", "۰۱", "۰۵")]
