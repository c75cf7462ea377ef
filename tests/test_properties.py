"""Properties: the tag rule equals Python's, plans stay in the JVM."""

from __future__ import annotations

import contextlib
import io
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagstream.functions.hashtags import extract_hashtags
from tagstream.plans import messages, trending

# Characters that exercise the tag rule: Latin and Persian letters, ASCII and
# Persian digits, superscripts, underscore, zero-width non-joiner, combining
# marks, blanks, punctuation, emoji and the hash itself.
ALPHABET = list("#aZé_ 9\t\n.,-") + ["ب", "پ", "ژ", "۱", "۹", "²", "‌", "́", "ً", "😀", "٫"]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=60))
def test_tags_equal_python_findall(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.tags for r in df.select(extract_hashtags(F.col("t")).alias("tags")).collect()]
    assert got == [re.findall(r"#(\w+)", t) for t in texts]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_flagship_plan_has_no_python_and_one_aggregation_shuffle(spark, sf001):
    plan = _plan(trending.trending_hashtags(spark, sf001))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("hashpartitioning") == 1
    assert "Expand" in plan and "partial_count" in plan
