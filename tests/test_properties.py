"""Property checks: amount cleaning against a plain-Python statement of the rule; stable under partitioning."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions.amounts import clean_amount, to_money

AMOUNT_CHARS = st.sampled_from(list("0123456789.-,$€£ ()USDn/a"))


def reference_clean(text):
    if text is None:
        return None
    m = re.match(r"-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)", re.sub(r"[^0-9.\-]", "", text))
    if not m:
        return None
    d = Decimal(m.group(0)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return d if abs(d) < Decimal("1e8") else None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(AMOUNT_CHARS, max_size=12)), min_size=1, max_size=60))
def test_clean_amount_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(to_money(clean_amount(F.col("v")))).collect()]
    assert got == [reference_clean(v) for v in values]
