"""Box rounding, case by case, and its properties."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from shelfplan.operators.shipments import round_to_boxes

CASES = [
    (144, 27, 6), (135, 27, 5), (136, 27, 6), (1, 27, 1), (0, 27, 0), (-1, 27, 0), (-54, 27, 0), (7, 1, 7),
    (2147483647, 2, 1073741824), (None, 27, None), (None, 0, None), (5, None, None), (-5, None, 0),
]


def _frame(spark, rows):
    return spark.createDataFrame(rows, "need int, capacity int")


def test_cases(spark):
    out = round_to_boxes(_frame(spark, [(n, c) for n, c, _ in CASES]), "need", "capacity").collect()
    got = {(r["need"], r["capacity"]): r["boxes"] for r in out}
    assert got == {(n, c): b for n, c, b in CASES}


@pytest.mark.parametrize("need,capacity", [(5, 0), (-5, 0), (10, -3)])
def test_bad_capacity_fails(spark, need, capacity):
    with pytest.raises(PySparkException):
        round_to_boxes(_frame(spark, [(need, capacity)]), "need", "capacity").collect()


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 2_000_000_000), st.integers(1, 500)), min_size=1, max_size=30))
def test_boxes_cover_need_tightly(spark, rows):
    out = round_to_boxes(_frame(spark, rows), "need", "capacity").collect()
    for r in out:
        assert (r["boxes"] - 1) * r["capacity"] < r["need"] <= r["boxes"] * r["capacity"]


def test_more_stock_never_more_boxes(spark):
    rows = [(d - s, c) for d in range(0, 60, 7) for s in range(0, 60, 5) for c in (1, 7, 27)]
    out = round_to_boxes(_frame(spark, rows), "need", "capacity").collect()
    boxes = {(r["need"], r["capacity"]): r["boxes"] for r in out}
    for (need, cap), b in boxes.items():
        if (need - 5, cap) in boxes:
            assert boxes[(need - 5, cap)] <= b
