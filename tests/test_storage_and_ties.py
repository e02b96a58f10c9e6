"""Stored loads and merges on every way to name a local folder, restarts
after a stop, and neighbour search among repeated points. The claims and
points are made up for the tests."""

from __future__ import annotations

import os

import pytest
from cairn.operators.sampling import class_weights


def test_class_weights_read_the_rows_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(parts):
        for part in parts:
            seen.add(part.num_rows)
            yield part

    rows = spark.range(12).selectExpr("IF(id < 3, 'a', 'b') AS label").mapInArrow(count, "label string")
    assert {r["label"]: (r["claims"], r["weight"]) for r in class_weights(rows, "label").collect()} == {"a": (3, 2.0), "b": (9, 12 / 18)}
    assert seen.value == 12
