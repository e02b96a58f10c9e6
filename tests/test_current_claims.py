"""Current versions with few columns, and steps that read rows once. The
claims are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cairn.operators.sampling import stratified_folds
from cairn.sources.claims import current_claims, latest_versions


@pytest.fixture
def records(spark):
    """Some claims come twice in one file with different values."""
    draw = random.Random(3)
    rows = [(draw.randrange(60), draw.choice([None, "A", "B"]), draw.choice([None, 1.0, 2.0]), draw.choice([None, "x", "y"]), draw.randrange(2), draw.choice("fg"))
            for _ in range(200)]
    frame = spark.createDataFrame(rows, "claim_id long, county string, wage double, carrier_name string, day int, source_file string")
    loaded = F.date_add(F.lit("2024-01-01").cast("date"), "day").cast("timestamp_ntz")
    return frame.select("claim_id", "county", "wage", "carrier_name", loaded.alias("loaded_at"), "source_file")


@pytest.mark.parametrize("columns", [["claim_id"], ["claim_id", "wage"], ["carrier_name", "county"]])
def test_few_columns_are_those_of_the_current_version(records, columns):
    found = sorted(map(repr, current_claims(records, columns).collect()))
    assert found == sorted(map(repr, latest_versions(records).select(*columns).collect()))


def test_columns_that_nobody_asks_for_are_not_moved(records):
    clear = records.dropDuplicates(["claim_id"])
    plan = current_claims(clear.localCheckpoint(), ["claim_id", "wage"])._jdf.queryExecution().optimizedPlan().toString()
    aggregate = plan[:plan.index("LogicalRDD")]
    assert "wage" in aggregate and "carrier_name" not in aggregate


def test_rows_dealt_into_folds_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = spark.range(100).select(F.col("id").alias("key"), (F.col("id") % 3).alias("label")).mapInArrow(count, "key long, label long")
    folds = stratified_folds(rows, "key", "label", 5).groupBy("fold").count().collect()
    assert len(folds) == 5 and computed.value == 100
