"""Streams over tables of many small files. The claims are made up for the
tests."""

from __future__ import annotations

import os

import pytest

from cairn.sources.tables import CLAIM_OUTCOME_SCHEMA, CLAIM_RECORD_SCHEMA
from cairn.streaming import claims_stream

STREAMS = [
    ("stream_claim_ingest", "claim_records", CLAIM_RECORD_SCHEMA),
    ("stream_outcome_class_counts", "claim_outcomes", CLAIM_OUTCOME_SCHEMA),
]


def _append(spark, folder: str, table: str, schema, ids: range) -> None:
    made = {"assembly_date": "'2021-03-0' || (1 + id % 2)", "claim_injury_type": "'2. NON-COMP'", "source_file": "'a.csv'",
            "loaded_at": "timestamp_ntz'2021-04-01'", "recorded_at": "timestamp_ntz'2021-04-01'", "claim_id": "id"}
    columns = [f"CAST({made.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema.fields]
    spark.range(ids.start, ids.stop, 1, 6).selectExpr(*columns).write.mode("append").parquet(os.path.join(folder, f"{table}.parquet"))


@pytest.mark.parametrize("name, table, schema", STREAMS)
def test_small_files_share_a_batch_and_new_ones_are_added(spark, tmp_path, name, table, schema):
    base, state = str(tmp_path / "base"), str(tmp_path / "state")
    _append(spark, base, table, schema, range(12))
    getattr(claims_stream, name)(spark, base, state).collect()
    assert len(list((tmp_path / "state" / "updates").glob("batch=*"))) == 1
    _append(spark, base, table, schema, range(8, 16))
    rows = getattr(claims_stream, name)(spark, base, state)
    found = sum(r["claims"] for r in rows.collect()) if "claims" in rows.columns else rows.count()
    assert found == 16
    assert len(list((tmp_path / "state" / "updates").glob("batch=*"))) == 2
