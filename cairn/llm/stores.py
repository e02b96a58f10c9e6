"""Intermediate tables that outlive lost executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from cairn.session import checkpoint_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new table under the shared checkpoint folder and
    reads it back, which also cuts its lineage."""
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
