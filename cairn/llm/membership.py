"""Keeping rows out of a shuffle that a join would drop."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Places of the map that tasks hold, whatever the size of the tables. The
# more keys there are, the more rows pass that the join then drops.
PLACES = 1 << 22


def likely_members(df: DataFrame, keys: DataFrame, *columns: str) -> DataFrame:
    """The rows of ``df`` whose ``columns`` may occur in ``keys``: all that
    do, and few others while ``keys`` is small against the map."""
    place = F.xxhash64(*columns).bitwiseAND(F.lit(PLACES - 1))
    used = np.zeros(PLACES, bool)
    # Every place comes to the driver once at most.
    used[[r[0] for r in keys.select(place).distinct().toLocalIterator()]] = True
    places = df.sparkSession.sparkContext.broadcast(np.packbits(used))

    def known(at: pa.Array) -> pa.Array:
        i = at.to_numpy(zero_copy_only=False).astype(np.int64)
        return pa.array((places.value[i >> 3] >> (7 - (i & 7)).astype(np.uint8)) & 1 == 1)

    return df.where(F.arrow_udf(known, "boolean")(place))
