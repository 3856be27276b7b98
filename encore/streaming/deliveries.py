"""First deliveries of topic records, by the offsets that each topic partition has delivered.

A record is known by topic, partition and offset. Offsets mostly follow each other, so those delivered are kept as
intervals, which merge as the gaps between them close: what is kept grows with the number of gaps, not of records. The
intervals are in Spark's own keyed state, under one key for each stretch of offsets. A batch reads and writes the
stretches it has records of, in parallel even where they belong to one partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

#: Offsets under one key.
STRETCH = 100_000


def not_within(offsets: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which offsets are in none of the intervals ``first[i]..last[i]``, which are in order and apart."""
    before = np.searchsorted(first, offsets, side="right") - 1
    return (before < 0) | (offsets > np.append(last, np.iinfo(np.int64).min)[before])


def merged(first: np.ndarray, last: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The intervals with ``offsets``, none of which they held; neighbours without a gap are one."""
    first, last = np.append(first, offsets), np.append(last, offsets)
    order = np.argsort(first)
    first, last = first[order], last[order]
    apart = first[1:] > last[:-1] + 1
    return first[np.append(True, apart)], last[np.append(apart, True)]


class _FirstDeliveries(StatefulProcessor):
    def init(self, handle: StatefulProcessorHandle) -> None:
        self._seen = handle.getValueState("seen", "first array<bigint>, last array<bigint>")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        first, last = (np.array(ends, dtype=np.int64) for ends in self._seen.get() or ([], []))
        for part in rows:
            part = part.drop_duplicates("offset")
            fresh = part[not_within(part["offset"].to_numpy(), first, last)]
            if len(fresh):
                first, last = merged(first, last, fresh["offset"].to_numpy())
                yield fresh.drop(columns="stretch")
        self._seen.update((first.tolist(), last.tolist()))

    def close(self) -> None:
        pass


def first_deliveries(records: DataFrame) -> DataFrame:
    """The stream ``records`` (with topic, partition and offset) without records delivered before."""
    stretches = records.withColumn("stretch", F.floor(F.col("offset") / STRETCH))
    return stretches.groupBy("topic", "partition", "stretch").transformWithStateInPandas(
        _FirstDeliveries(), records.schema, "Append", "None"
    )
