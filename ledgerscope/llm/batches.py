"""Row-wise work on whole texts inside Spark tasks, in Arrow slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ledgerscope.llm.words import slices
from ledgerscope.plans.outputs import shared_folder
from ledgerscope.session import ship_code


def map_slices(rows: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | StructType, text: str = "text") -> DataFrame:
    """Apply function to slices of rows; no slice holds more than a few megabytes of text,
    save for a single longer text."""
    ship_code(rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                yield function(part)

    return rows.mapInArrow(run, schema)


def stored(rows: DataFrame) -> DataFrame:
    """The same rows, written once to the shared checkpoint folder; their lineage ends there."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()
