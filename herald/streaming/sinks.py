"""Idempotent per-micro-batch outputs for ``foreachBatch`` sinks.

Each micro-batch writes its result to a new folder
``<root>/<name>/batch_id=<n>/run=<id>``, which counts once it holds
``_SUCCESS``. Spark re-runs a micro-batch after a failure with the same id and
the same input; results that are already complete are then left alone, and the
others are written again beside the incomplete folder, which no reader uses.
Output is neither lost nor repeated across a restart, and nothing is deleted.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from herald.sources.tables import matching_paths


class BatchOutputs:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def complete(self, name: str, batch_id: int | None = None) -> dict[int, str]:
        """The folder with the complete result of each micro-batch, or of the given one."""
        chosen = "*" if batch_id is None else batch_id
        marks = matching_paths(self.spark, os.path.join(self.root, name, f"batch_id={chosen}", "run=*", "_SUCCESS"))
        folders = sorted((os.path.dirname(mark) for mark in marks), reverse=True)
        return {int(re.search(r"/batch_id=(-?\d+)/run=[^/]*$", folder)[1]): folder for folder in folders}

    def committed(self, name: str, batch_id: int) -> bool:
        return bool(self.complete(name, batch_id))

    def write(self, df: DataFrame, name: str, batch_id: int) -> None:
        if not self.committed(name, batch_id):
            df.write.parquet(os.path.join(self.root, name, f"batch_id={batch_id}", f"run={uuid.uuid4().hex}"))

    def read(self, name: str, schema: StructType, after: int | None = None, before: int | None = None) -> DataFrame:
        """Everything written under ``name`` so far, with a ``batch_id`` column.

        ``after`` and ``before`` keep only the micro-batches strictly between them.
        """
        full = StructType(schema.fields + [StructField("batch_id", LongType())])
        folders = [folder for n, folder in self.complete(name).items()
                   if (after is None or n > after) and (before is None or n < before)]
        if not folders:
            return self.spark.createDataFrame([], full)
        rows = self.spark.read.schema(full).option("basePath", os.path.join(self.root, name)).parquet(*folders)
        return rows.select(*full.fieldNames())

    def read_batch(self, name: str, schema: StructType, batch_id: int) -> DataFrame:
        return self.read(name, schema, batch_id - 1, batch_id + 1).drop("batch_id")


def run_available(stream_df, handler, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now through ``handler`` and stop; restartable from ``checkpoint``."""
    query = (
        stream_df.writeStream.outputMode(output_mode).foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
