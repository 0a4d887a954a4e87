"""Structured Streaming jobs.

Each job reads a folder where files land (``readStream`` with a fixed schema),
keeps its progress in a checkpoint folder, and writes through sinks that are
idempotent per micro-batch, so a restart neither loses nor repeats input.
``trigger`` is passed through: ``{"processingTime": "1 minute"}`` for a
long-running job, ``{"availableNow": True}`` to drain what has landed and stop.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_landing(spark: SparkSession, path: str, schema: str, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None,
                 options: Mapping[str, str] | None = None) -> DataFrame:
    """A stream of the rows of files landing below ``path``, oldest files first."""
    reader = (spark.readStream.format(fmt).schema(schema)
              .option("recursiveFileLookup", "true").options(**dict(options or {})))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def query_steps(batch: DataFrame) -> str:
    """What the steps of the running query begin with: the id that its checkpoint keeps."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") + "-"


def batch_step(batch: DataFrame, epoch: int) -> str:
    """A name for this batch that no other checkpoint gives to one of its own."""
    return f"{query_steps(batch)}{epoch}"


def start(writer, checkpoint: str, trigger: Mapping[str, object] | None):
    """Start a stream writer with its checkpoint and trigger."""
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**dict(trigger))
    return writer.start()
