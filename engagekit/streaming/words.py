"""Running word counts over subtitle lines as they land."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.operators.words import count_words, tokenize_lines
from engagekit.sources import buckets
from engagekit.streaming import batch_step, read_landing, start

LINE_SCHEMA = "line_id bigint, course_id bigint, file_name string, line string"


def word_count_stream(spark: SparkSession, landing: str, root: str, checkpoint: str,
                      trigger: Mapping[str, object] | None = None,
                      max_files_per_trigger: int | None = None):
    """Word counts kept in streaming state (one entry per distinct word).

    After each batch the words whose counts changed replace their rows in the published
    count table, in the word buckets they touch; a replayed batch is skipped, so a restart
    neither loses nor double-counts lines. A new checkpoint counts all landed lines again.
    """
    lines = read_landing(spark, landing, LINE_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    counts = count_words(tokenize_lines(lines, keep=()))

    def publish(batch: DataFrame, epoch: int) -> None:
        buckets.merge(spark, root, batch.select("word", "count"), ["word"], batch_step(batch, epoch), lambda old, new: (
            new if old is None else old.select("word", "count").join(new, "word", "left_anti").unionByName(new)))

    return start(counts.writeStream.outputMode("update").foreachBatch(publish), checkpoint, trigger)


def current_counts(spark: SparkSession, root: str) -> DataFrame:
    """The published count of every word."""
    return buckets.read(spark, root).select("word", F.col("count").cast("bigint"))
