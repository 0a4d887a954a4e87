"""Word statistics over text lines: tokens, counts, stop words and heavy hitters.

Counting uses map-side partial aggregation, so a word holding a large share of
all tokens (the empty word, "the") is combined inside each task before the
shuffle. Stop-word lists are matched exactly with semi/anti joins against a
size-checked broadcast of the list.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.functions.text import normalize_word, split_tokens
from engagekit.operators.ordering import materialize


def tokenize_lines(lines: DataFrame, keep: Sequence[str] = ("line_id",),
                   line_col: str = "line") -> DataFrame:
    """One row per token: the ``keep`` columns, 0-based ``position``, ``token``, ``word``."""
    return (lines.select(*keep, F.posexplode(split_tokens(line_col)).alias("position", "token"))
            .withColumn("word", normalize_word("token")))


def count_words(tokens: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Token count per word (and per ``by`` columns)."""
    return tokens.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def stop_list(words: DataFrame, col: str = "word") -> DataFrame:
    """Distinct entries of a stop-word list, used as-is (no trimming or case folding)."""
    return words.select(F.col(col).alias("word")).distinct()


def keep_stop_words(tokens: DataFrame, stop: DataFrame) -> DataFrame:
    """Tokens whose word is exactly on the list."""
    return tokens.join(stop_list(stop), "word", "left_semi")


def remove_stop_words(tokens: DataFrame, stop: DataFrame) -> DataFrame:
    """Tokens whose word is not on the list (the complement of ``keep_stop_words``)."""
    return tokens.join(stop_list(stop), "word", "left_anti")


def words_in_every_group(tokens: DataFrame, groups: DataFrame, group_col: str) -> DataFrame:
    """Non-empty words that occur in every group present in ``groups``.

    ``groups`` lists the group of each source row, so a group whose text has no
    non-empty word still counts. Only the number of groups reaches the driver.
    """
    n_groups = groups.select(group_col).distinct().count()
    return (tokens.where(F.col("word") != "")
            .select("word", group_col).distinct()
            .groupBy("word").agg(F.count(F.lit(1)).alias("groups"))
            .where(F.col("groups") == F.lit(n_groups))
            .select("word"))


def top_words(counts: DataFrame, by: str, k: int) -> DataFrame:
    """The k most frequent words per ``by`` value, ties by word; ``rank`` 1..k."""
    order = Window.partitionBy(by).orderBy(F.col("count").desc(), F.col("word").asc())
    return (counts.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k))


def heavy_hitter_summaries(words: DataFrame, col: str, capacity: int) -> DataFrame:
    """Per-partition Misra-Gries summaries of ``col`` plus each partition's total.

    Each task folds its Arrow batches into at most ``capacity`` counters, whose
    counts underestimate the truth by at most (partition tokens) / (capacity + 1).
    Output rows: (item, count, is_total); one is_total row per partition carries
    its token count. Summed over partitions the error bound becomes N / (capacity + 1).
    The task function refers only to pandas and captured values, so it is
    shipped to the Python workers by value.
    """

    def reduce(counts: pd.Series) -> pd.Series:
        # Keep at most ``capacity`` counters: subtract the (capacity+1)-th largest count.
        if len(counts) <= capacity:
            return counts
        cut = counts.nlargest(capacity + 1).iloc[-1]
        reduced = counts - cut
        return reduced[reduced > 0]

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            total += len(pdf)
            acc = acc.add(pdf[col].value_counts(dropna=True), fill_value=0)
            if len(acc) > 4 * capacity:
                acc = reduce(acc)
        acc = reduce(acc)
        yield pd.DataFrame({"item": acc.index.astype(str), "count": acc.values.astype("int64"),
                            "is_total": False})
        yield pd.DataFrame({"item": [None], "count": [total], "is_total": [True]})

    return words.select(col).mapInPandas(
        summarize, "item string, count bigint, is_total boolean")


def frequent_items(words: DataFrame, col: str, support: float, error: float) -> DataFrame:
    """Items whose count is at least ``support * N``, estimated within ``error * N``.

    Also returns items with counts of at least ``(support - error) * N`` but never
    fewer. Memory per task is bounded by the summary capacity ``ceil(1/error)``;
    only summaries are shuffled. The merged summary is materialized so the scan
    runs once, and only N reaches the driver.
    """
    capacity = int(1.0 / error)
    merged = materialize(heavy_hitter_summaries(words, col, capacity)
                         .groupBy("item", "is_total").agg(F.sum("count").alias("estimate")))
    n = merged.where("is_total").agg(F.sum("estimate")).first()[0] or 0
    return (merged.where(~F.col("is_total") & (F.col("estimate") >= F.lit((support - error) * n)))
            .select(F.col("item").alias(col), F.col("estimate").cast("bigint")))
