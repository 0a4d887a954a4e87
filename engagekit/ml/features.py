"""Training rows for the price and retention models.

Features come in two forms: ``array<double>`` columns (portable, easy to check and
store), and sparse vectors for the models, which hold one entry per category column
however many categories there are. Both have the same values in the same order. Category
dictionaries come from ``operators.encoding.frequency_dictionary`` and are saved
with the models, so scoring encodes new rows exactly as training did.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.functions.columns import label_above, null_to_zero, ratio
from engagekit.operators.encoding import dictionary_sizes, index_columns, one_hot

PRICE_NUMERIC = ("bedrooms", "bathrooms", "sqft_living", "above_share", "floors")
PRICE_CATEGORIES = ("condition", "grade", "zipcode", "waterfront")

RETENTION_CATEGORIES = ("payment_method_type", "country", "rebill_period_in_months")
RETENTION_COUNTS = ("firstSub", "all_time_views", "last_month_views")


def sparse_features(rows: DataFrame, dictionary: DataFrame, numbers: Sequence[str], categories: Sequence[str],
                    numbers_first: bool = True, out: str = "vec") -> DataFrame:
    """Add ``out``: the numeric columns and one slot per category but the last of each column.

    The last and unseen categories have no slot filled. Columns with fewer than two
    categories have no slots.
    """
    sizes = dictionary_sizes(dictionary)
    used = [c for c in categories if sizes.get(c, 0) > 1]
    indexed = index_columns(rows, dictionary, {c: f"{c}__idx" for c in used}, sizes)
    # The number of categories travels with the column, so the encoder needs no pass over the rows.
    known = {f"{c}__idx": F.coalesce(f"{c}__idx", F.lit(sizes[c] - 1.0)).alias(
        f"{c}__idx", metadata={"ml_attr": {"type": "nominal", "num_vals": sizes[c]}}) for c in used}
    indexed = indexed.select(*[known.get(c, F.col(c)) for c in indexed.columns],
                             *[F.col(c).cast("double").alias(f"{c}__num") for c in numbers])
    slots = [f"{c}__hot" for c in used]
    if used:
        indexed = OneHotEncoder(inputCols=[*known], outputCols=slots).fit(indexed).transform(indexed)
    inputs = [f"{c}__num" for c in numbers]
    ordered = [*inputs, *slots] if numbers_first else [*slots, *inputs]
    return VectorAssembler(inputCols=ordered, outputCol=out).transform(indexed).drop(*known, *slots, *inputs)


def price_vectors(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``vec``: the values of ``price_features`` as a sparse vector."""
    return sparse_features(rows, dictionary, PRICE_NUMERIC, PRICE_CATEGORIES)


def price_rows(houses: DataFrame, require_price: bool = True) -> DataFrame:
    """Sales usable for the price model: a positive living area (and a price)."""
    rows = houses.where(F.col("sqft_living") > 0)
    if require_price:
        rows = rows.where(F.col("price").isNotNull())
    return rows.withColumn("above_share", ratio("sqft_above", "sqft_living"))


def price_features(rows: DataFrame, dictionary: DataFrame,
                   sizes: dict[str, int] | None = None) -> DataFrame:
    """Add ``features``: the numeric columns, then one-hot slots per category column."""
    sizes = sizes if sizes is not None else dictionary_sizes(dictionary)
    indexed = index_columns(rows, dictionary, {c: f"{c}__idx" for c in PRICE_CATEGORIES}, sizes)
    numeric = F.array(*[F.col(c).cast("double") for c in PRICE_NUMERIC])
    hot = [one_hot(f"{c}__idx", sizes.get(c, 0)) for c in PRICE_CATEGORIES]
    return (indexed.withColumn("features", F.concat(numeric, *hot))
            .drop(*[f"{c}__idx" for c in PRICE_CATEGORIES]))


def retention_rows(months: DataFrame) -> DataFrame:
    """Active subscriber months (is_cancelled false) with the 0/1 next-month label."""
    return (months.where(F.col("is_cancelled") == F.lit(False))
            .withColumn("label", label_above("next_month_views", 0)))


def retention_vectors(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``vec``: the values of ``retention_features`` as a sparse vector."""
    filled = rows.withColumns({c: null_to_zero(c) for c in RETENTION_COUNTS})
    return sparse_features(filled, dictionary, RETENTION_COUNTS, RETENTION_CATEGORIES, numbers_first=False)


def retention_features(rows: DataFrame, dictionary: DataFrame,
                       sizes: dict[str, int] | None = None) -> DataFrame:
    """Add ``features``: one-hot payment, country and rebill period, then the filled counts."""
    sizes = sizes if sizes is not None else dictionary_sizes(dictionary)
    indexed = index_columns(rows, dictionary, {c: f"{c}__idx" for c in RETENTION_CATEGORIES}, sizes)
    hot = [one_hot(f"{c}__idx", sizes.get(c, 0)) for c in RETENTION_CATEGORIES]
    counts = F.array(*[null_to_zero(c).cast("double") for c in RETENTION_COUNTS])
    return (indexed.withColumn("features", F.concat(*hot, counts))
            .drop(*[f"{c}__idx" for c in RETENTION_CATEGORIES]))
