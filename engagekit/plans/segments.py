"""App user segments: how far new snapshots have moved, and groups of similar users."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from engagekit.operators.ordering import materialize, running_totals
from engagekit.plans.models import latest_model_dir, new_model_dir, publish_model
from engagekit.plans.snapshots import SEGMENT_MODES
from engagekit.sources.tables import from_rows, load_table

MEASURES = ("session_count", "engagement_seconds", "ad_revenue_d7")
SEGMENTS = 5
# Starts of the clustering, of which the best one counts, and its passes at most.
STARTS, PASSES = 6, 100


def value_counts(before: DataFrame, after: DataFrame, columns: tuple[str, ...], kind: str) -> DataFrame:
    """(column_name, value, before, after): rows with each value of ``columns``, NULL included."""
    sides = [rows.select(*[F.col(c).cast(kind).alias(c) for c in columns]).unpivot([], list(columns), "column_name", "value")
             .withColumn("__old", F.lit(old)) for rows, old in ((before, 1), (after, 0))]
    return sides[0].union(sides[1]).groupBy("column_name", "value").agg(
        F.sum("__old").cast("bigint").alias("before"), F.sum(1 - F.col("__old")).cast("bigint").alias("after"))


def drift(before: DataFrame, after: DataFrame, modes: tuple[str, ...] = SEGMENT_MODES, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """How far each column has moved from ``before`` to ``after``, from 0 (not at all) to 1.

    Categories: half the sum of the differences in share of all values. Numbers: the largest
    difference between the shares of values up to any number. Rows are reduced to counts per
    value, and only these are put in order.
    """
    def share(part: Column | str, whole: str) -> Column:
        return F.try_divide(F.col(part) if isinstance(part, str) else part, F.col(whole))

    categories = value_counts(before, after, modes, "string")
    totals = categories.groupBy("column_name").agg(F.sum("before").alias("n_before"), F.sum("after").alias("n_after"))
    moved = categories.join(totals, "column_name").groupBy("column_name").agg(
        (F.sum(F.abs(share("before", "n_before") - share("after", "n_after"))) / 2).alias("drift"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull() & (F.col("before") == 0), share("after", "n_after"))),
                   F.when(F.max("n_after") > 0, 0.0)).alias("new_share"),
        *[F.coalesce(F.sum(F.when(F.col("value").isNull(), share(s, f"n_{s}"))), F.when(F.max(f"n_{s}") > 0, 0.0)).alias(f"null_{s}")
          for s in ("before", "after")])

    present = F.col("value").isNotNull() & ~F.isnan("value")
    numbers = materialize(value_counts(before, after, measures, "double").withColumn("present", present))
    sizes = numbers.groupBy("column_name").agg(*[F.sum(F.when(F.col("present"), F.col(s)).otherwise(0)).alias(f"n_{s}") for s in ("before", "after")],
                                               *[F.sum(s).alias(f"all_{s}") for s in ("before", "after")])
    ordered = running_totals(numbers.where("present"), ["column_name", "value"], {"so_far_before": "before", "so_far_after": "after"})
    starts = ordered.groupBy("column_name").agg(*[F.min(F.col(f"so_far_{s}") - F.col(s)).alias(f"start_{s}") for s in ("before", "after")])
    up_to = [share(F.col(f"so_far_{s}") - F.col(f"start_{s}"), f"n_{s}") for s in ("before", "after")]
    gaps = ordered.join(starts, "column_name").join(sizes, "column_name").groupBy("column_name").agg(F.max(F.abs(up_to[0] - up_to[1])).alias("drift"))
    measured = sizes.join(gaps, "column_name", "left").select(
        "column_name", "drift", F.lit(None).cast("double").alias("new_share"),
        *[(1 - share(f"n_{s}", f"all_{s}")).alias(f"null_{s}") for s in ("before", "after")])
    return moved.union(measured)


def segment_drift(spark: SparkSession, base: str) -> DataFrame:
    """How far the next batch of segment snapshots has moved from the present ones, column by column."""
    return drift(*[load_table(spark, base, t) for t in ("segment_snapshots", "segment_arrivals")])


SEGMENT_DRIFT_SQL = "WITH " + ", ".join(
    f"{side} AS (SELECT * FROM {table})" for side, table in (("b", "segment_snapshots"), ("a", "segment_arrivals"))) + " " + " UNION ALL ".join([
        f"""SELECT '{c}' AS column_name,
       (SELECT sum(abs(coalesce(x.s, 0) - coalesce(y.s, 0))) / 2
        FROM (SELECT {c} AS v, count(*) / (SELECT count(*) FROM b) AS s FROM b GROUP BY 1) x
        FULL JOIN (SELECT {c} AS v, count(*) / (SELECT count(*) FROM a) AS s FROM a GROUP BY 1) y ON x.v IS NOT DISTINCT FROM y.v) AS drift,
       (SELECT count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {c} FROM b WHERE {c} IS NOT NULL)) / count(*) FROM a) AS new_share,
       (SELECT count(*) FILTER (WHERE {c} IS NULL) / count(*) FROM b) AS null_before,
       (SELECT count(*) FILTER (WHERE {c} IS NULL) / count(*) FROM a) AS null_after""" for c in SEGMENT_MODES] + [
        f"""SELECT '{c}', (SELECT max(abs(p - q)) FROM (SELECT
          (sum(o) OVER w) / (sum(o) OVER ()) AS p, (sum(n) OVER w) / (sum(n) OVER ()) AS q
          FROM (SELECT v, count(*) FILTER (WHERE old) AS o, count(*) FILTER (WHERE NOT old) AS n
                FROM (SELECT CAST({c} AS DOUBLE) AS v, true AS old FROM b UNION ALL SELECT CAST({c} AS DOUBLE), false FROM a)
                WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY v) WINDOW w AS (ORDER BY v))), NULL,
       (SELECT count(*) FILTER (WHERE {c} IS NULL OR isnan(CAST({c} AS DOUBLE))) / count(*) FROM b),
       (SELECT count(*) FILTER (WHERE {c} IS NULL OR isnan(CAST({c} AS DOUBLE))) / count(*) FROM a)""" for c in MEASURES])


def positions(rows: DataFrame, scale: dict[str, tuple[float, float]] | None = None) -> tuple[DataFrame, dict[str, tuple[float, float]]]:
    """Add ``position``, the standardized logarithms of the measures; with the (mean, deviation) used for each."""
    def log(c: str) -> Column:
        return F.log1p(F.when((F.col(c) > 0) & (F.col(c) < float("inf")), F.col(c).cast("double")).otherwise(0.0))

    if scale is None:
        stats = rows.select(*[log(c).alias(c) for c in MEASURES]).agg(
            *[f(c).alias(f"{n}_{c}") for c in MEASURES for n, f in (("mean", F.avg), ("sd", F.stddev_pop))]).first()
        scale = {c: (stats[f"mean_{c}"] or 0.0, stats[f"sd_{c}"] or 0.0) for c in MEASURES}
    placed = {f"__{c}": (log(c) - scale[c][0]) / scale[c][1] if scale[c][1] > 1e-12 else F.lit(0.0) for c in MEASURES}
    return VectorAssembler(inputCols=[*placed], outputCol="position").transform(rows.withColumns(placed)).drop(*placed), scale


def fit_segments(spark: SparkSession, rows: DataFrame, path: str, segments: int = SEGMENTS) -> None:
    """Cluster ``rows`` by position and save the model, its scale and a report of the segments at ``path``.

    The best of several starts counts, and there are no more segments than positions. Segments are numbered from 1 by falling size.
    """
    placed, scale = positions(rows)
    placed = placed.persist(StorageLevel.MEMORY_AND_DISK)
    segments = placed.select("position").distinct().limit(segments).count()
    from_rows(spark, [(c, *s) for c, s in scale.items()], "measure string, mean double, deviation double").write.parquet(f"{path}/scale")
    models = [KMeans(k=segments, featuresCol="position", predictionCol="cluster", maxIter=PASSES, tol=1e-6, seed=s).fit(placed)
              for s in range(STARTS)] if segments > 1 else []
    if models:
        best = min(models, key=lambda m: m.summary.trainingCost)
        best.write().save(f"{path}/clusters")
    clustered = best.transform(placed) if models else placed.withColumn("cluster", F.lit(0))
    sizes = clustered.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("rows"), *[F.avg(F.when(~F.isnan(c), F.col(c))).alias(f"avg_{c}") for c in MEASURES]).collect()
    numbered = [(i, r.cluster, r.rows, *r[2:]) for i, r in enumerate(sorted(sizes, key=lambda r: (-r.rows, r.cluster)), 1)]
    from_rows(spark, numbered, "segment int, cluster int, rows bigint, " + ", ".join(f"avg_{c} double" for c in MEASURES)).write.parquet(f"{path}/report")
    placed.unpersist()


def assign_segments(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Add ``segment`` to snapshots, old or new, from the segments saved at ``path``."""
    scale = {r.measure: (r["mean"], r.deviation) for r in spark.read.parquet(f"{path}/scale").collect()}
    numbers = spark.read.parquet(f"{path}/report").select("cluster", "segment")
    if numbers.count() == 1:
        return rows.withColumn("segment", F.lit(1))
    return KMeansModel.load(f"{path}/clusters").transform(positions(rows, scale)[0]).join(numbers, "cluster").drop("cluster", "position")


def user_segments(spark: SparkSession, base: str) -> DataFrame:
    """App users in five segments of similar use and revenue; the fitted segments are saved."""
    rows = materialize(load_table(spark, base, "segment_snapshots").distinct().select("user_pseudo_id", "app_id", "snapshot_date", *MEASURES))
    path = new_model_dir(spark, "user_segments", base)
    if rows.isEmpty():
        return rows.withColumn("segment", F.lit(None).cast("int"))
    fit_segments(spark, rows, path)
    publish_model(spark, path)
    return assign_segments(spark, rows, path)


def user_segment_report(spark: SparkSession, base: str) -> DataFrame:
    """Size and average values of each newly fitted segment."""
    user_segments(spark, base)
    return spark.read.parquet(f"{latest_model_dir(spark, 'user_segments', base)}/report").drop("cluster")
