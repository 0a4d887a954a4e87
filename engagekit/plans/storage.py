"""Table input/output jobs: preview, selective reads, TSV export, appends and ingests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagekit.functions.columns import parse_period_code
from engagekit.operators.encoding import decode_index, frequency_dictionary, index_columns
from engagekit.operators.ingest import VIEW_SCHEMA, collapse_by_key, ingest_view_load, read_committed
from engagekit.plans.snapshots import PERIOD_CODES, SEGMENT_MODES
from engagekit.session import new_run_dir
from engagekit.sources import buckets, versioned
from engagekit.sources.appended import append_new, append_once, read_appended, replace_rows
from engagekit.sources.files import FILE_SCHEMA, digest, files_of, not_loaded, with_file
from engagekit.sources.named import NamedTable, refresh
from engagekit.sources.sinks import export_tsv, read_tsv_text
from engagekit.sources.tables import load_table, read_csv, read_selected, read_table, table_path

SUBSCRIBER_KEY = ("subscriber_id", "observation_date")
SUBSCRIBER_SCHEMA = (
    "subscriber_id bigint, observation_date date, is_cancelled boolean, payment_method_type string, "
    "country string, rebill_period_in_months int, firstSub int, all_time_views int, "
    "last_month_views int, next_month_views int")


def preview(spark: SparkSession, name: str, fmt: str = "parquet", n: int = 1,
            options: Mapping[str, str] | None = None, credentials_file: str | None = None) -> DataFrame:
    """The first ``n`` rows (in no set order) of a named table from any source."""
    return read_table(spark, name, fmt, options, credentials_file).limit(n)


def table_preview(spark: SparkSession, base: str) -> DataFrame:
    """One row of the course titles table."""
    return preview(spark, table_path(base, "course_titles"))


def table_read_selected(spark: SparkSession, base: str) -> DataFrame:
    """Trial id, country and watch time of the trials from GB, read selectively."""
    return read_selected(spark, table_path(base, "free_trials"),
                         ["trial_id", "country", "seconds_watched"], F.col("country") == F.lit("GB"))


TABLE_READ_SELECTED_SQL = """
SELECT trial_id, country, seconds_watched FROM free_trials WHERE country = 'GB'
"""


def dump_tsv(spark: SparkSession, df: DataFrame, out_dir: str) -> DataFrame:
    """Export ``df`` to a new folder as TSV and return the export read back as text."""
    export_tsv(df, out_dir)
    return read_tsv_text(spark, out_dir, df.columns)


def table_dump_tsv(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Course titles exported as tab-separated text, read back as strings."""
    out_dir = out_dir or new_run_dir(spark, "table_dump_tsv")
    return dump_tsv(spark, load_table(spark, base, "course_titles"), out_dir)


TABLE_DUMP_TSV_SQL = """
SELECT CAST(course_id AS VARCHAR) AS course_id, title FROM course_titles
"""


def table_append(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Segment snapshots appended to ``target`` exactly once; the target's rows.

    A rerun adds the rows that are new in the source since.
    """
    target = target or new_run_dir(spark, "table_append")
    source = table_path(base, "segment_snapshots")
    append_new(spark, read_table(spark, source), target, source)
    return read_appended(spark, target)


TABLE_APPEND_SQL = "SELECT * FROM segment_snapshots"


def table_refresh(spark: SparkSession, base: str, target: NamedTable | None = None) -> DataFrame:
    """The segment table by name: replaced by the current snapshots, then extended by the next batch.

    Without ``target`` a new Parquet table is filled.
    """
    current, arrivals = (NamedTable(table_path(base, t)) for t in ("segment_snapshots", "segment_arrivals"))
    return refresh(spark, current, arrivals, target or NamedTable(new_run_dir(spark, "table_refresh")))


TABLE_REFRESH_SQL = "SELECT * FROM segment_snapshots UNION ALL BY NAME SELECT * FROM segment_arrivals"


def encode_segments(segments: DataFrame, dictionary: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse period codes and replace the mode columns by their frequency index.

    NULL stays NULL. Returns (encoded rows, dictionary used); pass a saved
    dictionary to encode new rows with the indexes already in use.
    """
    if dictionary is None:
        dictionary = frequency_dictionary(segments, list(SEGMENT_MODES))
    parsed = {col: parse_period_code(col, letter) for col, letter in PERIOD_CODES}
    encoded = index_columns(segments, dictionary, {c: c for c in SEGMENT_MODES})
    return encoded.withColumns(parsed), dictionary


def segment_features_job(spark: SparkSession, source: str, target: str, fmt: str = "parquet",
                         options: Mapping[str, str] | None = None) -> DataFrame:
    """Read segments through ``fmt``, encode them and replace the training table.

    The dictionary is committed next to the table (``<target>_dictionaries``)
    for incremental encoding of later arrivals.
    """
    segments = read_table(spark, source, fmt, options)
    encoded, dictionary = encode_segments(segments)
    _commit_dictionary(spark, target, dictionary)
    replace_rows(spark, encoded, target)
    return read_appended(spark, target)


def _commit_dictionary(spark: SparkSession, target: str, dictionary: DataFrame) -> DataFrame:
    root = f"{target}_dictionaries"
    current = versioned.latest_version(spark, root)
    version = 0 if current is None else current + 1
    versioned.commit(spark, root, version, versioned.new_attempt(), dictionary)
    return versioned.read_version(spark, root, version)


def segment_features(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Segment snapshots as numeric training features (overwrites the training table)."""
    target = target or new_run_dir(spark, "segment_features")
    return segment_features_job(spark, table_path(base, "segment_snapshots"), target)


def append_segment_features(spark: SparkSession, new_rows: DataFrame, target: str,
                            load_id: str) -> DataFrame:
    """Encode newly arrived segments with the indexes in use and append them to the training table once.

    Values never seen before get new indexes after the existing ones (by falling
    frequency in the new rows), so no existing index changes meaning.
    """
    dictionary = versioned.read_latest(spark, f"{target}_dictionaries")
    fresh = frequency_dictionary(new_rows, list(SEGMENT_MODES)).join(
        dictionary.select("column_name", "label"), ["column_name", "label"], "left_anti")
    offsets = dictionary.groupBy("column_name").agg(F.count(F.lit(1)).alias("offset"))
    renumber = Window.partitionBy("column_name").orderBy(F.col("rows").desc(), F.col("label").asc())
    extended = (fresh.join(offsets, "column_name", "left")
                .select("column_name", "label",
                        (F.coalesce("offset", F.lit(0)) + F.row_number().over(renumber) - 1)
                        .cast("double").alias("index"), "rows"))
    full = _commit_dictionary(spark, target, dictionary.unionByName(extended))
    encoded, _ = encode_segments(new_rows, full)
    append_once(spark, encoded, target, load_id)
    return read_appended(spark, target)


def segment_features_incremental(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """The training table after the next batch of segments: earlier rows as they were, new ones encoded alike."""
    target = target or new_run_dir(spark, "segment_features_incremental")
    segment_features_job(spark, table_path(base, "segment_snapshots"), target)
    return append_segment_features(spark, load_table(spark, base, "segment_arrivals"), target, "segment_arrivals")


def segment_features_readable(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """The training table with its category indexes turned back into text, by the saved dictionary."""
    target = target or new_run_dir(spark, "segment_features_readable")
    rows = segment_features_job(spark, table_path(base, "segment_snapshots"), target)
    dictionary = versioned.read_latest(spark, f"{target}_dictionaries")
    for mode in SEGMENT_MODES:
        rows = decode_index(rows, dictionary, mode, mode, mode)
    return rows.select("user_pseudo_id", "app_id", "snapshot_date", *SEGMENT_MODES)


SEGMENT_FEATURES_READABLE_SQL = f"""
SELECT user_pseudo_id, app_id, snapshot_date, {', '.join(f'CAST({c} AS VARCHAR) AS {c}' for c in SEGMENT_MODES)}
FROM segment_snapshots
"""


def read_view_files(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Raw view files with the fixed view schema (CSV with a checked header, or Parquet)."""
    if fmt == "csv":
        return read_csv(spark, path, VIEW_SCHEMA, strict_header=True)
    return spark.read.format(fmt).schema(VIEW_SCHEMA).load(path)


def ingest_views(spark: SparkSession, raw: DataFrame, chapters: DataFrame, root: str) -> DataFrame:
    """Run one view-file load into ``root`` and return the clean table."""
    ingest_view_load(spark, raw, chapters, root)
    return read_committed(spark, root, "clean")


def view_files_ingest(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Clean views table from the raw view rows (quarantine and report beside it)."""
    root = root or new_run_dir(spark, "view_files_ingest")
    return ingest_views(spark, load_table(spark, base, "chapter_views"),
                        load_table(spark, base, "chapters"), root)


VIEW_FILES_INGEST_SQL = """
SELECT DISTINCT user_id, chapter_id, viewed_at, logged_at, source_file FROM chapter_views
WHERE chapter_id IN (SELECT chapter_id FROM chapters)
"""


def read_subscriber_exports(spark: SparkSession, path: str) -> DataFrame:
    """Monthly subscriber CSV exports with the fixed schema; a file whose header
    names differ from it is rejected."""
    return read_csv(spark, path, SUBSCRIBER_SCHEMA, strict_header=True)


def merge_subscriber_months(spark: SparkSession, exports: DataFrame, root: str, load_id: str | None = None) -> DataFrame:
    """Merge exports into the table at ``root``, one row per subscriber and month; returns its rows.

    ``exports`` is a table of export files as it was read; files merged before are skipped, and
    so is a ``load_id`` merged before. A key whose rows ever disagreed, in one export or
    several, has no row: all of them are quarantined.
    """
    target, done = f"{root}/table", buckets.merges(spark, f"{root}/table")
    known = None if done is None else spark.read.schema(f"{FILE_SCHEMA}, step string").parquet(f"{root}/files").join(
        done.select("step"), "step", "left_semi")
    rows = not_loaded(with_file(exports), known)
    if known is None or not rows.isEmpty():
        files = files_of(rows)
        step = load_id or digest(files)
        files.withColumn("step", F.lit(step)).write.mode("append").partitionBy("step").parquet(f"{root}/files")

        def combine(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
            months = batch if stored is None else batch.unionByName(stored.select(*batch.columns))
            good, conflicts = collapse_by_key(months, SUBSCRIBER_KEY)
            return good.withColumn("reason", F.lit(None).cast("string")).unionByName(conflicts)

        buckets.merge(spark, target, rows.select(*exports.columns), SUBSCRIBER_KEY, step, combine)
    return _stored_months(spark, root).where(F.col("reason").isNull()).drop("reason")


def _stored_months(spark: SparkSession, root: str) -> DataFrame:
    columns = [c.split()[0] for c in SUBSCRIBER_SCHEMA.split(", ")]
    rows = buckets.read(spark, f"{root}/table")
    rows = spark.createDataFrame([], f"{SUBSCRIBER_SCHEMA}, reason string") if rows is None else rows
    return rows.select(*columns, "reason")


def read_subscriber_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """All distinct rows of the keys whose rows disagree, with their reason."""
    return _stored_months(spark, root).where(F.col("reason").isNotNull())


def subscriber_months_ingest(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Subscriber months keyed by (subscriber, month), repeats collapsed, conflicts quarantined."""
    root = root or new_run_dir(spark, "subscriber_months_ingest")
    return merge_subscriber_months(spark, load_table(spark, base, "subscriber_months"), root)


SUBSCRIBER_MONTHS_INGEST_SQL = """
WITH d AS (SELECT DISTINCT * FROM subscriber_months),
k AS (SELECT subscriber_id, observation_date FROM d GROUP BY 1, 2 HAVING count(*) = 1)
SELECT d.* FROM d JOIN k USING (subscriber_id, observation_date)
"""


SEGMENT_FEATURES_SQL = "WITH " + ", ".join(
    f"""d{i} AS (SELECT label, CAST(row_number() OVER (ORDER BY n DESC, label ASC) - 1 AS DOUBLE) AS idx
          FROM (SELECT CAST({c} AS VARCHAR) AS label, count(*) AS n FROM segment_snapshots
                WHERE {c} IS NOT NULL GROUP BY 1) t)"""
    for i, c in enumerate(SEGMENT_MODES)) + """
SELECT s.user_pseudo_id, s.app_id, s.snapshot_date, """ + ", ".join(
    f"TRY_CAST(trim(replace(s.{col}, '{letter}', '')) AS FLOAT) AS {col}" for col, letter in PERIOD_CODES
) + ", " + ", ".join(f"d{i}.idx AS {c}" for i, c in enumerate(SEGMENT_MODES)) + """,
       s.session_count, s.engagement_seconds, s.ad_revenue_d7
FROM segment_snapshots s """ + " ".join(
    f"LEFT JOIN d{i} ON d{i}.label = CAST(s.{c} AS VARCHAR)" for i, c in enumerate(SEGMENT_MODES))
