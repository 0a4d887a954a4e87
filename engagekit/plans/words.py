"""Subtitle word jobs: tokens, counts, boring words, keywords and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.operators import words as W
from engagekit.session import new_run_dir
from engagekit.sources.sinks import read_pairs_text, write_pairs
from engagekit.sources.tables import load_table, read_lines

# Heavy hitters: report words with at least this share of all tokens ...
FREQUENT_SUPPORT = 0.001
# ... estimating each count within this share of all tokens.
FREQUENT_ERROR = 0.0005
# Approximate vocabulary: relative standard deviation of the HyperLogLog++ sketch.
VOCABULARY_RSD = 0.02
# Keywords reported per course.
KEYWORDS_PER_COURSE = 10


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "subtitle_lines")


def _boring(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "boring_words")


def subtitle_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Every subtitle line split into positioned tokens and normalized words."""
    return W.tokenize_lines(_lines(spark, base)).select("line_id", "position", "token", "word")


_TOKENS_SQL = """
WITH l AS (
  SELECT line_id, course_id,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM subtitle_lines),
t AS (
  SELECT line_id, course_id, CAST(p - 1 AS INTEGER) AS position, token,
         lower(regexp_replace(token, '[^A-Za-z]', '', 'g')) AS word
  FROM l, unnest(toks) WITH ORDINALITY AS u(token, p))
"""

SUBTITLE_TOKENS_SQL = _TOKENS_SQL + "SELECT line_id, position, token, word FROM t"


def count_and_write_words(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Count the words of ``lines`` (column ``line``) and write '(word,count)'
    lines sorted by word to the new folder ``out_dir``; returns the written pairs."""
    counts = W.count_words(W.tokenize_lines(lines, keep=()))
    write_pairs(counts.orderBy("word"), "word", "count", out_dir)
    return read_pairs_text(spark, out_dir, "word", "count").orderBy("word")


def word_count_files(spark: SparkSession, text_path: str, out_dir: str) -> DataFrame:
    """Word count over plain text files (one line per row; globs allowed)."""
    return count_and_write_words(spark, read_lines(spark, text_path), out_dir)


def word_count(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Word counts over all subtitle lines, written as '(word,count)' lines sorted by word.

    The output folder must not exist. The result is the written text read back.
    """
    out_dir = out_dir or new_run_dir(spark, "word_count")
    return count_and_write_words(spark, _lines(spark, base).select("line"), out_dir)


WORD_COUNT_SQL = _TOKENS_SQL + "SELECT word, count(*) AS count FROM t GROUP BY word"


def keep_boring_words(spark: SparkSession, base: str) -> DataFrame:
    """Subtitle tokens whose word is exactly on the boring-word list."""
    return W.keep_stop_words(subtitle_tokens(spark, base), _boring(spark, base)).select(
        "line_id", "position", "word")


KEEP_BORING_WORDS_SQL = _TOKENS_SQL + """
SELECT line_id, position, word FROM t WHERE word IN (SELECT word FROM boring_words)
"""


def remove_boring_words(spark: SparkSession, base: str) -> DataFrame:
    """Subtitle tokens whose word is not on the boring-word list."""
    return W.remove_stop_words(subtitle_tokens(spark, base), _boring(spark, base)).select(
        "line_id", "position", "word")


REMOVE_BORING_WORDS_SQL = _TOKENS_SQL + """
SELECT line_id, position, word FROM t WHERE word NOT IN (SELECT word FROM boring_words)
"""


def derived_boring_words(spark: SparkSession, base: str) -> DataFrame:
    """Words found in the subtitles of every course that has subtitles."""
    lines = _lines(spark, base)
    tokens = W.tokenize_lines(lines, keep=("course_id",))
    return W.words_in_every_group(tokens, lines, "course_id")


DERIVED_BORING_WORDS_SQL = _TOKENS_SQL + """
SELECT word FROM t WHERE word <> ''
GROUP BY word
HAVING count(DISTINCT course_id) = (SELECT count(DISTINCT course_id) FROM subtitle_lines)
"""


def course_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per course, counts of its non-empty subtitle words not on the boring list."""
    tokens = W.tokenize_lines(_lines(spark, base), keep=("course_id",))
    meaningful = W.remove_stop_words(tokens.where(F.col("word") != ""), _boring(spark, base))
    return W.count_words(meaningful, by=("course_id",))


COURSE_WORD_COUNTS_SQL = _TOKENS_SQL + """
SELECT course_id, word, count(*) AS count FROM t
WHERE word <> '' AND word NOT IN (SELECT word FROM boring_words)
GROUP BY course_id, word
"""


def course_keywords(spark: SparkSession, base: str) -> DataFrame:
    """The ten most frequent meaningful words of each course."""
    return W.top_words(course_word_counts(spark, base), "course_id", KEYWORDS_PER_COURSE).select(
        "course_id", "rank", "word", "count")


COURSE_KEYWORDS_SQL = """
WITH c AS (""" + COURSE_WORD_COUNTS_SQL + """),
r AS (SELECT course_id, CAST(row_number() OVER (PARTITION BY course_id
                                                 ORDER BY count DESC, word ASC) AS INTEGER) AS rank,
             word, count FROM c)
SELECT course_id, rank, word, count FROM r WHERE rank <= 10
"""


def frequent_words_approx(spark: SparkSession, base: str) -> DataFrame:
    """Heavy-hitter words over all subtitles from mergeable Misra-Gries summaries."""
    words = W.tokenize_lines(_lines(spark, base), keep=()).select("word")
    return W.frequent_items(words, "word", FREQUENT_SUPPORT, FREQUENT_ERROR).select(
        "word", "estimate")


def course_vocabulary_approx(spark: SparkSession, base: str) -> DataFrame:
    """Distinct non-empty words per course from HyperLogLog++ sketches."""
    tokens = W.tokenize_lines(_lines(spark, base), keep=("course_id",))
    return (tokens.where(F.col("word") != "").groupBy("course_id")
            .agg(F.approx_count_distinct("word", VOCABULARY_RSD).alias("distinct_words")))
