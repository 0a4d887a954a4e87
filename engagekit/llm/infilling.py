"""Fill-in-the-middle training texts.

A text is cut into units, a word with the white space before it, and the units into a
prefix, a middle and a suffix. A share of the texts is then rearranged so that a model that
reads from left to right learns to write the middle last. Whole Arrow columns are cut, dealt
out and joined again; no step looks at one row or one unit at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm.text import text_chunks

SEED = 42
# Percent of the texts that are rearranged, and percent of those with the suffix first.
REARRANGED, SUFFIX_FIRST = 50, 80
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = "<[PSM]>"
# Bytes are matched one by one: white space is ASCII, and no UTF-8 text holds the byte 0xFF.
UNIT = rb"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+)"
CUT = b"\xff"


def cut_units(texts: pa.Array) -> pa.ListArray:
    """The units of each text in bytes; a text that ends in white space has that as its last
    unit. An empty text gives one empty unit, other texts may end in one."""
    marked = pc.replace_substring_regex(texts.cast(pa.binary()), pattern=UNIT, replacement=rb"\1" + CUT)
    return pc.split_pattern(marked, pattern=CUT)


def running_count(chosen: pa.Array) -> pa.Array:
    """How many are chosen before each position, and in all."""
    zero = pa.array([0], pa.int64())
    return pa.concat_arrays([zero, pc.cumulative_sum(chosen.cast(pa.int64()))])


def rearrange(texts: pa.Array, first: pa.Array, second: pa.Array, form: pa.Array) -> pa.RecordBatch:
    """Cut each text after the smaller and after the larger of ``first`` and ``second``, both
    taken modulo its number of units and one, and write it in its ``form``."""
    lists = cut_units(texts)
    units, parents, offsets = pc.list_flatten(lists), pc.list_parent_indices(lists), lists.offsets
    offsets = pc.subtract(offsets, offsets[0])
    filled = pc.greater(pc.binary_length(units), 0)
    before = running_count(filled)
    starts = pc.take(before, offsets)
    n = pc.subtract(starts[1:], starts[:-1])
    ordinals = pc.subtract(before[:-1], pc.take(starts, parents))

    def place(draw: pa.Array) -> pa.Array:
        choices = pc.add(n, 1)
        return pc.subtract(draw, pc.multiply(pc.divide(draw, choices), choices))

    def join(chosen: pa.Array) -> pa.Array:
        edges = pc.take(running_count(chosen), offsets).cast(pa.int32())
        return pc.binary_join(pa.ListArray.from_arrays(edges, pc.filter(units, chosen)), b"").cast(pa.string())

    a, b = place(first), place(second)
    low, high = (pc.take(f(a, b), parents) for f in (pc.min_element_wise, pc.max_element_wise))
    in_prefix, in_suffix = pc.less(ordinals, low), pc.greater_equal(ordinals, high)
    prefix, suffix, middle = join(in_prefix), join(in_suffix), join(pc.invert(pc.or_(in_prefix, in_suffix)))
    suffix_first = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
    prefix_first = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
    plain = pc.equal(form, "plain")
    none = pa.scalar(None, pa.int64())
    return pa.RecordBatch.from_arrays(
        [n, pc.if_else(plain, texts, pc.if_else(pc.equal(form, "spm"), suffix_first, prefix_first)),
         *[pc.if_else(plain, none, pc.utf8_length(part).cast(pa.int64())) for part in (prefix, middle)]],
        ["n", "output", "prefix_chars", "middle_chars"])


def fill_in_middle(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n (its units), form, output, prefix_chars and middle_chars.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain``, the unchanged text. The SHA-256 of the seed and the doc_id decides form and
    cuts, so they never depend on partitions or order, and repeated rows come out equal.
    A null text counts as empty; empty texts and texts that hold one of the marks stay plain,
    and so do rows without a doc_id. Other columns are ignored; no rows give no rows.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    first, second, share, order = (F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25))
    text = F.coalesce("text", F.lit(""))
    rearranged = (text != "") & ~text.rlike(MARKS) & (share % 100 < REARRANGED)
    form = F.when(rearranged, F.when(order % 100 < SUFFIX_FIRST, "spm").otherwise("psm")).otherwise("plain")
    rows = docs.select("doc_id", text.alias("text"), form.alias("form"), F.coalesce(first, F.lit(0)).alias("first"),
                       F.coalesce(second, F.lit(0)).alias("second"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            out = rearrange(*(batch.column(c) for c in ("text", "first", "second", "form")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("form"), *out.columns],
                                             ["doc_id", "form", *out.schema.names])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(write, f"doc_id {doc_id}, form string, n long, output string, prefix_chars long, middle_chars long")


def restored_text(output: str, form: str) -> Column:
    """The text that an ``output`` column of a given ``form`` column was made from."""
    parts = F.split(F.col(output), MARKS)
    return (F.when(F.col(form) == "plain", F.col(output))
            .when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))


def infilled_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents with their form, their cuts, and digests of the output and of the text restored from it."""
    rows = fill_in_middle(spark.read.parquet(f"{base}/documents.parquet"))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored_text("output", "form"), 256).alias("restored_sha256"))
