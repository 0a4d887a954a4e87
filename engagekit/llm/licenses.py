"""License notices in documents, found by MinHash over overlapping windows of text.

Native Spark expressions do all the work. Windows hold twice as many shingles as the
largest notice of their class and start half a window apart, so every occurrence lies whole
in one. A notice as it stands has at least a quarter of the shingles of such a window, and one
with a fifth of them changed a similarity of 0.19 at least. With ``BANDS`` bands of one hash each
they share one with a chance of 99 and 96 %. Containment of the notice's shingles is then
computed exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WIDTH, PERCENT, BANDS = 5, 80, 16

# Usual notices of public licenses.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "MIT-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                      "and associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-free-software": "This program is free software: you can redistribute it and/or modify it under the terms of the "
                         "GNU General Public License as published by the Free Software Foundation",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
           "the following conditions are met",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
}


def shingles(text: Column | str) -> Column:
    """Hashes of the runs of ``WIDTH`` words in order; words are letters and digits in lower case."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")

    def runs(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (WIDTH - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, WIDTH)))

    # As the variable of an outer transform, the words are split once and not once per run.
    return F.transform(F.array(words), runs)[0]


def bands(grams: Column | str) -> Column:
    """The smallest of the hashes under each of ``BANDS`` orders, with the band's number."""

    def least(band: int) -> Column:
        return F.array_min(F.transform(grams, lambda gram: F.xxhash64(gram, F.lit(band))))

    return F.array(*[F.struct(F.lit(band).alias("band"), least(band).alias("least")) for band in range(BANDS)])


def license_notices(docs: DataFrame, notices: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, notice, containment, shingle): notices of which a document holds ``percent`` %
    of the shingles or more close together, with the first shingle of the window that holds most.

    ``notices`` (notice, text) is a short list that is sent to every task. Null, empty and
    unlicensed documents give no rows; equal rows of ``docs`` give one; other columns are ignored.
    """
    marks = notices.where("text is not null").select("notice", F.array_distinct(shingles("text")).alias("grams"))
    marks = marks.withColumn("reach", F.pow(2, F.ceil(F.log2(F.size("grams")))).cast("int"))
    known = marks.agg(F.array_distinct(F.flatten(F.collect_list("grams"))).alias("known"),
                      F.collect_set("reach").alias("reaches"))
    # Documents without a single shingle of any notice drop out before the windows are made.
    likely = (docs.where("text is not null").select("doc_id", shingles("text").alias("all"))
              .join(F.broadcast(known)).where(F.arrays_overlap("all", "known")))
    windows = (likely.select("doc_id", "all", F.explode("reaches").alias("reach"))
               .withColumn("shingle", F.explode(F.sequence(F.lit(1), F.size("all"), F.col("reach"))))
               .select("doc_id", "reach", "shingle", F.slice("all", F.col("shingle"), F.col("reach") * 2).alias("window")))
    signed = windows.withColumn("key", F.explode(bands("window")))
    keys = marks.select("notice", "grams", "reach", F.explode(bands("grams")).alias("key"))
    held = F.size(F.array_intersect("window", "grams")) / F.size("grams")
    return (signed.join(F.broadcast(keys), ["reach", "key"]).withColumn("containment", held)
            .where(F.col("containment") >= percent / 100).groupBy("doc_id", "notice")
            .agg(F.max(F.struct("containment", (-F.col("shingle")).alias("at"))).alias("best"))
            .select("doc_id", "notice", "best.containment", (-F.col("best.at") - 1).cast("long").alias("shingle")))


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """License notices in all documents."""
    notices = spark.createDataFrame(list(NOTICES.items()), "notice string, text string")
    return license_notices(spark.read.parquet(f"{base}/documents.parquet"), notices)
