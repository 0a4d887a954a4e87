"""Dealing documents to shards of equal size while linked documents stay together.

Documents with the same text share a hub. Hubs that fill a tenth of a shard or more are
placed first, in as few shards as they need. Balanced label propagation moves the others:
every round the documents of a hub vote for the shard with room left that holds most of
them, and all follow as far as its quota allows. Documents without links then fill the
gaps, so shard counts end at most one apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagekit.operators.ordering import materialize, positions

SHARDS = 40
ROUNDS = 5


def _share(*cols: Column) -> Column:
    """A repeatable number in [0, 1) from ``cols``."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 20)) / F.lit(1 << 20)


def pack(hubs: dict[int, int], room: list[int]) -> list[tuple[int, int]]:
    """(end, shard) of each stretch of the rows of ``hubs`` (rows by hub), in the order of the
    hubs. Large hubs come first; one is split only where no shard has room for what is left
    of it. ``room`` is reduced by what the hubs take."""
    homes: dict[int, list[tuple[int, int]]] = {}
    for hub, left in sorted(hubs.items(), key=lambda h: (-h[1], h[0])):
        while left:
            fitting = [s for s, free in enumerate(room) if free >= left]
            shard = min(fitting, key=room.__getitem__) if fitting else max(range(len(room)), key=room.__getitem__)
            taken = min(left, room[shard]) if room[shard] > 0 else left
            homes.setdefault(hub, []).append((taken, shard))
            room[shard] -= taken
            left -= taken
    ends, end = [], 0
    for hub in sorted(homes):
        for taken, shard in homes[hub]:
            end += taken
            ends.append((end, shard))
    return ends


def propagate(linked: DataFrame, room: list[int], rounds: int) -> DataFrame:
    """(hub, home): the shard in which all rows of a hub of ``linked`` (hub, shard, ...) meet,
    null where none had room for them. ``room`` has the free places of each shard."""
    vote = F.struct("n", F.xxhash64("hub", "shard").alias("tie"), "shard")
    hubs = materialize(linked.groupBy("hub", "shard").agg(F.count("*").alias("n")).groupBy("hub").agg(
        F.sum("n").alias("rows"), F.sort_array(F.collect_list(vote), asc=False).alias("votes"))
        .withColumn("home", F.lit(None).cast("int")))
    free = room
    for turn in range(rounds):
        able = [s for s, places in enumerate(free) if places > 0]
        if not able:
            break
        shards = F.array(*map(F.lit, able))
        best = F.get(F.filter("votes", lambda v: F.array_contains(shards, v["shard"])), F.lit(0))["shard"]
        other = F.element_at(shards, (F.pmod(F.xxhash64("hub", F.lit(turn)), F.lit(len(able))) + 1).cast("int"))
        wishes = hubs.withColumn("target", F.when(F.col("home").isNull(), F.coalesce(best, other)))
        wanted = wishes.where("target is not null").groupBy("target").agg(
            F.sum("rows").alias("n"), F.sum(F.col("rows") * F.col("rows")).alias("squares")).collect()
        if not wanted:
            break
        # Where not all fit, so many are let in that three standard deviations more still do.
        chance = [0.0] * len(room)
        for r in wanted:
            spread = 3 * r.squares ** 0.5
            chance[r.target] = 1.0 if r.n <= free[r.target] else (
                ((spread ** 2 + 4 * r.n * free[r.target]) ** 0.5 - spread) / (2 * r.n)) ** 2
        accepted = _share("hub", F.lit(turn)) < F.element_at(F.array(*map(F.lit, chance)), F.col("target") + 1)
        hubs = materialize(wishes.withColumn("home", F.coalesce("home", F.when(accepted, F.col("target")))).drop("target"))
        held = {r.home: r.n for r in hubs.groupBy("home").agg(F.sum("rows").alias("n")).collect()}
        free = [places - held.get(s, 0) for s, places in enumerate(room)]
    return hubs.select("hub", "home")


def balanced_shards(rows: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    ``rows`` has ``hub``, shared by linked rows (null: no links), and ``spread``, a number
    that tells rows apart. Shard counts differ by one at most. A hub larger than a shard
    is split; repeated rows each take a slot; an empty table stays empty.
    """
    hubs = materialize(rows.where("hub is not null").groupBy("hub").agg(F.count("*").alias("n")).where("n > 1"))
    start = F.pmod(F.xxhash64("spread"), F.lit(shards)).cast("int")
    known = rows.withColumn("shard", start)
    total = rows.count()
    quota = total // shards
    room = [quota] * shards
    # There are at most a few hundred hubs of this size.
    large = {r.hub: r.n for r in hubs.where(F.col("n") > quota / 10).collect()}
    ends = pack(large, room)
    is_large = F.coalesce(F.col("hub").isin(list(large)), F.lit(False))
    small = known.where(~is_large).join(hubs.select("hub"), "hub", "left_semi")
    state = known.where(~is_large).join(propagate(small, room, rounds), "hub", "left").select(
        *rows.columns, F.coalesce("home", "shard").alias("shard"), F.col("home").isNotNull().alias("tied"))
    if large:
        stretch = F.size(F.filter(F.array(*[F.lit(end).cast("long") for end, _ in ends]), lambda end: end <= F.col("__place")))
        state = state.unionByName(positions(rows.where(is_large), ["hub", "spread"], "__place").select(
            *rows.columns, F.element_at(F.array(*[F.lit(s) for _, s in ends]), stretch + 1).alias("shard"), F.lit(True).alias("tied")))
    state = materialize(state)

    # Rank the rows of a shard, linked ones first, in buckets small enough for one task.
    buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    state = state.withColumn("bucket", F.pmod(F.xxhash64("spread", F.lit("rank")), F.lit(buckets)))
    counts = state.groupBy("shard", "tied", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy(F.desc("tied"), "bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("shard", "tied", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    own = Window.partitionBy("shard", "tied", "bucket").orderBy("spread")
    ranked = state.withColumn("local", F.row_number().over(own) - 1).join(earlier, ["shard", "tied", "bucket"])

    held = {r.shard: r.n for r in counts.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    have = [held.get(s, 0) for s in range(shards)]
    order = sorted(range(shards), key=lambda s: -have[s])
    quotas = [quota] * shards
    for s in order[:total % shards]:
        quotas[s] += 1
    extra, gap = 0, 0
    out_from, gap_from, gap_to = [], [], []
    for s in range(shards):
        out_from.append(extra)
        extra += max(0, have[s] - quotas[s])
        gap_from.append(gap)
        gap += max(0, quotas[s] - have[s])
        gap_to.append(gap)

    def of(values: list[int], shard: Column) -> Column:
        return F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), shard + 1)

    shard, rank = F.col("shard"), F.col("rank")
    moved = F.when(rank >= of(quotas, shard), of(out_from, shard) + rank - of(quotas, shard))
    goal = F.size(F.filter(F.array(*[F.lit(v).cast("long") for v in gap_to]), lambda end: end <= F.col("moved")))
    placed = (ranked.withColumn("rank", F.col("earlier") + F.col("local")).withColumn("moved", moved)
              .withColumn("goal", F.when(F.col("moved").isNotNull(), goal)))
    return placed.select(
        *rows.columns, F.coalesce("goal", "shard").cast("int").alias("shard"),
        F.when(F.col("goal").isNull(), rank).otherwise(
            of(have, F.col("goal")) + F.col("moved") - of(gap_from, F.col("goal"))).cast("long").alias("slot"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """All documents in 40 shards whose counts differ by one at most, equal texts together.

    Per document: doc_id, size (bytes of the text plus 16), text_crc32, law (``rows``),
    shard, slot, grown_shard (null: this law deals anew when a shard is added).
    """
    docs = spark.read.parquet(f"{base}/documents.parquet")
    rows = docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("hub"), F.col("doc_id").alias("spread"))
    return balanced_shards(materialize(rows)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
