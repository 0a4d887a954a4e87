from collections import Counter

import pytest
from pyspark.sql import functions as F

from engagekit.llm.sharding import balanced_shards


@pytest.mark.parametrize("n,hot", [(0, 0), (3, 0), (200, 0), (207, 70)])
def test_even_shards_keep_links_together(spark, n, hot):
    # The first `hot` rows share one hub, later ones come in pairs, every fifth has no link.
    hub = F.when(F.col("spread") < hot, 0).when(F.col("spread") % 5 == 4, None).otherwise(F.floor(F.col("spread") / 2) + 1)
    rows = spark.range(n).withColumnRenamed("id", "spread").withColumn("hub", hub.cast("long"))
    placed = balanced_shards(rows, shards=8).collect()
    assert sorted(r.spread for r in placed) == list(range(n))
    sizes = Counter(r.shard for r in placed)
    assert all(0 <= s < 8 for s in sizes)
    assert not n or max(sizes.values()) - min(sizes.get(s, 0) for s in range(8)) <= 1
    assert {(r.shard, r.slot) for r in placed} == {(s, i) for s in sizes for i in range(sizes[s])}
    homes = {}
    for r in placed:
        if r.hub:
            homes.setdefault(r.hub, set()).add(r.shard)
    if n > 3:  # three rows take a shard each, linked or not
        assert sum(len(h) > 1 for h in homes.values()) <= 0.1 * len(homes)


def test_a_common_text_leaves_other_groups_whole(spark):
    # A third of the rows share one hub, a quarter come in groups of five, the others have no link.
    n, hot, shards = 12_000, 4_000, 12
    hub = F.when(F.col("spread") < hot, 0).when(F.col("spread") < hot + 3_000, F.floor(F.col("spread") / 5) + 1)
    rows = spark.range(n).withColumnRenamed("id", "spread").withColumn("hub", hub.cast("long"))
    homes = {}
    for r in balanced_shards(rows, shards=shards).where("hub is not null").collect():
        homes.setdefault(r.hub, set()).add(r.shard)
    assert len(homes.pop(0)) == 4
    assert len(homes) == 600 and all(len(h) == 1 for h in homes.values())


def test_repeated_rows_keep_their_own_slots(spark):
    rows = spark.createDataFrame([(1, 7)] * 9 + [(None, None)] * 4, "spread long, hub long")
    placed = balanced_shards(rows, shards=4).collect()
    assert len({(r.shard, r.slot) for r in placed}) == 13
