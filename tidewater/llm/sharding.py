"""Balanced shards: cuts at equal steps of a global running total of bytes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import saved
from tidewater.session import work_dir

#: A cut that falls inside a group of equal texts moves to the group's nearer end if that shifts at most this share of a shard.
GROUP_SHIFT = 0.005


def byte_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, size, text_crc32, shard (0 to ``shards`` - 1), slot (its place there, from 0).

    Documents are laid in one global order, by content hash and id, so equal
    texts are neighbours.  Each range partition totals its bytes; a running
    sum over these totals gives every document its global byte offset, and a
    document's middle byte decides its shard.  Sizes are UTF-8 bytes plus 1,
    so null and empty texts count 1 byte and no shard can starve.  Equal
    texts share a shard unless keeping them together would unbalance it.
    An empty table gives an empty result; ids may be null or repeat.
    """
    folder = work_dir(docs.sparkSession, "shards")
    text = F.col(text_col).cast("string")
    rows = docs.select(F.col(id_col).alias("id"), (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
                       F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("hash"))
    # A group of copies may be large: its ids order it, so range partitions split it too.
    order = ["hash", "id", "text_crc32"]
    ranged = saved(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), f"{folder}/ranged")

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    offsets = (ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
               .select("part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"), F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before")))
    within = Window.partitionBy("part").orderBy(*order)
    placed = saved(ranged.withColumn("upto", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0))).withColumn("nth", F.row_number().over(within))
                   .join(offsets, "part")
                   .select("id", "size", "text_crc32", "hash", (F.col("bytes_before") + F.col("upto")).alias("end"), (F.col("rows_before") + F.col("nth") - 1).alias("row")),
                   f"{folder}/placed")

    total = placed.agg(F.max("end")).first()[0] or 0
    targets = [total * k / shards for k in range(1, shards)]
    start = F.col("end") - F.col("size")
    # The groups under the cuts: at most one for each.
    under = placed.filter(reduce(lambda x, y: x | y, [(start < t) & (F.col("end") >= t) for t in targets], F.lit(False))).select("hash").distinct()
    spans = placed.join(F.broadcast(under), "hash").groupBy("hash").agg(F.min(start).alias("first"), F.max("end").alias("last")).collect()
    cuts = []
    for target in targets:
        ends = [edge for s in spans if s["first"] < target <= s["last"] for edge in (s["first"], s["last"])]
        nearest = min(ends, key=lambda e: abs(e - target), default=target)
        cuts.append(nearest if abs(nearest - target) <= GROUP_SHIFT * total / shards else target)
    middle = F.col("end") - F.col("size") / 2
    shard = reduce(lambda x, y: x + y, [(middle > c).cast("int") for c in cuts], F.lit(0))
    sharded = placed.withColumn("shard", shard)
    firsts = sharded.groupBy("shard").agg(F.min("row").alias("first_row"))  # one row per shard
    return (sharded.join(F.broadcast(firsts), "shard")
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot")))
