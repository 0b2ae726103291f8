"""Shards of nearly equal bytes that never separate equal texts.

Texts are put in the order of their hash and the order is cut into contiguous
shards. The cuts are minimax: a binary search finds the smallest capacity for
which packing the atomic groups in order needs no more shards than asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcurve.llm.rows import running_totals
from spendcurve.session import require_checkpoint_dir

# Atomic groups are the texts that share the first HASH_BITS bits of their hash.
# There are at most 2 ** HASH_BITS of them whatever the number of texts, so their
# sizes fit in one row; each holds about 1 / 2 ** HASH_BITS of the bytes, or all copies of a text.
HASH_BITS = 14

# The statements read one row: groups, an array of (id, size) in order, and total. Each takes what the one before found
# as a parameter, since Spark would compute a column of the same statement anew wherever a lambda uses it.

# The smallest capacity for which packing the groups in order needs no more than the given shards.
CAPACITY_SQL = """
SELECT aggregate(
  sequence(1, 63),
  named_struct('low', greatest(array_max(groups.size), total div :shards), 'high', total),
  (range, step) -> if(range.low >= range.high, range,
    element_at(transform(array((range.low + range.high) div 2), capacity ->
      if(aggregate(groups.size, named_struct('shards', 1, 'fill', 0L),
           (packed, size) -> if(packed.fill + size <= capacity,
             named_struct('shards', packed.shards, 'fill', packed.fill + size),
             named_struct('shards', packed.shards + 1, 'fill', size)),
           packed -> packed.shards <= :shards),
        named_struct('low', range.low, 'high', capacity),
        named_struct('low', capacity + 1, 'high', range.high))), 1)),
  range -> range.low) AS capacity
FROM {row}
"""

# Where each shard starts at the earliest, the last shard first, as bytes before it: packs the groups from the end.
EARLIEST_SQL = """
SELECT aggregate(
  reverse(groups.size),
  named_struct('before', total, 'fill', 0L, 'starts', cast(array() AS array<bigint>)),
  (packed, size) -> if(packed.fill + size <= :capacity,
    named_struct('before', packed.before - size, 'fill', packed.fill + size, 'starts', packed.starts),
    named_struct('before', packed.before - size, 'fill', size, 'starts', packed.starts || array(packed.before))),
  packed -> packed.starts) AS earliest
FROM {row}
"""

# The ids at which shards 1, 2, ... start. A shard closes when it is full, or when it has its fair part of what is left
# and the rest fits into the other shards.
STARTS_SQL = """
SELECT aggregate(
  groups,
  named_struct('before', 0L, 'fill', 0L, 'starts', cast(array() AS array<int>)),
  (packed, group) -> if(
    packed.fill > 0 AND (packed.fill + group.size > :capacity
      OR (size(packed.starts) < :shards - 1
        AND packed.before >= coalesce(get(earliest, :shards - 2 - size(packed.starts)), 0L)
        AND packed.fill + group.size / 2
          > (total - packed.before + packed.fill) / (:shards - size(packed.starts)))),
    named_struct('before', packed.before + group.size, 'fill', group.size, 'starts', packed.starts || array(group.id)),
    named_struct('before', packed.before + group.size, 'fill', packed.fill + group.size, 'starts', packed.starts)),
  packed -> packed.starts) AS starts
FROM {row}
"""


def cut_points(sizes: DataFrame, shards: int) -> tuple[int, list[int]]:
    """The smallest feasible capacity for ordered groups (id, size), and the ids at which shards 1, 2, ... start.

    No rows give capacity 0 and no cuts.
    """
    row = sizes.agg(
        F.sort_array(F.collect_list(F.struct(F.col("id").cast("int").alias("id"), F.col("size").cast("long").alias("size"))))
        .alias("groups"),
        F.sum("size").cast("long").alias("total"),
    ).where("total > 0").checkpoint()
    sql = sizes.sparkSession.sql
    found = sql(CAPACITY_SQL, {"shards": shards}, row=row).first()
    if not found:
        return 0, []
    earliest = sql(EARLIEST_SQL, {"capacity": found.capacity}, row=row).first().earliest
    # A constant column, not a parameter: a list of numbers below and above 2 ** 31 has two types, which a parameter may not.
    bounded = row.withColumn("earliest", F.lit(earliest).cast("array<bigint>"))
    return found.capacity, sql(STARTS_SQL, {"shards": shards, "capacity": found.capacity}, row=bounded).first().starts


def shard_by_bytes(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Put each document (doc_id, text) into one of ``shards`` shards of nearly equal bytes.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard
    and slot, a gapless number within the shard. Equal texts share a shard; a
    null text counts as an empty one. One text with more copies than a fair
    shard holds makes its shard larger, and the others share the rest evenly.
    An empty table gives an empty result. Other columns are ignored. Repeated
    rows each get a slot. The result is the same in every run.
    """
    require_checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    sized = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - HASH_BITS).cast("int").alias("group"),
    ).checkpoint()
    _, starts = cut_points(sized.groupBy(F.col("group").alias("id")).agg(F.sum("size").alias("size")), shards)
    shard = sum((F.when(F.col("group") >= start, 1).otherwise(0) for start in starts), F.lit(0))
    placed = sized.withColumn("shard", shard.cast("int")).drop("group")
    numbered = running_totals(placed, "shard", ["doc_id", "text_crc32", "size"], {"slot": F.lit(1).cast("long")})
    return numbered.select("doc_id", "size", "text_crc32", "shard", "slot")
