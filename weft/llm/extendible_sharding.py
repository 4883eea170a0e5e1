"""Sharding by extendible hashing: only oversized buckets split, each on its next hash bit.

Every row has a 64-bit hash. The directory starts with one bucket and is indexed by the first bits of
the hash. A bucket above the byte limit splits on the next bit until each fits. Row sizes are first
summed per hash prefix, a little deeper than the average bucket needs, so all splits down to that
depth are found on a table of a few cells per shard. Rows of cells that are still too large go
through the same steps with further bits.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.session import Stager

#: Bits by which the cells are finer than equal shards would need, and the bits of each later pass.
SPARE_BITS, STEP_BITS = 3, 6
HASH_BITS = 64
#: The last bits hash a row's position, so that repeated rows can be told apart once the others are used up.
POSITION_BITS = 24


def _prefix(bits) -> F.Column:
    """The first ``bits`` bits of the hash; none of them give 0."""
    bits = F.lit(bits) if isinstance(bits, int) else bits
    return F.when(bits == 0, F.lit(0).cast("long")).otherwise(F.expr("shiftrightunsigned(h, cast(64 - __b as int))"))


def split_cells(cells: DataFrame, above: int, depth: int, limit: int) -> DataFrame:
    """Cells of ``depth`` bits with the fewest bits, beyond ``above``, at which their bucket fits.

    ``bits`` is null where even the cell itself is too large. A bucket of one row always fits.
    """
    levels = cells.withColumn("__b", F.explode(F.sequence(F.lit(above), F.lit(depth))))
    levels = levels.withColumn("h", F.expr(f"shiftleft(cell, {HASH_BITS - depth})") if depth else F.lit(0).cast("long"))
    levels = levels.withColumn("bucket", _prefix(F.col("__b")))
    fits = (
        levels.groupBy("__b", "bucket")
        .agg(F.sum("bytes").alias("shard_bytes"), F.sum("n").alias("shard_rows"))
        .where((F.col("shard_bytes") <= limit) | (F.col("shard_rows") == 1) | (F.col("__b") == HASH_BITS))
    )
    best = (
        levels.join(fits, ["__b", "bucket"])
        .groupBy("cell")
        .agg(F.min(F.struct(F.col("__b").alias("bits"), "bucket", "shard_bytes", "shard_rows")).alias("s"))
        .select("cell", "s.*")
    )
    return cells.select("cell").join(best, "cell", "left")


def shard_rows(rows: DataFrame, key_columns: list[str], bytes_column: str, limit: int) -> DataFrame:
    """The key columns of every row with its shard, such that no shard exceeds ``limit`` bytes.

    Adds ``shard`` (the hash prefix as text of 0 and 1, empty for the only shard), ``shard_bits``,
    ``shard_bytes`` and ``shard_rows``. A null size counts as 0. One row above the limit forms a
    shard of its own. Rows with equal keys share the first 40 bits of the hash, so they part only where
    they alone exceed the limit; the last bits come from their position in the input. Other columns
    are left out. An empty table gives no rows.
    """
    spark = rows.sparkSession
    stage = Stager(spark)
    keys = [F.col(c) for c in key_columns]
    size = F.coalesce(F.col(bytes_column).cast("long"), F.lit(0)).alias("__bytes")
    low = F.lit(2**POSITION_BITS - 1)
    by_position = F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(low)
    mixed = F.xxhash64(*keys).bitwiseAND(F.bitwise_not(low)).bitwiseOR(by_position)
    left = stage(rows.select(*keys, size, mixed.alias("h")))
    total = left.agg(F.sum("__bytes")).first()[0] or 0
    above, depth, done = 0, min(40, math.ceil(math.log2(max(1, total / limit))) + SPARE_BITS), []
    while True:
        cell = left.withColumn("__b", F.lit(depth)).withColumn("cell", _prefix(F.col("__b"))).drop("__b")
        sums = stage(cell.groupBy("cell").agg(F.sum("__bytes").alias("bytes"), F.count("*").alias("n")))
        found = stage(split_cells(sums, above, depth, limit))
        placed = cell.join(found, "cell")
        shard = F.when(F.col("bits") == 0, "").otherwise(F.expr("right(lpad(bin(bucket), 64, '0'), bits)"))
        done.append(
            placed.where(F.col("bits").isNotNull()).select(
                *keys, shard.alias("shard"), F.col("bits").alias("shard_bits"), "shard_bytes", "shard_rows"
            )
        )
        if depth == HASH_BITS or found.where(F.col("bits").isNull()).isEmpty():
            break
        left = stage(placed.where(F.col("bits").isNull()).select(*keys, "__bytes", "h"))
        above, depth = depth + 1, min(HASH_BITS, depth + STEP_BITS)
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out
