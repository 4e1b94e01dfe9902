"""Dense 0-based positions in a total order, without a single-partition sort.

``Window.orderBy`` with no partition moves every row into one task. Instead the
rows are range-partitioned on the order (Spark samples the keys, so a heavy
instrument is split across partitions like any other range), sorted inside each
partition, numbered there, and shifted by the number of rows in all earlier
partitions. The per-partition counts form a table with one row per partition,
so broadcasting it is bounded by the partition count, not by the data.

The numbered rows are checkpointed to the session's shared checkpoint folder
before the counts are taken, so a lost executor cannot renumber a partition
between the two passes.
"""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barbook.session import checkpoint_dir

_PART, _LOCAL, _OFFSET = "_pos_part", "_pos_local", "_pos_offset"


def _default_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def dense_positions(
    df: DataFrame,
    order: list[str | Column],
    pos_col: str = "pos",
    num_partitions: int | None = None,
) -> DataFrame:
    """``df`` with ``pos_col`` = 0-based position in ``order`` (ascending,
    NULLs first). The order should be a unique key; ties get distinct positions
    in an unspecified order."""
    checkpoint_dir(df.sparkSession)
    n_parts = num_partitions or _default_partitions(df)
    numbered = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(
            _LOCAL,
            F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("bigint"), 33),
        )
        .checkpoint(eager=True)
    )
    counts = numbered.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFFSET))
    return (
        numbered.join(F.broadcast(offsets), _PART)
        .withColumn(pos_col, (F.col(_OFFSET) + F.col(_LOCAL)).cast("bigint"))
        .drop(_PART, _LOCAL, _OFFSET)
    )


#: Digits of a digest by which rows are counted at once.
KEY_DIGITS = 3


def seeded_order_key(seed: int, *cols: str) -> Column:
    """A pseudo-random but repeatable sort key: the MD5 digest of the seed and
    the key columns. It depends only on the row's values, never on partitioning
    or row order."""
    parts = [F.lit(str(seed))] + [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws("|", *parts))


def seeded_split(
    df: DataFrame,
    key_cols: list[str],
    test_share: float = 0.3,
    seed: int = 42,
    split_col: str = "split",
) -> DataFrame:
    """Label ``ceil(test_share * n)`` rows ``test`` and the rest ``train``: the
    rows whose seeded key sorts first are the test rows. Rows are neither sorted
    nor shuffled; only counts decide where the training rows begin. The key columns
    should be unique: rows that repeat a key stay on one side."""
    checkpoint_dir(df.sparkSession)
    keyed = df.withColumn("_split_key", seeded_order_key(seed, *key_cols)).checkpoint(eager=True)
    first_train = _key_at(keyed, "_split_key", split_size(keyed.count(), test_share))
    return keyed.withColumn(
        split_col, F.when(F.col("_split_key") < first_train, "test").otherwise("train")
    ).drop("_split_key")


def _key_at(keyed: DataFrame, key: str, rank: int) -> str:
    """A text that exactly ``rank`` of the hexadecimal digests in ``key`` sort before.
    Rows are counted by their digests' first digits, then those that share the digits
    found by the next ones; each count returns at most 16 ** KEY_DIGITS rows."""
    found = ""
    while rank and len(found) < 32:
        digits = F.substring(key, 1, len(found) + KEY_DIGITS).alias("digits")
        groups = keyed.where(F.col(key).startswith(found)).groupBy(digits).count().orderBy("digits").collect()
        for digits, n in groups:
            if n > rank:
                break
            rank -= n
        else:
            return "g"  # sorts after every digest
        found = digits
    return found


def split_size(n: int, share: float) -> int:
    """``ceil(share * n)`` computed exactly for shares given as decimals
    (``0.8 * 35`` is 28, not 29 as binary floating point would give)."""
    return int((Decimal(str(share)) * n).to_integral_value(rounding=ROUND_CEILING))
