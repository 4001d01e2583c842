"""A total order as a position column, without moving all rows through one task.

Rows are range-partitioned and sorted within partitions; each row's position is its partition's
offset (the row counts of all earlier partitions) plus its index inside the partition.  Only one
count per partition reaches the driver.  A hash of each row's content breaks ties in the
range key: rows sharing one key can spread over partitions, and a task that runs again deals them alike.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LOCAL_BITS = 33


def with_position(df: DataFrame, order_cols: list[str], name: str = "position") -> DataFrame:
    """``df`` with a 1-based ``name`` column following ``order_cols`` ascending; ties take
    consecutive positions in no fixed order.  The sorted rows are checkpointed so the counts and
    the positions come from the same materialised partitions."""
    tie = F.xxhash64(*df.columns).alias("_tie")
    keyed = df.select("*", tie)
    ranged = keyed.repartitionByRange(*order_cols, "_tie").sortWithinPartitions(*order_cols, "_tie")
    tagged = ranged.select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")
    ).checkpoint(eager=True)
    counts = dict(tagged.groupBy("_pid").count().collect())
    if not counts:
        return tagged.select(F.lit(0).cast("long").alias(name), *df.columns)
    n = max(counts) + 1
    sizes = [counts.get(p, 0) for p in range(n)]
    offsets = [0, *accumulate(sizes)][:n]
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_pid") + 1)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _LOCAL_BITS)
    return tagged.select((offset + local + 1).alias(name), *df.columns)
