"""Row numbers and running totals within groups that are too large for one window partition.

A class or a camera may hold a third of all rows, and ``Window.partitionBy(group_cols)`` would send
them to one task. Instead, rows are evenly range-partitioned by sort order, windows run within each
partition, and only one subtotal per partition and group is combined across partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, spark_partition_id, zeroifnull

from sightmill.storage import materialize

RANGE_PARTITION_COLUMN = "_slice"


def add_range_partition_id(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Add ``RANGE_PARTITION_COLUMN``, an id that is non-decreasing in each group's sort order.

    Pass narrow rows. The input is materialized because range partitioning reads it twice. The
    output is materialized because the range boundaries come from a random sample, and every
    downstream reader must see the same ones.
    """
    partitioned_df = materialize(df).repartitionByRange(*group_cols, *order_cols)
    return materialize(
        partitioned_df.withColumn(RANGE_PARTITION_COLUMN, spark_partition_id())
    )


def add_exclusive_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over the preceding rows of the same group.

    ``order_cols`` must uniquely order the rows of a group, and ``group_cols`` must not be null.
    """
    partitioned_df = add_range_partition_id(df, group_cols, order_cols)
    partition_cols = [*group_cols, RANGE_PARTITION_COLUMN]
    frame = (Window.unboundedPreceding, -1)
    offset_window = (
        Window.partitionBy(*group_cols)
        .orderBy(RANGE_PARTITION_COLUMN)
        .rowsBetween(*frame)
    )
    row_window = (
        Window.partitionBy(*partition_cols).orderBy(*order_cols).rowsBetween(*frame)
    )
    offsets_df = (
        partitioned_df.groupBy(*partition_cols)
        .agg(F.sum(value).alias("_total"))
        .select(
            *partition_cols,
            zeroifnull(F.sum("_total").over(offset_window)).alias("_offset")
        )
    )
    prefix_sum = col("_offset") + zeroifnull(F.sum(value).over(row_window))
    return partitioned_df.join(offsets_df.hint("shuffle_hash"), partition_cols).select(
        *df.columns, prefix_sum.alias(output_col)
    )


def add_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    output_col: str = "position",
) -> DataFrame:
    """Add a zero-based row number within each group."""
    return add_exclusive_prefix_sum(df, group_cols, order_cols, lit(1), output_col)


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a one-based ``rank``.

    Spark keeps only ``n`` rows per group and task before the shuffle, as long as ``n`` is
    within its window group limit threshold. Above it, rows are numbered per range partition.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n <= threshold:
        rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
        return df.withColumn("rank", rank).filter(col("rank") <= n)
    top_df = add_row_number(df, group_cols, order_cols, "rank").filter(col("rank") < n)
    return top_df.withColumn("rank", (col("rank") + 1).cast("int"))
