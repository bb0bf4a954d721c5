"""Joins that keep partitions balanced when the join key is skewed."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    equal_null,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    StringType,
    StructType,
)

from sightmill.storage import materialize

BROADCAST_BYTES = 64 * 2**20
# A skewed key is split into salt buckets that each receive about this many bytes from the lookup.
BYTES_PER_PART = 32 * 2**20
# Only the most frequent keys are salted: any other holds less than 1/MAX_SKEWED_KEYS of the rows.
MAX_SKEWED_KEYS = 10_000
CLASSES_PER_TILE = 128


class LookupTable:
    """A table with one row per key, materialized and sized once to choose a join strategy.

    A small lookup is broadcast to avoid shuffling the other side. A large one uses a shuffle
    join, with the other side's skewed keys salted across several tasks.
    """

    def __init__(self, df: DataFrame, key: str):
        self.table, self.key = materialize(df), key
        stats_df = self.table.agg(
            count("*"), zeroifnull(F.sum(_estimate_row_bytes(df)))
        )
        self.n_rows, self.n_bytes = stats_df.collect()[0]

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.n_bytes <= BROADCAST_BYTES

    def attach(
        self, df: DataFrame, how: str = "inner", on: str | None = None, suffix: str = ""
    ) -> DataFrame:
        """Join the lookup to ``df`` on column ``on``, adding ``suffix`` to its non-key columns."""
        on = on or self.key
        column_names = (
            on if name == self.key else name + suffix for name in self.table.columns
        )
        lookup_df = self.table.toDF(*column_names)
        if self.is_small:
            return df.join(broadcast(lookup_df), on, how)
        rows_per_bucket = BYTES_PER_PART * self.n_rows / max(self.n_bytes, 1)
        return _salted_join(df, lookup_df, on, how, max(rows_per_bucket, 1))

    def attach_unique(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join like :meth:`attach`, but without salting, when the key is also unique in ``df``."""
        return df.join(
            self.table.hint("broadcast" if self.is_small else "merge"), self.key, how
        )


def build_class_pairs(summaries_df: DataFrame) -> DataFrame:
    """Self-join a table with one row per ``label`` into the pairs of a class-by-class report.

    Returns the pairs with ``label_a <= label_b``; columns get the suffixes ``_a`` and ``_b``.
    The join is partitioned into tiles, so no task has to hold all classes.
    """
    summaries_df = materialize(summaries_df)
    n_tiles = max(1, math.ceil(summaries_df.count() / CLASSES_PER_TILE))

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return summaries_df.toDF(
            *(name + suffix for name in summaries_df.columns)
        ).select(
            "*",
            pmod(F.hash(f"label{suffix}"), lit(n_tiles)).alias(f"tile{suffix}"),
            explode(sequence(lit(0), lit(n_tiles - 1))).alias(f"tile{other_suffix}"),
        )

    tile_keys = ["tile_a", "tile_b"]
    # The inputs are small but produce many pairs, so AQE must not coalesce the partitions.
    join_sides = build_join_side("_a", "_b"), build_join_side("_b", "_a")
    left_df, right_df = (df.repartition(n_tiles**2, *tile_keys) for df in join_sides)
    pairs_df = left_df.join(right_df.hint("merge"), tile_keys)
    return pairs_df.filter(col("label_a") <= col("label_b")).drop(*tile_keys)


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str, rows_per_bucket: float
) -> DataFrame:
    skewed_keys_df = materialize(
        df.groupBy(col(key).alias("_key"))
        .agg(ceil(count("*") / rows_per_bucket).alias("_parts"))
        .filter(col("_parts") > 1)
        .orderBy(desc("_parts"))
        .limit(MAX_SKEWED_KEYS)
    )
    n_buckets = coalesce("_parts", lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = side_df.join(
            broadcast(skewed_keys_df), equal_null(key, "_key"), "left"
        )
        return joined_df.withColumn("_salt", salt).drop("_key", "_parts")

    salted_df = add_salt(df, pmod(xxhash64(*df.columns), n_buckets))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), n_buckets - 1)))
    return salted_df.join(replicated_df.hint("merge"), [key, "_salt"], how).drop(
        "_salt"
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    return sum(
        (_estimate_value_bytes(col(field.name), field.dataType) for field in df.schema),
        lit(16),
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value within a row, in bytes."""
    match data_type:
        case StringType() | BinaryType():
            n_bytes = octet_length(value)
        case StructType():
            n_bytes = sum(
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            )
        case ArrayType(elementType=FloatType()):
            n_bytes = 4 * array_size(value)
        case ArrayType(elementType=element_type):
            n_bytes = aggregate(
                value,
                lit(0),
                lambda acc, x: acc + _estimate_value_bytes(x, element_type),
            )
        case _:
            n_bytes = lit(0)
    return 8 + coalesce(n_bytes, lit(0))
