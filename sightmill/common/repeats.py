"""Deduplication for tables whose rows are too large for a full shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from sightmill.storage import materialize

# Bloom filter size in 64-bit words. With ten million duplicate keys, the false positive rate is
# below 10%. More keys cause more rows to be shuffled, but do not change the result.
BLOOM_FILTER_WORDS = 2**20


def transform_and_deduplicate(
    df: DataFrame, key_cols: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``transform(df).dropDuplicates(key_cols)``, shuffling only possible duplicates.

    ``transform`` must be row-wise and preserve the key. Duplicate keys are found from the key
    columns alone and broadcast as a fixed-size Bloom filter. Only matching rows are shuffled.
    """
    key_hash = xxhash64(*key_cols)
    word_index = pmod(shiftright(key_hash, 12), lit(BLOOM_FILTER_WORDS)).alias("_word")
    first_bit, second_bit = (
        call_function(
            "shiftleft", lit(1).cast("bigint"), bit_hash.bitwiseAND(63).cast("int")
        )
        for bit_hash in (key_hash, shiftright(key_hash, 6))
    )
    bitmask = first_bit.bitwiseOR(second_bit)
    duplicate_keys_df = (
        df.groupBy(*key_cols).agg(count("*").alias("_n")).filter("_n > 1")
    )
    bloom_df = materialize(
        duplicate_keys_df.groupBy(word_index).agg(bit_or(bitmask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    unique_df, candidates_df = (
        transform(df.join(broadcast(bloom_df), might_contain, how))
        for how in ("anti", "semi")
    )
    return unique_df.unionByName(candidates_df.dropDuplicates(list(key_cols)))
