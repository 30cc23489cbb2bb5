"""Broadcast join helpers guarded by a size check.

Spark can't tell from file sizes that a micro-batch or a filtered table is small, and would shuffle
the large side of the join before finding out. Above the size limit, the join shuffles as usual.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    octet_length,
    zeroifnull,
)

from martwright.functions.numeric import total

MAX_BROADCAST_BYTES = 128 * 2**20

_BYTES_PER_ROW, _BYTES_PER_FIELD = 24, 8

_KEYS_PER_WORD, _MIN_WORDS = 5, 64
# The low 40 bits of a key's hash select its word; each following 6-bit group selects a bit in it.
_WORD_MASK = 2**40 - 1
_BIT_SHIFTS = (40, 46, 52, 58)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a DataFrame of string and numeric columns is small enough to broadcast."""
    (size_bytes,) = df.agg(_estimate_total_bytes(df)).first()
    return size_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a DataFrame of string and numeric columns if it is small enough."""
    return broadcast(df) if fits_broadcast(df) else df


def bloom_filter_by_keys(
    df: DataFrame, batch: DataFrame, key: str, batch_size: int
) -> DataFrame:
    """Filter `df` to the keys in `batch` without shuffling it, with about 1% false positives.

    The keys are not collected to the driver. Each sets a few bits in one word of a Bloom filter,
    and only those words are broadcast. If the filter itself would exceed the broadcast limit,
    `df` is returned unfiltered.
    """
    num_words = max(_MIN_WORDS, batch_size // _KEYS_PER_WORD)
    if num_words * (_BYTES_PER_ROW + 2 * _BYTES_PER_FIELD) > MAX_BROADCAST_BYTES:
        return df
    key_hash = f"xxhash64(`{key}`)"
    bits = [
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in _BIT_SHIFTS
    ]
    word_index = expr(f"pmod({key_hash} & {_WORD_MASK}L, {num_words}L)")
    mask = expr(" | ".join(bits))
    bloom_filter = batch.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_marks")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_marks")) == mask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def _estimate_total_bytes(df: DataFrame) -> Column:
    fixed_bytes = lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns)).cast("long")
    string_bytes = [
        zeroifnull(octet_length(name)) for name, dtype in df.dtypes if dtype == "string"
    ]
    return total(sum(string_bytes, fixed_bytes))
