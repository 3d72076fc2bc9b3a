"""Joins that tolerate key skew on the large side."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trueup.operators.totals import union_all

# Bloom filter sizing: the maximum number of 64-bit words, and the bits each key sets in one word.
_FILTER_WORDS = 2**20
_BLOOM_FILTER_BITS = 4
_FILTER_KEYS = 16 * _FILTER_WORDS


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``table`` on null-safe keys. ``table`` must have at most one row per key.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``: the join types for which
    adaptive query execution (AQE) splits a hot key of ``df`` across tasks. It does so only when
    both sides come directly from a shuffle and no later step relies on the join's partitioning.
    Null-safe keys ensure both: they hash differently from plain keys, so the join never shares its
    partitioning with an upstream or downstream aggregate. For the same reason, do not chain two
    lookups on the same keys. If Spark finds ``table`` to be under the broadcast threshold, it uses
    a broadcast join instead.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [F.equal_null(key, alias) for key, alias in aliases.items()]
    return df.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def outer_lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], *, unmatched: Column
) -> DataFrame:
    """Emulate a full outer join, given a predicate for the ``table`` rows with no match in ``df``.

    Spark cannot split a hot key in a full outer join, so this unions a left join with the rows of
    ``table`` that satisfy ``unmatched``.
    """
    return union_all(lookup_join(df, table, keys), table.filter(unmatched))


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key exists in ``other``."""
    return lookup_join(df, other.select(*keys).distinct(), keys, "left_semi")


def bloom_prefilter(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter ``df`` to the keys in ``other``, plus some false positives, without shuffling ``df``.

    Use this before an exact join. It broadcasts a Bloom filter of at most ``_FILTER_WORDS`` rows,
    regardless of the size of ``other``. Beyond roughly ten million keys the filter saturates and
    the false positive rate rises, which affects performance but not correctness. Key types must
    match on both sides.
    """
    return _bloom_filter_join(df, other, keys, "left_semi")


def sparse_lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    filter_keys: Sequence[str] = (),
) -> DataFrame:
    """Run a ``left`` or ``left_anti`` lookup join for a wide ``df`` with few matches in ``table``.

    Rows rejected by a Bloom filter are scanned a second time instead of being shuffled. This only
    helps while the filter is not saturated, so its entries are counted first.

    Args:
        filter_keys: A subset of ``keys`` to filter on, if it has low cardinality in ``table``.
    """
    keys_df = (
        table.select(*filter_keys).distinct() if filter_keys else table.select(*keys)
    )
    if keys_df.count() > _FILTER_KEYS:
        return lookup_join(df, table, keys, how)
    joined_df = lookup_join(
        bloom_prefilter(df, keys_df, keys_df.columns), table, keys, how
    )
    return union_all(
        joined_df, _bloom_filter_join(df, keys_df, keys_df.columns, "left_anti")
    )


def _bloom_filter_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_hash = F.xxhash64(*keys)
    word_idx = F.pmod(key_hash, F.lit(_FILTER_WORDS))
    bit_positions = (
        F.shiftright(key_hash, 58 - 6 * i).bitwiseAND(63)
        for i in range(_BLOOM_FILTER_BITS)
    )
    one = F.lit(1).cast("bigint")
    bits = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_df = other.groupBy(word_idx.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    might_contain = (word_idx == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_df), might_contain, how)


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key does not exist in ``other``."""
    return lookup_join(df, other.select(*keys).distinct(), keys, "left_anti")


def with_match_flag(
    df: DataFrame, other: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether each row's key exists in ``other``."""
    flags_df = other.select(*keys).distinct().withColumn(flag_col, F.lit(True))
    return lookup_join(df, flags_df, keys).fillna(False, flag_col)


def filter_from_min(df: DataFrame, other: DataFrame, column: str) -> DataFrame:
    """Return the rows of ``df`` whose ``column`` is at least its minimum value in ``other``.

    The bound is pushed down to the scan, so a join with recent rows skips older history files.
    """
    return df.filter(F.col(column) >= other.select(F.min(column)).scalar())
