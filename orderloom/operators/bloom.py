"""A Bloom filter stored as a small table, used to pre-filter wide rows before a shuffle join."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_VALUES_PER_WORD = 4
# Each 6-bit group of the hash's low bits selects a bit position in a word. The remaining bits select the word.
_HASH_BIT_OFFSETS = range(0, 24, 6)


def apply_bloom_filter(
    df: DataFrame, keys: DataFrame, column: str, max_words: int = 2**21
) -> DataFrame:
    """Keep the rows whose integer `column` value occurs in `keys`, with a false positive rate below 1%.

    `df` is not shuffled. Each value sets four bits in one 64-bit word, and at most `max_words` words are broadcast
    regardless of the key count. Above four values per word, false positives increase, but there are no false negatives.
    """
    key_hash = F.xxhash64(F.col(column).cast("long"))
    one = F.lit(1).cast("long")
    num_words = min(max_words, keys.count() // _VALUES_PER_WORD + 1)
    word_index = F.shiftrightunsigned(key_hash, _HASH_BIT_OFFSETS.stop) % num_words
    bit_positions = (
        (F.shiftrightunsigned(key_hash, offset) % 64).cast("int")
        for offset in _HASH_BIT_OFFSETS
    )
    mask = reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", one, position) for position in bit_positions),
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")
