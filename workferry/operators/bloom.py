"""A Bloom filter stored as a table of 64-bit words, so it scales without being broadcast.

All of a row's bits fall in one word (the blocked Bloom filter of Putze, Sanders and Singler), so
building the filter is an aggregation and probing it is an equi-join.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, call_function, col, lit, pmod, shiftright

from workferry.functions.hashing import row_hash

# About 21 bits per row, for a false positive rate of roughly 0.2%.
_ROWS_PER_WORD = 3
_BITS_PER_ROW = 7


def build_bloom_filter(df: DataFrame) -> DataFrame:
    """Build a Bloom filter over ``df`` as ``word_no, bits, words``. It contains no row data."""
    num_words = df.count() // _ROWS_PER_WORD + 1
    return (
        _with_bloom_bits(df, num_words)
        .groupBy(col("_word_no").alias("word_no"))
        .agg(bit_or("_bits").alias("bits"))
        .withColumn("words", lit(num_words).cast("long"))
    )


def filter_definitely_absent(df: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return the rows definitely absent from the filter. False positives omit a few absent rows."""
    first_row = bloom_filter.first()
    if first_row is None:
        return df
    words_df = bloom_filter.select(
        col("word_no").alias("_word_no"), col("bits").alias("_stored")
    )
    might_contain = col("_stored").bitwiseAND(col("_bits")).eqNullSafe(col("_bits"))
    probed_df = _with_bloom_bits(df, first_row.words).join(words_df, "_word_no", "left")
    return probed_df.filter(~might_contain).drop("_word_no", "_bits", "_stored")


def _with_bloom_bits(df: DataFrame, num_words: int) -> DataFrame:
    hash_col = col("_hash")
    # Shifting a long uses only the lowest six bits of the shift distance.
    bit_positions = (
        shiftright(hash_col["low"], 6 * i).bitwiseAND(63) for i in range(_BITS_PER_ROW)
    )
    one = lit(1).cast("long")
    bit_masks = (
        call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    )
    return (
        df.withColumn("_hash", row_hash(df))
        .withColumn("_word_no", pmod(hash_col["high"], lit(num_words)))
        .withColumn("_bits", reduce(Column.bitwiseOR, bit_masks))
        .drop("_hash")
    )
