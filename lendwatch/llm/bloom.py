"""Blocked Bloom filters, built and probed using only DataFrame functions.

A 64-bit key maps to one block and to one of fifteen cells in each of the block's four lanes. The final
filter stores each block as one word, using bit ``4 * cell + lane`` for each cell. Empty words are omitted.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    least,
    lit,
    pmod,
    shiftleft,
    shiftright,
    try_sum,
    when,
    xxhash64,
)

from lendwatch.sources.scratch import materialize

MAX_WORDS = 1 << 22

_LANES = range(4)
_CELLS_PER_WORD = 15
_KEYS_PER_BLOCK = 4
_MAX_CELL_COUNT = 15
_CELL_LOW_BITS_MASK = int("1" * _CELLS_PER_WORD, 16)


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of keys that allows false positives but no false negatives.

    The filter has at most ``size`` rows of two integers regardless of input size, so it can be broadcast.
    The false positive rate climbs beyond about five keys per word, which affects performance but not correctness.
    """

    words: DataFrame
    size: int

    @classmethod
    def of(
        cls, df: DataFrame, key: Column, max_words: int = MAX_WORDS
    ) -> "BloomFilter":
        """Build a filter containing every key in ``df``."""
        return cls._folded(
            df.select(key.alias("_block"), _key_mask(key).alias("_word")), max_words
        )

    @classmethod
    def of_repeats(
        cls, df: DataFrame, key: Column, max_words: int = MAX_WORDS
    ) -> "BloomFilter":
        """Build a filter containing the duplicate keys in ``df``.

        Keys are aggregated into a distributed counting Bloom filter with four-bit counters, sized by row count.
        Cells with a count of at least two are set in the result. If a block has enough keys that a counter may
        have overflowed, all of its bits are set.
        """
        min_blocks = df.count() // _KEYS_PER_BLOCK + 1
        size = min(min_blocks, max_words)
        num_blocks = -(-min_blocks // size) * size
        counters = df.groupBy(pmod(key, lit(num_blocks)).alias("_block")).agg(
            count("*").alias("keys"),
            *(try_sum(_cell_bit(key, lane)).alias(f"lane{lane}") for lane in _LANES),
        )
        duplicate_masks = [_at_least_two(col(f"lane{lane}")) for lane in _LANES]
        word = when(col("keys") > _MAX_CELL_COUNT, lit(-1)).when(
            least(*duplicate_masks) > 0, _interleave_lanes(duplicate_masks)
        )
        return cls._folded(
            counters.select("_block", word.alias("_word")).dropna(), size
        )

    @classmethod
    def _folded(cls, words: DataFrame, size: int) -> "BloomFilter":
        folded = words.groupBy(pmod("_block", lit(size)).alias("_block")).agg(
            bit_or("_word").alias("_word")
        )
        return cls(materialize(folded), size)

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches, without a shuffle."""
        mask = _key_mask(key)
        join_condition = (pmod(key, lit(self.size)) == col("_block")) & (
            col("_word").bitwiseAND(mask) == mask
        )
        words = broadcast(self.words)
        return df.join(words, join_condition, "left_semi"), df.join(
            words, join_condition, "left_anti"
        )


def _cell_bit(key: Column, lane: int) -> Column:
    """Return a mask for the lowest bit of the key's cell in the given lane."""
    cell = pmod(xxhash64(key, lit(lane)), lit(_CELLS_PER_WORD)).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), cell * 4)


def _key_mask(key: Column) -> Column:
    return _interleave_lanes([_cell_bit(key, lane) for lane in _LANES])


def _interleave_lanes(lanes: list[Column]) -> Column:
    return _bitwise_or_all([shiftleft(cells, lane) for lane, cells in enumerate(lanes)])


def _at_least_two(counters: Column) -> Column:
    upper_bits = _bitwise_or_all([shiftright(counters, bit) for bit in (1, 2, 3)])
    return upper_bits.bitwiseAND(lit(_CELL_LOW_BITS_MASK))


def _bitwise_or_all(words: list[Column]) -> Column:
    return reduce(lambda left, right: left.bitwiseOR(right), words)
