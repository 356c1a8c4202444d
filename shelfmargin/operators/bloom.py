"""A Bloom filter stored as a small table of 64-bit words and probed with a broadcast join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

from shelfmargin.sources.scratch import checkpoint

BITS_PER_KEY = 5


class BloomFilter:
    """Stores any number of keys in at most ``num_words`` rows. At four keys per word, false positives are 1 in 300."""

    def __init__(self, keys: DataFrame, key_col: str, num_words: int):
        self._word = pmod(xxhash64(key_col), lit(num_words))
        self._bits = expr(
            " | ".join(
                f"shiftleft(1L, hash({seed}, `{key_col}`))"
                for seed in range(BITS_PER_KEY)
            )
        )
        self._words = checkpoint(
            keys.groupBy(self._word.alias("_word")).agg(
                bit_or(self._bits).alias("_set")
            )
        )

    def flag(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a boolean column that is false only if the key is definitely absent. Does not shuffle ``df``."""
        joined = df.withColumn("_word", self._word).join(
            broadcast(self._words), "_word", "left"
        )
        return joined.select(*df.columns, self._passes().alias(output_col))

    def _passes(self) -> Column:
        return col("_set").bitwiseAND(self._bits).eqNullSafe(self._bits)
