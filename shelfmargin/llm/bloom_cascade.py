"""Exact set membership as a column expression, for keys from a known universe.

The first Bloom filter holds the member keys, the second the non-members that pass the first, the third the members
that pass the second, and so on until a level has no false positives. The first level that rejects a key determines
its membership. See Larisch et al., "CRLite: a scalable system for pushing all TLS revocations to all
browsers", 2017. Filters are built and probed with built-in Spark functions, without any joins.
"""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    col,
    conv,
    count_if,
    explode,
    floor,
    forall,
    getbit,
    isnotnull,
    lit,
    pmod,
    shiftright,
    substring,
    when,
    xxhash64,
)

from shelfmargin.sources.scratch import checkpoint

# A level with k hashes has a false positive rate of 1 in 2**k and uses 1.44 * k bits per key.
MIN_HASHES, MAX_HASHES = 4, 24
# Size of the bitmaps returned by Spark's ``bitmap_construct_agg``.
_BITMAP_BYTES = 4096


@dataclass(frozen=True)
class BloomFilter:
    bits: bytes
    num_hashes: int
    seed: int

    @classmethod
    def build(cls, keys: DataFrame, num_keys: int, num_hashes: int, seed: int) -> Self:
        """Build the filter on the executors, collecting only the final bitmaps to the driver."""
        num_bytes = math.ceil(num_keys * num_hashes / math.log(2) / 8)
        bitmaps = (
            keys.select(
                explode(_positions(col("key"), num_bytes, num_hashes, seed)).alias(
                    "position"
                )
            )
            .groupBy(floor(col("position") / (8 * _BITMAP_BYTES)))
            .agg(bitmap_construct_agg(col("position") % (8 * _BITMAP_BYTES)))
        )
        bits = bytearray(num_bytes + _BITMAP_BYTES)
        for bucket, bitmap in bitmaps.collect():
            bits[bucket * _BITMAP_BYTES : (bucket + 1) * _BITMAP_BYTES] = bitmap
        return cls(bytes(bits[:num_bytes]), num_hashes, seed)

    def may_contain(self, key: Column) -> Column:
        bits = lit(self.bits)

        def is_set(position: Column) -> Column:
            byte = substring(bits, (shiftright(position, 3) + 1).cast("int"), 1)
            return (
                getbit(
                    conv(F.hex(byte), 16, 10).cast("int"), (position % 8).cast("int")
                )
                == 1
            )

        return forall(
            _positions(key, len(self.bits), self.num_hashes, self.seed), is_set
        )


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(cls, members: DataFrame, universe: DataFrame) -> Self:
        """Encode the ``key`` column of ``members``. Duplicates are allowed, and members need not be in ``universe``.

        The first level yields about as many false positives as there are members, and later levels keep shrinking.
        The cascade therefore takes a few bytes per member, regardless of the size of the universe.
        """
        labelled = members.select("key", lit(True).alias("listed")).union(
            universe.select("key", lit(False))
        )
        keys = checkpoint(
            labelled.filter(isnotnull("key"))
            .groupBy("key")
            .agg(F.max("listed").alias("listed"))
        )
        levels = []
        while True:
            is_included = col("listed") == (len(levels) % 2 == 0)
            num_included, num_excluded = keys.agg(
                count_if(is_included), count_if(~is_included)
            ).first()
            if not num_included:
                return cls(tuple(levels))
            num_hashes = min(
                max((num_excluded // num_included).bit_length() - 1, MIN_HASHES),
                MAX_HASHES,
            )
            levels.append(
                BloomFilter.build(
                    keys.filter(is_included), num_included, num_hashes, seed=len(levels)
                )
            )
            keys = checkpoint(
                keys.filter(is_included | levels[-1].may_contain(col("key")))
            )

    def contains(self, key: Column) -> Column:
        """Test membership. Exact for members and keys in the universe, false for null, and unreliable otherwise."""
        is_member = when(key.isNull(), False)
        for depth, level in enumerate(self.levels):
            is_member = is_member.when(~level.may_contain(key), depth % 2 == 1)
        return is_member.otherwise(len(self.levels) % 2 == 1)


def _positions(key: Column, num_bytes: int, num_hashes: int, seed: int) -> Column:
    hashes = (
        xxhash64(lit(seed * MAX_HASHES + probe), key) for probe in range(num_hashes)
    )
    return array(*(pmod(value, 8 * num_bytes) for value in hashes))
