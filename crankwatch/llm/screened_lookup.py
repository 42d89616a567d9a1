"""Bloom filter joins for wide rows with a low match rate, avoiding a shuffle of most unmatched rows."""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    conv,
    explode,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from crankwatch.operators.frames import aggregate
from crankwatch.operators.lookup import Lookup
from crankwatch.session import materialize
from crankwatch.settings import get_broadcast_threshold_bytes

# Size of one Spark bitmap, and of the row that holds it.
_BLOCK_BITS = 1 << 15
_BLOCK_ROW_BYTES = _BLOCK_BITS // 8 + 72

# These settings give a false positive rate of about 1 in 400.
_BITS_PER_KEY = 16
_PROBES = 4


class BloomFilter:
    """A blocked Bloom filter of ``n_blocks`` bitmaps. Each key sets ``n_probes`` bits in a single block."""

    def __init__(self, keys: DataFrame, n_blocks: int, n_probes: int):
        self.fields = keys.schema.fields
        self.n_blocks = n_blocks
        self.n_probes = n_probes
        block, bits = self._places(keys)
        bit_positions_df = keys.select(
            block.alias("block"), explode(array(*bits)).alias("bit")
        )
        self.bitmaps = materialize(
            aggregate(
                bit_positions_df, ["block"], "bitmap_construct_agg(bit) AS bitmap"
            )
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose keys may be in the filter and rows whose keys are not, without a shuffle."""
        bitmaps_df = self.bitmaps.hint("broadcast")
        block, bits = self._places(df)
        join_conditions = [
            block == bitmaps_df["block"],
            *(_is_bit_set(bitmaps_df["bitmap"], bit) for bit in bits),
        ]
        return df.join(bitmaps_df, join_conditions, "left_semi"), df.join(
            bitmaps_df, join_conditions, "left_anti"
        )

    def _places(self, df: DataFrame) -> tuple[Column, Sequence[Column]]:
        # Cast to the filter's key types, since equal numbers of different types hash differently.
        key_columns = [df[field.name].try_cast(field.dataType) for field in self.fields]
        block_hash, *bit_hashes = (
            xxhash64(lit(seed), *key_columns) for seed in range(1 + self.n_probes)
        )
        return pmod(block_hash, lit(self.n_blocks)), [
            pmod(h, lit(_BLOCK_BITS)) for h in bit_hashes
        ]


def _is_bit_set(bitmap: Column, bit: Column) -> Column:
    byte = substring(bitmap, shiftright(bit, 3).cast("int") + 1, 1)
    return getbit(conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1


class BloomFilteredLookup(Lookup):
    """A lookup that broadcasts a Bloom filter of its join keys when the table itself is too large to broadcast.

    Only rows that pass the filter are shuffled for the exact join, so false positives never affect the result.
    The filter size is capped at ``spark.crankwatch.broadcastBytes``. Beyond that cap the false positive rate rises
    with the key count, and the filter is skipped once there is less than one bit per key.
    """

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup table on its keys. ``how`` is inner, left, left_semi or left_anti."""
        if self.is_broadcast:
            return super().join(df, how)
        candidates, unmatched = self.split(df)
        joined = super().join(candidates, how)
        return (
            joined
            if how in ("inner", "left_semi")
            else joined.unionByName(unmatched, allowMissingColumns=True)
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into candidate matches and definite non-matches, without a shuffle."""
        if self.is_broadcast:
            return self.join(df, "left_semi"), self.join(df, "left_anti")
        return self.screen.split(df) if self.screen else (df, df.filter("false"))

    @cached_property
    def screen(self) -> BloomFilter | None:
        keys = self.table.select(*self.keys)
        n_keys = max(
            1, keys.select(approx_count_distinct(xxhash64(*self.keys))).first()[0]
        )
        max_blocks = (
            get_broadcast_threshold_bytes(keys.sparkSession) // _BLOCK_ROW_BYTES
        )
        n_blocks = min(max_blocks, math.ceil(n_keys * _BITS_PER_KEY / _BLOCK_BITS))
        bits_per_key = n_blocks * _BLOCK_BITS / n_keys
        if bits_per_key < 1:
            return None
        return BloomFilter(
            keys, n_blocks, min(_PROBES, round(bits_per_key * math.log(2)))
        )
