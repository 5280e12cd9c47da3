"""Bloom filter that drops most non-matching join key hashes before the shuffle."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_FILTER_BYTES = 32 * 2**20

_BITS_PER_KEY = 32
# The size of the bitmaps that Spark aggregates.
_PAGE_BYTES = 4096
_PAGE_BITS = 8 * _PAGE_BYTES


class BloomFilter:
    """A broadcast bitmap of a materialized table's hashes, with no false negatives and few false positives.

    Its size is capped at ``max_bytes``. Exceeding its capacity only raises the false positive rate, so results are
    unaffected.
    """

    def __init__(self, df: DataFrame, key: str, max_bytes: int = MAX_FILTER_BYTES):
        num_pages = max(
            min(df.count() * _BITS_PER_KEY // _PAGE_BITS, max_bytes // _PAGE_BYTES), 1
        )
        slots = df.select(F.pmod(key, F.lit(num_pages * _PAGE_BITS)).alias("slot"))
        bitmap_agg = F.bitmap_construct_agg(F.col("slot") % _PAGE_BITS)
        bitmap = np.zeros((num_pages, _PAGE_BYTES), np.uint8)
        for page, bits in (
            slots.groupBy(F.expr(f"slot div {_PAGE_BITS}")).agg(bitmap_agg).collect()
        ):
            bitmap[page] = np.frombuffer(bits, np.uint8)
        self._table = df.sparkSession.sparkContext.broadcast(bitmap.ravel())

    def passes(self, keys: np.ndarray) -> np.ndarray:
        bitmap = self._table.value
        slots = keys % (8 * len(bitmap))
        return (bitmap[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).view(bool)

    def condition(self, key: Column) -> Column:
        def might_contain(keys: pa.Array) -> pa.Array:
            return pa.array(self.passes(keys.to_numpy()))

        return F.arrow_udf(might_contain, "boolean")(key)
