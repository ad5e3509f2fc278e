"""Membership filters for key sets too large to broadcast as individual rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.schemas import BIGINT

# A broadcast bitmap takes about 130 bytes.
MAX_BITMAPS = 500_000

_WORD_BITS = 6
_BLOCK_BITS = 9
_NULL_BLOCK = 1 << 62


class KeySet:
    """A set of keys backed by a DataFrame. Duplicates are allowed and matching is null-safe.

    BIGINT IDs are broadcast as one exact bitmap per block of 512, so the filtered DataFrame is not
    shuffled. Other keys, and IDs that span too many blocks, fall back to a regular join.
    """

    def __init__(self, keys: DataFrame):
        self._keys = keys
        self._bitmaps = _bitmaps(keys)

    def inside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set. Key column names and types must match."""
        return self._picked(df, True)

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set."""
        return self._picked(df, False)

    def _picked(self, df: DataFrame, keep_matches: bool) -> DataFrame:
        key_cols = self._keys.columns
        if self._bitmaps is None:
            keys = self._keys.distinct().toDF(*[f"_{name}" for name in key_cols])
            join_conditions = [
                F.col(name).eqNullSafe(F.col(f"_{name}")) for name in key_cols
            ]
            return df.join(keys, join_conditions, "semi" if keep_matches else "anti")
        block, word_index, bit_mask = _bitmap_position(*key_cols)
        is_set = F.zeroifnull(F.get("_words", word_index)).bitwiseAND(bit_mask) != 0
        joined_df = df.join(
            F.broadcast(self._bitmaps), block == F.col("_block"), "left"
        )
        return joined_df.filter(is_set if keep_matches else ~is_set).drop(
            "_block", "_words"
        )


def _bitmap_position(key: str) -> tuple[Column, Column, Column]:
    """Return an ID's block number, word index within the block, and bit mask within the word."""
    block = F.coalesce(F.shiftright(key, _BLOCK_BITS), F.lit(_NULL_BLOCK))
    offset = F.zeroifnull(key).bitwiseAND((1 << _BLOCK_BITS) - 1).cast("int")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), offset % (1 << _WORD_BITS)
    )
    return block, F.shiftright(offset, _WORD_BITS), bit_mask


def _bitmaps(keys: DataFrame) -> DataFrame | None:
    if [field.dataType for field in keys.schema] != [BIGINT]:
        return None
    block, word_index, bit_mask = _bitmap_position(*keys.columns)
    if keys.agg(F.approx_count_distinct(block)).first()[0] > MAX_BITMAPS:
        return None
    words = [
        F.bit_or(F.when(word_index == i, bit_mask))
        for i in range(1 << _BLOCK_BITS - _WORD_BITS)
    ]
    return keys.groupBy(block.alias("_block")).agg(F.array(*words).alias("_words"))
