"""Bloom filter for separating out rows that cannot match a set of numeric keys, without shuffling them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartfold.sources.scratch import materialize

DEFAULT_WORDS = 2**19


def _bit_mask(key: str) -> Column:
    return F.expr(
        " | ".join(
            f"shiftleft(1L, int(xxhash64(bigint({key}), {seed}) & 63))"
            for seed in (1, 2)
        )
    )


class BloomFilter:
    """A Bloom filter over numeric keys, stored as a table of at most ``words`` rows to bound its broadcast size.

    There are no false negatives. False positives increase as the filter fills up, so no result may depend on them.
    """

    def __init__(self, keys_df: DataFrame, words: int = DEFAULT_WORDS):
        self.words = words
        by_word = keys_df.toDF("key").groupBy(self._word("key").alias("_word"))
        self.table = materialize(
            by_word.agg(F.bit_or(_bit_mask("key")).alias("_bits")), "sieve"
        )

    def _word(self, key: str) -> Column:
        return F.expr(f"pmod(xxhash64(bigint({key})), {self.words})")

    def _sift(self, df: DataFrame, key: str, passing: bool) -> DataFrame:
        joined = df.join(
            F.broadcast(self.table), self._word(key) == F.col("_word"), "left"
        )
        might_contain = F.coalesce("_bits", F.lit(0)).bitwiseAND(
            _bit_mask(key)
        ) == _bit_mask(key)
        return joined.filter(might_contain if passing else ~might_contain).drop(
            "_word", "_bits"
        )

    def passed(self, df: DataFrame, key: str = "ipp") -> DataFrame:
        """Return the rows whose ``key`` might be in the set."""
        return self._sift(df, key, passing=True)

    def rejected(self, df: DataFrame, key: str = "ipp") -> DataFrame:
        """Return the complement of ``passed``: the rows whose ``key`` is definitely not in the set."""
        return self._sift(df, key, passing=False)
