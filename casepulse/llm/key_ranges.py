"""Shards of consecutive keys, chosen from the data alone.

``repartitionByRange`` samples differently from run to run. Here the bounds come from the keys whose
hash falls in a fixed residue class, so the same rows always make the same shards, whatever the
partitions of the input, and a repeated task writes the same file.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLED_KEYS_PER_SHARD = 100
MOST_SAMPLED_KEYS = 2_000_000
LEAST_KEY = -2 ** 63


@dataclass
class Shards:
    """``bounds``: the first key of every shard but the first. NULL keys go to the first."""

    bounds: np.ndarray

    @property
    def count(self) -> int:
        return len(self.bounds) + 1

    def of(self, key: Column) -> Column:
        bounds = self.bounds

        @F.pandas_udf("int")
        def shard(keys: pd.Series) -> pd.Series:
            return pd.Series(np.searchsorted(bounds, keys.to_numpy(dtype=np.int64), side="right").astype(np.int32))

        # Pandas turns integers beside a NULL into floats, which can't hold large keys.
        return shard(F.coalesce(key.cast("long"), F.lit(LEAST_KEY)))


def shards_by_key(df: DataFrame, key: str, size: Column, shard_size: int) -> Shards:
    """Cut the range of the integer column ``key`` into shards whose rows sum to about ``shard_size``
    of ``size`` (bytes, say). The driver receives a sample of keys of bounded length."""
    total, rows = df.agg(F.sum(size), F.count(F.lit(1))).first()
    count = max(1, math.ceil((total or 0) / shard_size))
    if count == 1:
        return Shards(np.zeros(0, dtype=np.int64))
    wanted = min(count * SAMPLED_KEYS_PER_SHARD, MOST_SAMPLED_KEYS)
    step = max(1, rows // wanted)
    keys = (df.where(F.col(key).isNotNull() & (F.pmod(F.xxhash64(key), F.lit(step)) == 0))
            .select(F.col(key).cast("long")).distinct().toPandas().iloc[:, 0].to_numpy(dtype=np.int64))
    if not len(keys):
        return Shards(np.zeros(0, dtype=np.int64))
    keys.sort()
    return Shards(np.unique(keys[np.arange(1, count) * len(keys) // count]))
