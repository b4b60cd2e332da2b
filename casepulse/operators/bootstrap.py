"""Bootstrap confidence intervals for NPS.

NPS depends on a group's surveys only through its promoter, detractor and other counts, so
resampling the surveys of a group with replacement is exactly a multinomial draw of those
three counts. Each group is therefore resampled from its counts alone: the raw surveys are
never gathered, and the work per group is independent of its size.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _seed(*parts) -> int:
    return zlib.crc32("|".join("" if p is None else str(p) for p in parts).encode())


def bootstrap_nps(counts: DataFrame, keys: list[str], replicates: int = 2000,
                  level: float = 0.95, seed: int = 7) -> DataFrame:
    """Add ``nps_low`` and ``nps_high`` (percentile bootstrap interval at ``level``) to a frame
    of ``keys`` plus ``promoters``, ``detractors``, ``surveys``. Deterministic per group."""
    lo_q, hi_q = (1 - level) / 2, 1 - (1 - level) / 2
    key_fields = [f for f in counts.schema.fields if f.name in keys]
    out_schema = T.StructType(key_fields + [
        T.StructField("surveys", T.LongType()), T.StructField("nps", T.DoubleType()),
        T.StructField("nps_low", T.DoubleType()), T.StructField("nps_high", T.DoubleType()),
        T.StructField("replicates", T.IntegerType())])

    def intervals(batches):
        for pdf in batches:
            lows, highs = [], []
            for row in pdf.itertuples(index=False):
                n = int(row.surveys)
                p, d = int(row.promoters), int(row.detractors)
                rng = np.random.default_rng(_seed(seed, *[getattr(row, k) for k in keys]))
                draws = rng.multinomial(n, [p / n, d / n, (n - p - d) / n], size=replicates)
                scores = 100.0 * (draws[:, 0] - draws[:, 1]) / n
                lows.append(float(np.quantile(scores, lo_q)))
                highs.append(float(np.quantile(scores, hi_q)))
            out = pdf[keys].copy()
            out["surveys"] = pdf["surveys"].astype("int64")
            out["nps"] = 100.0 * (pdf["promoters"] - pdf["detractors"]) / pdf["surveys"]
            out["nps_low"] = lows
            out["nps_high"] = highs
            out["replicates"] = replicates
            yield out

    return (counts.where(F.col("surveys") > 0)
            .select(*keys, "promoters", "detractors", "surveys")
            .mapInPandas(intervals, out_schema))
