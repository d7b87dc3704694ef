"""Feature bands whose default rate only rises or only falls.

For each numeric feature, the default rate as a function of its value is
replaced by the closest function that never turns (isotonic regression by least
squares).  Where that function is constant lies a band, so the effect of the
feature on risk can be told in a few lines.

Such a function comes from pooling neighbouring values until no rate is out of
order, and the order of pooling doesn't matter.  So rows are first counted by
value; each task then pools a range of values, and only its pools go on to one
last step for each feature.  Among ``n`` rows at most about ``n ** (2 / 3)``
pools can have rates in strict order, which keeps that step small: it gets a few
hundred rows in practice, and never a feature's values themselves.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import fsum

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grouplend.functions.expressions import round_half_even
from grouplend.operators.profiling import LABEL_COLUMN, numeric_features

DECIMALS = 6
SAME_FIT = 1e-6  # sums of squares closer than this count as equal
_POOLS = "feature string, rising boolean, min_value double, max_value double, rows bigint, defaults bigint"
_BANDS = ("feature string, band int, direction string, min_value double, max_value double, rows bigint, defaults bigint, "
          "default_rate double")

Pool = tuple[float, float, int, int]  # lowest and highest value, rows, defaults


def pooled(parts: Iterable[Pool], rising: bool) -> list[Pool]:
    """Neighbours merged until their default rates strictly rise (or fall)."""
    sign = 1 if rising else -1
    pools: list[Pool] = []
    for low, high, rows, defaults in parts:
        while pools and sign * (pools[-1][3] * rows - defaults * pools[-1][2]) >= 0:
            low, _, more_rows, more_defaults = pools.pop()
            rows, defaults = rows + more_rows, defaults + more_defaults
        pools.append((low, high, rows, defaults))
    return pools


def value_counts(matrix: DataFrame, features: list[str]) -> DataFrame:
    """Rows and defaults of every value of each feature; nulls and NaN are left out."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features])
    long = matrix.select(F.col(LABEL_COLUMN).alias("fpd"), F.explode(pairs).alias("p")).filter("p.value is not null and not isnan(p.value)")
    return long.groupBy("p.feature", round_half_even(F.col("p.value"), DECIMALS).alias("value")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("fpd").cast("bigint").alias("defaults"))


def _pool_ranges(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pools of one task's rows, which come sorted by feature and value."""
    pools: dict[tuple[str, bool], list[Pool]] = {}
    for frame in frames:
        for feature, part in frame.groupby("feature", sort=False):
            new = list(zip(part["value"].tolist(), part["value"].tolist(), part["rows"].tolist(), part["defaults"].tolist()))
            for rising in (True, False):
                pools[feature, rising] = pooled([*pools.get((feature, rising), []), *new], rising)
    rows = [(*key, *pool) for key, own in pools.items() for pool in own]
    yield pd.DataFrame(rows, columns=["feature", "rising", "min_value", "max_value", "rows", "defaults"])


def _bands(part: pd.DataFrame) -> pd.DataFrame:
    """The bands of one feature, in the direction that fits better."""
    fits = []
    for rising in (True, False):
        own = part[part["rising"] == rising].sort_values("min_value")
        pools = pooled(zip(*(own[c].tolist() for c in ("min_value", "max_value", "rows", "defaults"))), rising)
        fits.append((fsum(d - d * d / n for _, _, n, d in pools), pools))
    (up, rising_pools), (down, falling_pools) = fits
    direction, pools = ("falling", falling_pools) if up - down >= SAME_FIT else ("rising", rising_pools)
    rows = [(part["feature"].iloc[0], i, direction, *pool, pool[3] / pool[2]) for i, pool in enumerate(pools, 1)]
    return pd.DataFrame(rows, columns=[c.split()[0] for c in _BANDS.split(", ")])


def monotone_risk_bands(matrix: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Bands of each numeric feature, numbered by rising value, with their default rates."""
    features = numeric_features(matrix) if features is None else features
    if not features:
        return matrix.sparkSession.createDataFrame([], _BANDS)
    ranges = value_counts(matrix, features).repartitionByRange("feature", "value").sortWithinPartitions("feature", "value")
    return ranges.mapInPandas(_pool_ranges, _POOLS).groupBy("feature").applyInPandas(_bands, _BANDS)
