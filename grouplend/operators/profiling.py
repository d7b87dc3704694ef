"""Profiling of the feature matrix and the source tables.

Each profile is one aggregate over the whole frame -- every column's
statistic in the same pass -- reshaped with ``unpivot`` into one row per
column.  Only that small result leaves the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY_COLUMNS = ("installment_id",)
LABEL_COLUMN = "fpd"

# Deviation bands, checked in order; the first upper bound the deviation is
# below names its band.
STD_BANDS = [
    (0.01, "Near Zero Std"),
    (1.0, "Low Std"),
    (100.0, "Medium Std"),
    (10000.0, "High Std"),
]
NAN_BAND, ZERO_BAND, TOP_BAND = "NaN Std (Drop)", "Zero Std (Drop)", "Very High Std"


def numeric_features(df: DataFrame, exclude=(*KEY_COLUMNS, LABEL_COLUMN)) -> list[str]:
    """Integer and floating columns; booleans and text are not numeric."""
    kinds = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, kinds) and f.name not in exclude]


def text_features(df: DataFrame, exclude=(*KEY_COLUMNS, LABEL_COLUMN)) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def boolean_features(df: DataFrame, exclude=(*KEY_COLUMNS, LABEL_COLUMN)) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.BooleanType) and f.name not in exclude]


def _long_form(row_df: DataFrame, names: list[str], fields: dict[str, str], name_col: str) -> DataFrame:
    """Turn a one-row frame of ``<field>__<column>`` values into one row per column."""
    structs = [
        F.struct(F.lit(c).alias(name_col), *[F.col(f"{field}__{c}").alias(field) for field in fields])
        for c in names
    ]
    exploded = row_df.select(F.explode(F.array(*structs)).alias("_r"))
    return exploded.select(f"_r.{name_col}", *[F.col(f"_r.{field}").cast(t).alias(field) for field, t in fields.items()])


def null_profile(df: DataFrame, exclude=KEY_COLUMNS) -> DataFrame:
    """Null count per column with at least one null."""
    names = [c for c in df.columns if c not in exclude]
    if not names:
        return df.sparkSession.createDataFrame([], "column_name string, null_count bigint")
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"null_count__{c}") for c in names])
    return _long_form(row, names, {"null_count": "bigint"}, "column_name").filter(F.col("null_count") > 0)


def column_spread(df: DataFrame, names: list[str]) -> DataFrame:
    """Sample deviation, minimum, maximum and non-null count per numeric column."""
    if not names:
        return df.sparkSession.createDataFrame([], "feature string, std double, min double, max double, n bigint")
    aggs = []
    for c in names:
        x = F.col(c).cast("double")
        aggs += [F.stddev_samp(x).alias(f"std__{c}"), F.min(x).alias(f"min__{c}"), F.max(x).alias(f"max__{c}"),
                 F.count(x).alias(f"n__{c}")]
    row = df.agg(*aggs)
    return _long_form(row, names, {"std": "double", "min": "double", "max": "double", "n": "bigint"}, "feature")


def std_report(df: DataFrame) -> DataFrame:
    """Sample standard deviation per numeric feature (null under two values)."""
    return column_spread(df, numeric_features(df)).select("feature", "std")


def band_expression(std: F.Column, constant: F.Column) -> F.Column:
    expr = F.when(std.isNull(), F.lit(NAN_BAND)).when(constant | (std == 0), F.lit(ZERO_BAND))
    for bound, name in STD_BANDS:
        expr = expr.when(std < bound, F.lit(name))
    return expr.otherwise(F.lit(TOP_BAND))


def std_bands(df: DataFrame) -> DataFrame:
    """Deviation band per numeric feature; a column whose values are all equal is 'Zero'.

    Equality is decided by min = max, so a constant that a distributed sum
    leaves with rounding noise in its deviation is still recognised.
    """
    spread = column_spread(df, numeric_features(df))
    constant = (F.col("n") >= 2) & (F.col("min") == F.col("max"))
    return spread.select("feature", "std", band_expression(F.col("std"), constant).alias("band"))


def categorical_profile(df: DataFrame) -> DataFrame:
    """Rows per (feature, value) for text and boolean features; null is its own value."""
    names = text_features(df) + boolean_features(df)
    if not names:
        return df.sparkSession.createDataFrame([], "feature string, value string, rows bigint")
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in names])
    return (
        df.select(F.explode(pairs).alias("_p"))
        .groupBy("_p.feature", "_p.value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def approx_feature_quantiles(df: DataFrame, probabilities=(0.25, 0.5, 0.75), accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per numeric feature (rank error about n / accuracy)."""
    names = numeric_features(df)
    if not names:
        return df.sparkSession.createDataFrame([], "feature string, p25 double, p50 double, p75 double")
    row = df.agg(
        *[F.percentile_approx(F.col(c).cast("double"), list(probabilities), accuracy).alias(f"q__{c}") for c in names]
    )
    long = _long_form(row, names, {"q": "array<double>"}, "feature")
    return long.select("feature", *[F.col("q")[i].alias(f"p{int(p * 100)}") for i, p in enumerate(probabilities)])


def approx_distinct_profile(tables: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Approximate distinct count (HyperLogLog++) and exact non-null count per source column.

    Every table is reshaped to (table, column, 64-bit value hash) rows for its
    non-null values and all of them are grouped by (table, column): each task
    keeps one small sketch per column, so memory does not grow with the data
    and a wide table does not build one huge aggregation buffer.
    """
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for name, df in tables.items():
        pairs = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.xxhash64(F.col(c)).alias("h"), F.col(c).isNotNull().alias("nn"))
            for c in df.columns
        ])
        parts.append(df.select(F.lit(name).alias("table_name"), F.explode(pairs).alias("_p"))
                     .select("table_name", "_p.column_name", "_p.h", "_p.nn"))
    values = parts[0]
    for part in parts[1:]:
        values = values.unionByName(part)
    stats = values.filter(F.col("nn")).groupBy("table_name", "column_name").agg(
        F.approx_count_distinct("h", rsd).alias("distinct_values"), F.count(F.lit(1)).alias("non_null")
    )
    catalogue = spark.createDataFrame(
        [(name, c) for name, df in tables.items() for c in df.columns], "table_name string, column_name string"
    )
    return catalogue.join(stats, ["table_name", "column_name"], "left").select(
        "table_name", "column_name",
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("long").alias("distinct_values"),
        F.coalesce(F.col("non_null"), F.lit(0)).cast("long").alias("non_null"),
    )
