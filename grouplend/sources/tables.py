"""Reading the source tables with their declared schemas, and writing results.

A source is either a directory holding ``<table>.parquet`` files / folders,
or a JDBC URL.  Each table is read lazily on first use, its columns are
checked against the declared schema and cast to the declared types; the
projection sits directly on the scan, so Catalyst still prunes columns and
pushes filters into Parquet.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grouplend.sources.schemas import OPTIONAL_SCHEMAS, SCHEMAS


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or stores an incompatible type."""


_INTEGRAL_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}


def _can_hold(declared: T.DataType, actual: T.DataType) -> bool:
    """Whether values of ``actual`` fit ``declared`` without loss."""
    if declared == actual:
        return True
    d, a = type(declared), type(actual)
    if d in _INTEGRAL_RANK and a in _INTEGRAL_RANK:
        return _INTEGRAL_RANK[a] <= _INTEGRAL_RANK[d]
    if d is T.DoubleType and (a in _INTEGRAL_RANK or a in (T.FloatType, T.DecimalType)):
        return True
    if d is T.TimestampType and a in (T.TimestampNTZType, T.DateType):
        return True
    if d is T.StringType and a is T.VarcharType:
        return True
    if isinstance(declared, T.ArrayType) and isinstance(actual, T.ArrayType):
        return _can_hold(declared.elementType, actual.elementType)
    return False


def conform(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Check ``df`` against the declared schema and project it onto it."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif not _can_hold(field.dataType, actual[field.name]):
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(
        *[
            F.col(f.name) if actual[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def declared_schema(name: str) -> T.StructType:
    if name in SCHEMAS:
        return SCHEMAS[name]
    if name in OPTIONAL_SCHEMAS:
        return OPTIONAL_SCHEMAS[name]
    raise KeyError(f"no declared schema for table {name!r}")


def read_table(spark: SparkSession, source: str, name: str, jdbc_options: Mapping[str, str] | None = None) -> DataFrame:
    """One source table with its declared schema.

    ``source`` is a directory of Parquet tables, or a ``jdbc:`` URL; for JDBC,
    ``jdbc_options`` may carry ``partitionColumn``, ``lowerBound``,
    ``upperBound`` and ``numPartitions`` so large tables are read in parallel.
    """
    schema = declared_schema(name)
    if source.startswith("jdbc:"):
        reader = spark.read.format("jdbc").option("url", source).option("dbtable", name)
        for key, value in (jdbc_options or {}).items():
            reader = reader.option(key, value)
        raw = reader.load()
    else:
        raw = spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")
    return conform(raw, schema, name)


class Tables(Mapping):
    """Lazily loaded source tables of one snapshot, keyed by table name.

    Entries may also be supplied directly as DataFrames (tests, derived inputs).
    """

    def __init__(self, spark: SparkSession, source: str | None = None, frames: Mapping[str, DataFrame] | None = None,
                 jdbc_options: Mapping[str, str] | None = None):
        self.spark = spark
        self.source = source
        self.jdbc_options = jdbc_options
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.source is None:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.source, name, self.jdbc_options)
        return self._frames[name]

    def get_optional(self, name: str) -> DataFrame | None:
        """A table that may be absent from the source (returns None then)."""
        try:
            return self[name]
        except KeyError:
            return None
        except Exception as exc:  # a missing path surfaces as an analysis error
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return None
            raise

    def with_frames(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.source, merged, self.jdbc_options)

    def __iter__(self):
        return iter(self._frames)

    def __len__(self) -> int:
        return len(self._frames)


def load_tables(spark: SparkSession, source: str, names: Iterable[str] | None = None,
                jdbc_options: Mapping[str, str] | None = None) -> Tables:
    """The named tables (all twelve by default), validated eagerly against their schemas."""
    tables = Tables(spark, source, jdbc_options=jdbc_options)
    for name in names or SCHEMAS:
        tables[name]
    return tables


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Iterable[str] | None = None) -> str:
    """Write a result table as Parquet and return its path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
