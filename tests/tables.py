"""Building small source tables with the declared schemas for tests."""

from __future__ import annotations

import datetime as dt

from grouplend.sources.schemas import OPTIONAL_SCHEMAS, SCHEMAS
from grouplend.sources.tables import Tables


def ts(text: str) -> dt.datetime:
    """An aware UTC datetime from 'YYYY-MM-DD HH:MM[:SS]'."""
    value = dt.datetime.fromisoformat(text)
    return value.replace(tzinfo=dt.timezone.utc) if value.tzinfo is None else value


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def table(spark, name: str, rows: list[dict]):
    schema = SCHEMAS.get(name) or OPTIONAL_SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def tables(spark, **named_rows) -> Tables:
    """A Tables view over small in-memory tables; unnamed source tables are empty."""
    frames = {name: table(spark, name, named_rows.get(name, [])) for name in SCHEMAS}
    for name in OPTIONAL_SCHEMAS:
        if name in named_rows:
            frames[name] = table(spark, name, named_rows[name])
    return Tables(spark, None, frames)


def rows_by(df, key: str) -> dict:
    return {r[key]: r.asDict() for r in df.collect()}
