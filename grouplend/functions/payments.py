"""Reading the collection system's payment-time text.

``paid_at`` arrives as text: ISO date-times with an offset, with ``Z``, with
no offset (meaning UTC), bare dates (00:00 UTC), or junk such as ``N/A`` and
``31/12/2024 10:00``.  Only ISO shapes are accepted; everything else, and
shapes that name an impossible date, read as unpaid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date, optionally followed by a time (space or T separator), an optional
# fraction and an optional Z or +HH:MM / -HH:MM offset.
ISO_PAYMENT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?)?$"
)
_HAS_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]"
_HAS_ZONE = r"(Z|[+-][0-9]{2}:[0-9]{2})$"


def _trimmed(text: Column) -> Column:
    return F.trim(text)


def parse_payment_time(text: Column) -> Column:
    """paid_at text to a UTC instant (``timestamp``); null when absent or unreadable.

    The offset is made explicit before the cast, so the result does not
    depend on the session time zone.
    """
    t = _trimmed(text)
    explicit = (
        F.when(~t.rlike(_HAS_TIME), F.concat(t, F.lit(" 00:00:00Z")))
        .when(~t.rlike(_HAS_ZONE), F.concat(t, F.lit("Z")))
        .otherwise(t)
    )
    return F.when(t.rlike(ISO_PAYMENT_PATTERN), F.try_to_timestamp(explicit))


def is_unreadable_payment(text: Column) -> Column:
    """paid_at is present and non-blank but does not read as a time."""
    t = _trimmed(text)
    return t.isNotNull() & (F.length(t) > 0) & parse_payment_time(text).isNull()


# DuckDB form of ``parse_payment_time`` over a ``paid_at`` column, for equivalent SQL.
PAID_TIME_EXPR = r"""CASE WHEN regexp_full_match(trim(paid_at),
    '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
  THEN TRY_CAST(CASE WHEN length(trim(paid_at)) = 10 THEN trim(paid_at) || ' 00:00:00+00:00'
                     WHEN regexp_matches(trim(paid_at), '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN trim(paid_at)
                     ELSE trim(paid_at) || '+00:00' END AS TIMESTAMPTZ) END"""
