"""Parsers for the text the landing layer stores numbers, flags and times as.

Raw records keep every scalar as text, because the upstream APIs send counters as numbers,
strings such as ``"1.2k"`` or nothing at all. These parsers turn text into typed values and
give NULL for anything they cannot read, instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer is an optional sign followed by ASCII decimal digits, after trimming.
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Text spellings of true and false, compared after trimming and lower-casing.
_TRUE_WORDS = ["true", "t", "yes", "y", "1"]
_FALSE_WORDS = ["false", "f", "no", "n", "0"]
# An ISO 8601 date or date-time: YYYY-MM-DD, optionally followed by a time part.
_ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\z"
# A trailing zone designator: Z or a numeric offset.
_HAS_ZONE = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"
_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_long(c: Column | str) -> Column:
    """The integer the trimmed text spells (optional sign, decimal digits), else NULL.

    Values that do not fit in 64 bits also become NULL.
    """
    t = F.trim(_as_col(c))
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast("bigint"))


def parse_bool(c: Column | str) -> Column:
    """true/false from true/false, t/f, yes/no, y/n or 1/0 in any case, trimmed; else NULL."""
    t = F.lower(F.trim(_as_col(c)))
    return F.when(t.isin(_TRUE_WORDS), F.lit(True)).when(t.isin(_FALSE_WORDS), F.lit(False))


def parse_instant(c: Column | str) -> Column:
    """An instant from ISO 8601 text; an offset is honoured and no offset means UTC.

    A string without a zone designator is read in UTC by giving it an explicit ``+00:00``, so
    the result does not depend on the session time zone. Unparsable text gives NULL.
    """
    t = F.trim(_as_col(c))
    date_only = t.rlike(_ISO_DAY)
    # A bare date ends in "-DD", which looks like an offset, so it is recognised first.
    with_zone = (
        F.when(date_only, F.concat(t, F.lit("T00:00:00+00:00")))
        .when(t.rlike(_HAS_ZONE), t)
        .otherwise(F.concat(t, F.lit("+00:00")))
    )
    return F.when(t.rlike(_ISO_DATE_TIME), with_zone.try_cast("timestamp"))


def parse_date(c: Column | str) -> Column:
    """A date from ``YYYY-MM-DD`` text, else NULL."""
    t = _as_col(c)
    return F.when(t.rlike(_ISO_DAY), t.try_cast("date"))
