"""Whether a text is one JSON value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_one_value(body: Column, opening: str) -> Column:
    """The whole text is a single JSON object (``opening`` is ``{``) or array (``[``).

    The text is read as the first of two elements of a list, the second being its own digest, which no text
    holds. So white space around it is fine, and a second value, anything after the end, a missing end, an
    end too many and single quotes are not. NULL is no value.
    """
    digest = F.md5(body)
    elements = F.from_json(F.concat(F.lit("["), body, F.lit(', "'), digest, F.lit('"]')), "array<string>", {"allowSingleQuotes": "false"})
    own_end = (F.size(elements) == 2) & (F.get(elements, F.lit(1)) == digest)
    return F.coalesce(own_end & F.get(elements, F.lit(0)).startswith(opening), F.lit(False))
