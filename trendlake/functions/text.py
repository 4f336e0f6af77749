"""Text and list cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A LaTeX-style command with one braced argument, such as \textbf{Fast}: ASCII letters for the
# name and a body without a closing brace. It is replaced by its body.
_COMMAND_WITH_BODY = r"\\[A-Za-z]+\{([^}]*)\}"
# An inline math span between two dollar signs; it is deleted.
_DOLLAR_SPAN = r"\$[^$]*\$"


def strip_title_markup(c: Column) -> Column:
    """Unwrap ``\\cmd{body}``, then delete ``$...$`` spans, one left-to-right pass each, then trim.

    Nested commands are unwrapped one level only and inner spaces are kept, so
    ``\\a{\\b{x}}`` becomes ``\\b{x}`` and ``\\textbf{Fast} $O(n)$ sort`` becomes
    ``Fast  sort``.
    """
    unwrapped = F.regexp_replace(c, _COMMAND_WITH_BODY, "$1")
    return F.trim(F.regexp_replace(unwrapped, _DOLLAR_SPAN, ""))


def distinct_keep_order(c: Column) -> Column:
    """The list without repeats, first occurrences kept in order; NULL becomes ``[]``."""
    return F.coalesce(F.array_distinct(c), F.array().cast("array<string>"))
