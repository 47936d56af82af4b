"""Product-code predicates.

Codes are compared as exact strings: ``' 123'`` and ``'123'`` are different
products. A code is valid unless it is NULL or made only of U+0020 spaces
(the empty string included); tabs and non-breaking spaces make it valid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as surrounding white space by the profiling reports:
# space, tab and non-breaking space.
_WHITESPACE_CLASS = "[ \\t\\u00A0]"


def valid_code(code: Column) -> Column:
    """True when the code is neither NULL nor only spaces; never NULL."""
    return code.isNotNull() & (F.btrim(code, F.lit(" ")) != F.lit(""))


def code_reason(code: Column) -> Column:
    """Why a code is invalid: 'null', 'empty' or 'blank'; NULL for a valid code."""
    return (
        F.when(code.isNull(), F.lit("null"))
        .when(code == F.lit(""), F.lit("empty"))
        .when(F.btrim(code, F.lit(" ")) == F.lit(""), F.lit("blank"))
    )


def strip_whitespace(value: Column) -> Column:
    """Remove leading and trailing spaces, tabs and non-breaking spaces."""
    pattern = f"^{_WHITESPACE_CLASS}+|{_WHITESPACE_CLASS}+\\z"
    return F.regexp_replace(value, pattern, "")
