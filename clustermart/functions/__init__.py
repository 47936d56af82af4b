"""Column expressions shared by the operators."""

from clustermart.functions.codes import code_reason, strip_whitespace, valid_code
from clustermart.functions.ranges import (
    failed_features,
    in_range,
    is_clean,
    is_missing,
    passes_range,
    value_class,
)

__all__ = [
    "code_reason",
    "failed_features",
    "in_range",
    "is_clean",
    "is_missing",
    "passes_range",
    "strip_whitespace",
    "valid_code",
    "value_class",
]
