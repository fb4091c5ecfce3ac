"""Text functions for line streams."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def upper_full(value: Column) -> Column:
    """Upper case with the full Unicode mapping: ``ß`` becomes ``SS``, ``ﬁ`` becomes ``FI``."""
    return F.upper(value)
