"""Keeping an expensive per-row parse in one place in the plan.

Catalyst pushes a filter below a projection by substituting the projected
expressions into the filter condition. For cheap columns that is a win; for
a JSON or CSV parse it means the parse runs once inside the filter and again
in the projection above it, and the enlarged expression tree can fall out of
whole-stage code generation. ``parse_once`` passes the parsed columns through
a one-element generator: a filter on them stays above the generator, so each
row is parsed exactly once, and the whole stage still compiles to one
generated function.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parse_once(df: DataFrame, keep: Sequence[str], parsed: Sequence[str]) -> DataFrame:
    """Pass ``parsed`` columns through a generator boundary, keeping ``keep``."""
    return df.select(*keep, F.inline(F.array(F.struct(*parsed))))
