"""Right-closed binning into labelled bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import _col

# Tenure bands in months, right-closed: (0,6], (6,12], (12,24], (24,48], (48,72].
TENURE_EDGES = (0, 6, 12, 24, 48, 72)
TENURE_LABELS = ("0-6m", "7-12m", "13-24m", "25-48m", "49-72m")


def band_index(c: str | Column, edges=TENURE_EDGES) -> Column:
    """1-based index of the right-closed band (edges[i-1], edges[i]] holding the value, else null."""
    x = _col(c)
    expr = None
    for i in range(1, len(edges)):
        cond = (x > edges[i - 1]) & (x <= edges[i])
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def band_label(index: Column, labels=TENURE_LABELS) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in labels]), index)
