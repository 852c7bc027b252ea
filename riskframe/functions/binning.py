"""Right-closed equal-width bins and the decision-threshold grid, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bin_edges(n_bins: int) -> list[float]:
    """Interior edges ``k * (1.0 / n_bins)`` for k = 1..n_bins-1, in doubles (0.30000000000000004 ...)."""
    width = 1.0 / n_bins
    return [k * width for k in range(1, n_bins)]


def right_closed_bin(score: Column, n_bins: int) -> Column:
    """Number of interior edges strictly below ``score``: 0 and the first edge fall in bin 0."""
    terms = [F.when(score > F.lit(edge), 1).otherwise(0) for edge in bin_edges(n_bins)]
    total = F.lit(0)
    for term in terms:
        total = total + term
    return total.cast("int")


def grid_index(score: Column, steps: int = 100) -> Column:
    """Number of grid points ``k / steps`` (k = 1..steps-1) at or below ``score``.

    A pair is flagged at threshold ``k / steps`` exactly when ``grid_index >= k``.
    ``floor(score * steps)`` alone is off by one where the product rounds down
    (0.29 * 100 = 28.999999999999996), so it is corrected against the grid doubles.
    """
    c = F.floor(score * F.lit(float(steps)))
    c = F.when((c + 1) / F.lit(float(steps)) <= score, c + 1).otherwise(c)
    c = F.when(c / F.lit(float(steps)) > score, c - 1).otherwise(c)
    return F.least(F.greatest(c, F.lit(0)), F.lit(steps - 1)).cast("int")
