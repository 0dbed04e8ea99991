"""Reproducible per-row random draws from a keyed hash.

A draw is the first 8 hex digits of MD5 of the UTF-8 text ``seed:field:id`` read
as an integer and divided by 2^32, so it lies in [0, 1). It depends only on the
seed, the field name and the row's id, never on partitioning or execution order,
and any engine with MD5 reproduces it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_draw(seed: int | str, field: str, row_id: Column) -> Column:
    key = F.concat_ws(":", F.lit(str(seed)), F.lit(field), row_id.cast("string"))
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def uniform_int(seed, field: str, row_id: Column, low: int, high: int) -> Column:
    """Integer uniform over [low, high], both included."""
    span = high - low + 1
    return (F.floor(uniform_draw(seed, field, row_id) * span) + low).cast("bigint")


def normal_draw(seed, field: str, row_id: Column, mean: float, stddev: float) -> Column:
    """Normal draw by the Box-Muller transform of two independent uniform draws."""
    u1 = F.lit(1.0) - uniform_draw(seed, field + ".u1", row_id)
    u2 = uniform_draw(seed, field + ".u2", row_id)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(6.283185307179586) * u2)
    return F.lit(mean) + F.lit(stddev) * z


def weighted_pick(draw: Column, values: list, weights: list | None = None) -> Column:
    """The first value whose cumulative weight share is at least ``draw``.

    Weights need not sum to 1 and default to equal weights; values and weights
    of different lengths are an error.
    """
    if weights is None:
        weights = [1.0] * len(values)
    if len(weights) != len(values):
        raise ValueError(f"{len(values)} values but {len(weights)} weights")
    if not values:
        raise ValueError("no values to choose from")
    total = float(sum(weights))
    if total <= 0:
        raise ValueError("weights must sum to a positive number")
    expr = None
    cumulative = 0.0
    for value, weight in zip(values, weights):
        cumulative += weight
        cond = draw <= F.lit(cumulative / total)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(values[-1]))
