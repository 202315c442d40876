"""One-weight trend models fitted by full-batch gradient descent.

The model is ``y ~ w * x`` with no intercept, fitted the way a classic
least-squares SGD trainer does with a full batch each step: starting from
w = 0, step t (1..iterations) moves ``w -= step / sqrt(t) * (a * w - b)``
with ``a = mean(x * x)`` and ``b = mean(x * y)``, and training stops after
step t when t > 1 and the change is below ``tol * max(|w|, 1)``.

Because each step needs only the two means, one grouped aggregation over the
training rows followed by a per-group fold (``F.aggregate`` over a sequence)
fits any number of models in a single pass over the data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def sgd_fold(a: Column, b: Column, iterations: int = 100, step: float = 0.001,
             tol: float = 0.001) -> Column:
    """A struct ``(w double, t int, done boolean)``: the weight after the
    descent, and the last step taken."""
    init = F.struct(F.lit(0.0).alias("w"), F.lit(0).alias("t"), F.lit(False).alias("done"))

    def advance(acc: Column, t: Column) -> Column:
        w_prev = acc["w"]
        w_next = w_prev - (F.lit(step) / F.sqrt(t.cast("double"))) * (a * w_prev - b)
        converged = (t > 1) & (F.abs(w_next - w_prev)
                               < F.lit(tol) * F.greatest(F.abs(w_next), F.lit(1.0)))
        moved = F.struct(w_next.alias("w"), t.alias("t"), converged.alias("done"))
        return F.when(acc["done"], acc).otherwise(moved)

    return F.aggregate(F.sequence(F.lit(1), F.lit(iterations)), init, advance)


def predict(weight: Column, x: float) -> Column:
    """``weight * x`` (the model has no intercept)."""
    return weight * F.lit(x)


def descend_arrays(a, b, iterations: int = 100, step: float = 0.001, tol: float = 0.001):
    """The same descent for many models at once with numpy: ``a`` and ``b``
    are arrays of the models' means. Returns (weights, steps taken). Every
    operation is an IEEE double add, multiply, divide or square root in the
    same order as :func:`sgd_fold`, so results are identical."""
    a = np.asarray(a, dtype="float64")
    b = np.asarray(b, dtype="float64")
    w = np.zeros_like(a)
    steps = np.zeros(a.shape, dtype="int32")
    live = ~(np.isnan(a) | np.isnan(b))
    for t in range(1, iterations + 1):
        if not live.any():
            break
        rate = step / np.sqrt(float(t))
        w_next = w - rate * (a * w - b)
        converged = (t > 1) & (np.abs(w_next - w) < tol * np.maximum(np.abs(w_next), 1.0))
        w = np.where(live, w_next, w)
        steps = np.where(live, t, steps)
        live = live & ~converged
    return w, steps


def descend_udf(iterations: int = 100, step: float = 0.001, tol: float = 0.001):
    """Arrow-batched pandas UDF over columns (a, b) returning struct(w, t):
    the descent for a whole batch of models in a few vectorized passes."""
    @F.pandas_udf("w double, t int")
    def descend(a: pd.Series, b: pd.Series) -> pd.DataFrame:
        w, t = descend_arrays(a.to_numpy(dtype="float64", na_value=float("nan")),
                              b.to_numpy(dtype="float64", na_value=float("nan")),
                              iterations, step, tol)
        return pd.DataFrame({"w": w, "t": t})

    return descend
