"""Least-squares fit per n-gram with NumPy, as an independent check of the closed form.

The rows are those of ``operators.fit.model_inputs``: one row per modelled
n-gram holding its zero-filled series N, L and R. Arrow hands them to Python
in batches; each batch is stacked into (rows, years) matrices and solved in
one call to NumPy's batched pseudo-inverse on the centred regressors, which
gives the minimum-norm slopes when L and R are collinear or constant. There is
no Python loop per n-gram and no shuffle: a row already holds a whole group.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# The batch functions travel to the Python workers by value, so executors do
# not need this package installed; NumPy and pandas are imported there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEMA = "ngram string, coef_l double, coef_r double, ic double"


def _solve(batch: pd.DataFrame) -> pd.DataFrame:
    y = np.stack(batch["frequency_n"].to_numpy()).astype(np.float64)
    x = np.stack(
        [
            np.stack(batch["frequency_l"].to_numpy()).astype(np.float64),
            np.stack(batch["frequency_r"].to_numpy()).astype(np.float64),
        ],
        axis=-1,
    )
    y_mean = y.mean(axis=1)
    x_mean = x.mean(axis=1)
    beta = np.linalg.pinv(x - x_mean[:, None, :]) @ (y - y_mean[:, None])[..., None]
    coef_l, coef_r = beta[:, 0, 0], beta[:, 1, 0]
    ic = y_mean - coef_l * x_mean[:, 0] - coef_r * x_mean[:, 1]
    return pd.DataFrame({"ngram": batch["ngram"], "coef_l": coef_l, "coef_r": coef_r, "ic": ic})


def _fit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            yield _solve(batch)


def ols_by_numpy(inputs: DataFrame) -> DataFrame:
    """(ngram, coef_l, coef_r, ic) from ``frequency_n``, ``frequency_l``, ``frequency_r``."""
    return inputs.select("ngram", "frequency_n", "frequency_l", "frequency_r").mapInPandas(
        _fit_batches, SCHEMA
    )
