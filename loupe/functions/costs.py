"""Expected path length of an unsuccessful search, c(n), used by isolation forests.

Two arithmetic modes are supported:

* ``standard`` -- the published form ``2(ln(n-1) + gamma) - 2(n-1)/n`` with
  c(n) = 0 for n <= 1 and c(2) = 1.
* ``compat`` -- the integer variant kept for models trained with it:
  ``floor(2(ln(n-1) + gamma) - 1)`` for n >= 2 and 1 for n <= 1.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Euler-Mascheroni constant as used by the leaf adjustment.
EULER_GAMMA = 0.5772156649

MODES = ("standard", "compat")


def check_mode(mode: str) -> str:
    if mode not in MODES:
        raise ValueError(f"unknown forest mode {mode!r}; expected one of {MODES}")
    return mode


def leaf_adjustment(size: Column, mode) -> Column:
    """c(size) as a column; ``mode`` may be a literal string or a column."""
    n = size.cast("double")
    harmonic = F.log(F.greatest(n - 1.0, F.lit(1.0))) + F.lit(EULER_GAMMA)
    standard = (F.when(n <= 1, F.lit(0.0))
                .when(n == 2, F.lit(1.0))
                .otherwise(2.0 * harmonic - 2.0 * (n - 1.0) / n))
    compat = F.when(n <= 1, F.lit(1.0)).otherwise(F.floor(2.0 * harmonic - 1.0).cast("double"))
    mode_col = mode if isinstance(mode, Column) else F.lit(check_mode(mode))
    return F.when(mode_col == "compat", compat).otherwise(standard)


def leaf_adjustment_np(size: np.ndarray, mode: str) -> np.ndarray:
    """Vectorised c(size) for NumPy arrays (used inside Arrow batch functions)."""
    n = np.asarray(size, dtype=np.float64)
    with np.errstate(divide="ignore", invalid="ignore"):
        harmonic = np.log(np.maximum(n - 1.0, 1.0)) + EULER_GAMMA
        if mode == "compat":
            return np.where(n <= 1, 1.0, np.floor(2.0 * harmonic - 1.0))
        out = 2.0 * harmonic - 2.0 * (n - 1.0) / np.where(n == 0, 1.0, n)
        return np.where(n <= 1, 0.0, np.where(n == 2, 1.0, out))


def leaf_adjustment_scalar(size: int, mode: str) -> float:
    return float(leaf_adjustment_np(np.array([size]), check_mode(mode))[0])


def normaliser(mode: str, n_train: int, sample_size: int) -> float:
    """Score normaliser: c(n_train) in compat mode, c(min(sample_size, n_train)) in standard."""
    n = n_train if mode == "compat" else min(sample_size, n_train)
    return leaf_adjustment_scalar(n, mode)


def default_height(mode: str, sample_size: int) -> int:
    """Height limit: ceil(ln psi) in compat mode, ceil(log2 psi) in standard mode."""
    if mode == "compat":
        return int(math.ceil(math.log(sample_size)))
    return int(math.ceil(math.log2(sample_size)))
