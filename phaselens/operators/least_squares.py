"""Least squares with non-negative coefficients, from the sums of products alone.

The sums have one row and column per coefficient, whatever the number of observations behind them.
"""

from __future__ import annotations

import numpy as np

_SMALL = 1e-12  # relative to the greatest value: counts as zero
_PREFERENCE = 1e-6


def _active_set(products: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """The method of Lawson and Hanson: coefficients enter one at a time where the error falls fastest,
    and leave when they would turn negative."""
    n = len(targets)
    x, used = np.zeros(n), np.zeros(n, bool)
    while True:
        gradient = np.where(used, 0, targets - products @ x)
        enters = int(gradient.argmax())
        if gradient[enters] <= _SMALL * float(np.abs(targets).max()):
            return x
        used[enters] = True
        while True:
            wanted = np.zeros(n)
            wanted[used] = np.linalg.solve(products[np.ix_(used, used)], targets[used])
            leaves = used & (wanted <= 0)
            if not leaves.any():
                break
            share = (x[leaves] / (x[leaves] - wanted[leaves])).min()
            x = np.where(used, x + share * (wanted - x), 0)
            used &= x > _SMALL * float(x.max())
            x[~used] = 0
        x = wanted


def non_negative_least_squares(products: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Coefficients of 0 or more with the least squared error, for ``products`` = X'X and ``targets`` =
    X'y. If several reach it, those whose own sum of squares is smallest."""
    if not (products.any() and (targets > 0).any()):
        return np.zeros(len(targets))
    # A slight preference for small coefficients decides ties; then it is taken out of those in use.
    scale = products.diagonal().max()
    x = _active_set(products / scale + _PREFERENCE * np.eye(len(targets)), targets / scale)
    used = x > _SMALL * float(x.max())
    exact = np.zeros(len(targets))
    exact[used] = np.linalg.lstsq(products[np.ix_(used, used)] / scale, targets[used] / scale, rcond=1e-12)[0]
    return exact if (exact >= 0).all() else x
