"""The estimator interface used by the grouped operators."""

from __future__ import annotations

from typing import Any

import numpy as np


def decode_subset_masks(masks: np.ndarray, n_features: int) -> np.ndarray:
    """Decode each bitmask into ``n_features`` boolean flags; bit 0 selects the first feature."""
    return (masks[:, None] >> np.arange(n_features) & 1).astype(bool)


class Model:
    """Base class for per-group estimators. Subclass it to use a custom estimator in any job."""

    #: The estimator's name in trial logs and comparisons.
    name: str

    #: The fitted model attributes to persist, mapped to their Spark types.
    summary: dict[str, str] = {}

    def fit(self, x: np.ndarray, y: np.ndarray) -> Any:
        """Fit to at least one complete row, and return an object with ``predict(x)``."""
        raise NotImplementedError

    def predict_subsets(
        self, x: np.ndarray, y: np.ndarray, x_test: np.ndarray
    ) -> np.ndarray:
        """Predict on ``x_test`` once per non-empty feature subset, in bitmask order."""
        n_features = x.shape[1]
        return self.predict_with(
            decode_subset_masks(np.arange(1, 2**n_features), n_features), x, y, x_test
        )

    def predict_with(
        self, subsets: np.ndarray, x: np.ndarray, y: np.ndarray, x_test: np.ndarray
    ) -> np.ndarray:
        """Predict on ``x_test`` once for each boolean feature mask in ``subsets``.

        The default implementation refits for each subset with excluded features set to zero.
        Override this method or :meth:`predict_subsets` to share computation between fits.
        """
        return np.array(
            [self.fit(x * mask, y).predict(x_test * mask) for mask in subsets]
        )
