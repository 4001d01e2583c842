"""Softmax and temperature calibration shared by the text classifiers."""

from __future__ import annotations

import numpy as np


def softmax(logits: np.ndarray) -> np.ndarray:
    shifted = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return shifted / shifted.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits with the least log loss on rows the model was not trained on."""
    if not len(logits):
        return 1.0
    temperatures = np.geomspace(0.05, 20, 121)
    losses = [-np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in temperatures]
    return float(temperatures[int(np.argmin(losses))])
