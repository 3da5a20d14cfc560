"""The Adam optimiser (Kingma and Ba, 2015) for small NumPy models."""

from collections.abc import Sequence

import numpy as np


class Adam:
    """Adam optimiser that updates the given parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._states = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        for (param, first_moment, second_moment), gradient in zip(
            self._states, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            param -= (
                learning_rate
                * first_moment
                / (1 - 0.9**self._steps)
                / (np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-8)
            )
