"""Multinomial logistic regression trained with FTRL-Proximal (McMahan et al., 2013), and temperature scaling."""

from dataclasses import dataclass

import numpy as np

_TEMPERATURES = np.geomspace(0.02, 50, 400)


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimizer with per-coordinate learning rates ``alpha / (beta + sqrt(n))`` and elastic-net penalties."""

    alpha: float = 0.5
    beta: float = 0.05
    l1: float = 0.002
    l2: float = 0.01
    epochs: int = 3

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from summed adjusted gradients ``z`` and squared gradients ``n``; 0 where ``|z| <= l1``."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def train(
        self,
        examples: list[tuple[np.ndarray, np.ndarray, int]],
        num_features: int,
        num_classes: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train on (feature indices, feature values, label) examples and return the accumulators ``z`` and ``n``."""
        z = np.zeros((num_features, num_classes), np.float32)
        n = np.zeros((num_features, num_classes), np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for index in rng.permutation(len(examples)):
                active, values, label = examples[index]
                z_active, n_active = z[active], n[active]
                weights = self.weights(z_active, n_active)
                errors = softmax(values @ weights)
                errors[label] -= 1
                gradients = np.outer(values, errors)
                n[active] = n_updated = n_active + gradients**2
                z[active] = (
                    z_active
                    + gradients
                    - (np.sqrt(n_updated) - np.sqrt(n_active)) / self.alpha * weights
                )
        return z, n


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes cross-entropy on held-out labels, or 1 if there are none.

    Labels are Laplace-smoothed; otherwise a perfectly classified set would drive the temperature to 0.
    """
    num_examples, num_classes = logits.shape
    if not num_examples:
        return 1.0
    targets = (1 + num_examples * np.eye(num_classes)[labels]) / (
        num_examples + num_classes
    )
    losses = [
        -(targets * np.log(softmax(logits / temperature) + 1e-300)).sum()
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])
