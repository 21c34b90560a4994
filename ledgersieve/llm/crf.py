"""A binary linear-chain conditional random field (CRF), vectorized over a batch of chains.

Forward and backward messages are products of 2x2 transfer matrices. They are computed with a
parallel prefix scan, so a batch takes few array operations even with many long chains.
"""

from typing import NamedTuple

import numpy as np

from ledgersieve.llm.training import minimize_with_adam

# Emission score limit. Beyond it, probabilities are saturated and products could underflow.
_MAX_EVIDENCE = 100.0


class Chains(NamedTuple):
    """Concatenated chains: an (item, feature) matrix and a mask marking the start of each chain."""

    features: np.ndarray
    is_first: np.ndarray

    @property
    def neighbourhoods(self) -> np.ndarray:
        """Indices of the previous, current and next item, clamped at chain boundaries."""
        indices = np.arange(len(self.is_first))
        return np.stack(
            [indices - ~self.is_first, indices, indices + ~np.roll(self.is_first, -1)]
        )


class Field(NamedTuple):
    """CRF weights for label 1 relative to label 0."""

    evidence: np.ndarray  # Emission weights: (feature, previous/current/next item)
    transitions: np.ndarray  # (previous label, label)

    def marginals(self, chains: Chains) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its whole chain."""
        return self.pair_marginals(chains)[:, 1].sum(axis=0)

    def pair_marginals(self, chains: Chains) -> np.ndarray:
        """Return pairwise marginal probabilities, indexed by (previous label, label, item)."""
        has_previous = ~chains.is_first
        context_scores = (chains.features @ self.evidence).T
        emissions = np.take_along_axis(
            context_scores, chains.neighbourhoods, axis=1
        ).sum(axis=0)
        # The matrix of a chain's first item has equal rows, decoupling it from the previous chain.
        scores = self.transitions[:, :, None] * has_previous
        scores[:, 1] += emissions.clip(-_MAX_EVIDENCE, _MAX_EVIDENCE)
        transfer = np.exp(scores)

        forward = transfer.copy()
        backward = transfer.copy()
        max_length = np.diff(
            np.flatnonzero(chains.is_first), append=len(has_previous)
        ).max(initial=0)
        for span in (1 << power for power in range(int(max_length - 1).bit_length())):
            forward[..., span:] = _normalized_matmul(
                forward[..., :-span], forward[..., span:]
            )
            backward[..., :-span] = _normalized_matmul(
                backward[..., :-span], backward[..., span:]
            )
        transfer[..., 1:] *= forward[..., :-1].sum(axis=0)[:, None]
        transfer[..., :-1] *= backward[..., 1:].sum(axis=1)[None]
        return transfer / transfer.sum(axis=(0, 1))

    def gradients(self, chains: Chains, labels: np.ndarray) -> "Field":
        """Return the gradient of the negative log-likelihood: expected minus observed counts."""
        has_previous = ~chains.is_first
        residuals = self.pair_marginals(chains)
        residuals[np.roll(labels, 1), labels, np.arange(len(labels))] -= 1
        error = residuals[:, 1].sum(axis=0)
        context_errors = np.stack(
            [np.bincount(idx, error, len(error)) for idx in chains.neighbourhoods]
        )
        return Field(
            (context_errors @ chains.features).T, (residuals * has_previous).sum(axis=2)
        )


def fit_field(chains: Chains, labels: np.ndarray, steps: int, penalty: float) -> Field:
    """Fit a CRF by maximizing the likelihood of the labels with L2 regularization."""
    model = Field(np.zeros((chains.features.shape[1], 3)), np.zeros((2, 2)))

    def compute_gradients() -> list[np.ndarray]:
        grads = model.gradients(chains, labels)
        return [grad + penalty * weight for grad, weight in zip(grads, model)]

    if len(labels):
        minimize_with_adam(model, compute_gradients, steps, rate=0.2)
    return model


def _normalized_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the matrix product for each item, normalized to sum to one."""
    product = left[:, :1] * right[None, 0] + left[:, 1:] * right[None, 1]
    product /= product.sum(axis=(0, 1))
    return product
