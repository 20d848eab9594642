"""A binary linear-chain conditional random field (CRF; Lafferty et al., 2001).

A label sequence scores ``features @ weights`` for each item labelled 1, plus ``coupling`` for each
adjacent pair with the same label. Sequences are batched by concatenating their items into one
array, with ``lengths`` giving the length of each sequence.
"""

from dataclasses import dataclass

import numpy as np

from martwright.llm.arrays import list_indices_and_positions
from martwright.llm.fitting import minimise, sigmoid

# Typical label variance under a fitted CRF. Only affects convergence speed.
_TYPICAL_VARIANCE = 0.01


@dataclass(frozen=True)
class ChainCrf:
    weights: np.ndarray
    coupling: float

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its full sequence."""
        forward, backward = self._forward_backward(features, lengths)
        return sigmoid(forward + backward)

    def fitted(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        penalty: float,
    ) -> "ChainCrf":
        """Fit a new CRF by MAP estimation, with a Gaussian prior centred on this model."""
        prior = np.append(self.weights, self.coupling)
        # Features are correlated, so optimise in whitened coordinates for much faster convergence.
        gram_matrix = np.pad(features.T @ features, (0, 1))
        gram_matrix[-1, -1] = len(features)
        eigenvalues, basis = np.linalg.eigh(gram_matrix * _TYPICAL_VARIANCE)
        basis /= np.sqrt(eigenvalues + penalty)

        def build_crf(point: np.ndarray) -> ChainCrf:
            *weights, coupling = prior + basis @ point
            return ChainCrf(np.array(weights), coupling)

        def objective(point: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = build_crf(point).loss(features, labels, lengths)
            delta = basis @ point
            return (
                loss + penalty * (delta @ delta) / 2,
                (gradient + penalty * delta) @ basis,
            )

        return build_crf(minimise(objective, np.zeros(len(prior))))

    def loss(
        self, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient w.r.t. the weights and coupling."""
        forward, backward = self._forward_backward(features, lengths)
        marginals = sigmoid(forward + backward)
        has_next = np.roll(list_indices_and_positions(lengths)[1] > 0, -1)
        signs = 2.0 * labels - 1
        # The sequence probability factorises into each label's probability given the next label.
        conditional_logits = forward + self.coupling * np.roll(signs, -1) * has_next
        next_marginals = np.roll(marginals, -1)
        same_label_prob = next_marginals * sigmoid(self.coupling + forward)
        same_label_prob += (1 - next_marginals) * sigmoid(self.coupling - forward)
        coupling_gradient = np.sum(
            (same_label_prob - (labels == np.roll(labels, -1)))[has_next]
        )
        loss = np.logaddexp(0, -signs * conditional_logits).sum()
        return loss, np.append(features.T @ (marginals - labels), coupling_gradient)

    def _forward_backward(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return forward and backward log-odds of label 1. Only forward includes the unary term."""
        unary = features @ self.weights
        return (
            unary + self._messages(unary, lengths),
            self._messages(unary[::-1], lengths[::-1])[::-1],
        )

    def _messages(self, unary: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute the forward message to each item from its predecessors, as log-odds.

        Messages are prefix products of 2 x 2 matrices. A prefix scan that doubles its stride on
        each pass computes them in log n passes for a sequence of n items.
        """
        _, positions = list_indices_and_positions(lengths)
        prev_unary = np.roll(unary, 1)
        transitions = sigmoid(self.coupling * np.array([[1, -1], [-1, 1]]))
        products = transitions[:, :, None] * sigmoid(
            np.stack([-prev_unary, prev_unary])
        )
        products[:, :, positions == 0] = 1
        stride = 1
        while len(idx := np.flatnonzero(positions >= stride)):
            combined = np.einsum(
                "ijn,jkn->ikn", products[:, :, idx], products[:, :, idx - stride]
            )
            products[:, :, idx] = combined / combined.sum(axis=(0, 1))
            stride *= 2
        prob_zero, prob_one = products.sum(axis=1)
        return np.log(prob_one / prob_zero)
