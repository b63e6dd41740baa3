"""A skip-chain conditional random field (Sutton and McCallum, 2004).

Tokens are nodes. Chain edges connect adjacent tokens, and skip edges connect possibly distant
mentions of the same entity. Skip edges create cycles, so marginals are estimated with loopy belief
propagation. The graphs of many documents are batched into one set of arrays for inference.
"""

from dataclasses import dataclass

import numpy as np

UNKNOWN = -1

_SWEEPS = 20
_DAMPING = 0.3
_EXCLUDED_SCORE = -1e4


@dataclass
class TokenGraph:
    """A graph with a row of feature indices per node and a node pair (``ends``) per edge."""

    features: np.ndarray
    ends: np.ndarray
    edge_kinds: np.ndarray


@dataclass(frozen=True)
class SkipChainCrf:
    """A CRF with log-potentials of shape (features, labels) and (edge kinds, labels, labels)."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    def beliefs(
        self, graph: TokenGraph, observed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return node and edge marginals, conditioned on the labels that are not ``UNKNOWN``.

        The iteration count is fixed, so a document's result is independent of the rest of the batch.
        """
        scores = self.node_weights[graph.features].sum(axis=1)
        labels = np.arange(scores.shape[1])
        scores[(observed[:, None] != UNKNOWN) & (observed[:, None] != labels)] = (
            _EXCLUDED_SCORE
        )
        potentials = np.exp(self.edge_weights)[graph.edge_kinds]
        # Messages from each edge to its first and second endpoint.
        messages = np.ones((len(graph.ends), 2, len(labels)))

        for _ in range(_SWEEPS):
            log_messages = np.log(messages)
            log_beliefs = scores.copy()
            for label in labels:
                log_beliefs[:, label] += np.bincount(
                    graph.ends.ravel(),
                    log_messages[..., label].ravel(),
                    len(log_beliefs),
                )
            from_first, from_second = _softmax(
                log_beliefs[graph.ends] - log_messages
            ).transpose(1, 0, 2)
            to_first = np.einsum("eab,eb->ea", potentials, from_second)
            to_second = np.einsum("eab,ea->eb", potentials, from_first)
            updated = np.stack([to_first, to_second], axis=1)
            messages = _DAMPING * messages + (1 - _DAMPING) * updated / updated.mean(
                2, keepdims=True
            )

        joint = from_first[:, :, None] * potentials * from_second[:, None, :]
        return _softmax(log_beliefs), joint / joint.sum(axis=(1, 2), keepdims=True)

    def fit(
        self,
        graph: TokenGraph,
        observed: np.ndarray,
        spread: float = 1.0,
        steps: int = 60,
    ) -> "SkipChainCrf":
        """Fit a model to the observed labels, with a Gaussian prior centred on the current weights.

        ``spread`` is the standard deviation of the prior. Unknown labels are marginalised out, so
        the log-likelihood gradient is the expected feature counts with observed labels clamped
        minus the unclamped expected counts. Step sizes are scaled as in AdaGrad.
        """
        prior_means = self.node_weights, self.edge_weights
        weights = [prior_mean.copy() for prior_mean in prior_means]
        squared_grad_sums = [np.ones_like(prior_mean) for prior_mean in prior_means]
        for _ in range(steps):
            model = SkipChainCrf(*weights)
            clamped = model._expected_counts(graph, observed)
            unclamped = model._expected_counts(graph, np.full_like(observed, UNKNOWN))
            for i, prior_mean in enumerate(prior_means):
                gradient = (
                    clamped[i] - unclamped[i] - (weights[i] - prior_mean) / spread**2
                )
                squared_grad_sums[i] += gradient**2
                weights[i] = weights[i] + 0.5 * gradient / np.sqrt(squared_grad_sums[i])
        return SkipChainCrf(*weights)

    def _expected_counts(
        self, graph: TokenGraph, observed: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        node_marginals, edge_marginals = self.beliefs(graph, observed)
        by_feature = np.zeros_like(self.node_weights)
        by_kind = np.zeros_like(self.edge_weights)
        np.add.at(by_feature, graph.features, node_marginals[:, None, :])
        np.add.at(by_kind, graph.edge_kinds, edge_marginals)
        return by_feature, by_kind


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=-1, keepdims=True)
