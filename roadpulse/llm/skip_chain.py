"""Inference and training for a skip-chain conditional random field (CRF).

Arrays have shape (labels, tokens), with many documents concatenated along the token axis.
`chain[a, b]` scores label `b` after label `a`, and `skip[a, b]` scores a first mention labelled
`a` with a later mention labelled `b`. Skip edges introduce cycles, so marginals are approximated by
loopy belief propagation, and the likelihood gradient is computed from those approximations.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from roadpulse.llm.training import Adam, Weights, softmax

# Messages propagate one edge per iteration: from a context cue to the name, to its first mention,
# to all other mentions and then to their neighbours.
_MESSAGE_PASSING_ITERATIONS = 5
_WEIGHT_DECAY = 2e-6


@dataclass(frozen=True)
class TokenGraph:
    """Token features and edges for a batch of documents.

    `features` holds row indices into the emission weights, with shape (templates, tokens).
    Chain edges link adjacent tokens, except at the document start indices in `openings`. A skip
    edge links `mentions[i]` to `first_mentions[i]`; `first_mentions` must be sorted ascending.
    """

    features: np.ndarray
    openings: np.ndarray
    first_mentions: np.ndarray
    mentions: np.ndarray


class Beliefs:
    """Sum-product message passing state after a fixed number of parallel iterations."""

    def __init__(
        self,
        weights: Weights,
        graph: TokenGraph,
        iterations: int = _MESSAGE_PASSING_ITERATIONS,
    ) -> None:
        self._graph = graph
        self._chain = np.exp(weights["chain"])
        self._skip = np.exp(weights["skip"])
        scores = sum(
            weights["emission"].take(feature_ids, axis=0)
            for feature_ids in graph.features
        )
        self._scores = np.ascontiguousarray(scores.T)
        self._own = softmax(self._scores) + np.float32(1e-20)
        # Each token's unary potential multiplied by its incoming skip messages.
        self._local = self._own.copy()
        self._from_left, self._from_right = np.ones_like(self._own), np.ones_like(
            self._own
        )
        self._hubs, self._first_edges, self._hub_of_edge = np.unique(
            graph.first_mentions, return_index=True, return_inverse=True
        )
        for _ in range(iterations):
            self._pass_along_chain()
            self._pass_along_skips()

    def marginals(self) -> np.ndarray:
        return _normalize(self._local * self._from_left * self._from_right)

    def expected_pairs(self) -> Weights:
        """Return the expected label pair counts for chain edges and skip edges."""
        token_indices = _tokens_with_predecessor(self._graph)
        backward = (self._local * self._from_right)[:, token_indices]
        forward = (self._local * self._from_left)[:, token_indices - 1]
        return {
            "chain": _sum_pairwise_beliefs(forward, self._chain, backward),
            "skip": _sum_pairwise_beliefs(
                self._hub_cavities, self._skip, self._mention_cavities
            ),
        }

    def _pass_along_chain(self) -> None:
        forward = self._chain.T @ (self._local * self._from_left)
        backward = self._chain @ (self._local * self._from_right)
        np.divide(forward[:, :-1], forward.sum(axis=0)[:-1], out=self._from_left[:, 1:])
        np.divide(
            backward[:, 1:], backward.sum(axis=0)[1:], out=self._from_right[:, :-1]
        )
        self._from_left[:, self._graph.openings] = 1
        self._from_right[:, self._graph.openings - 1] = 1

    def _pass_along_skips(self) -> None:
        mentions, hubs = self._graph.mentions, self._hubs
        unary = self._own.take(mentions, axis=1)
        self._mention_cavities = _normalize(unary * self._from_chain(mentions))
        # A first mention can receive thousands of messages, so multiply them in log space.
        log_messages = np.log(self._skip @ self._mention_cavities)
        hub_scores = self._scores.take(hubs, axis=1) + np.add.reduceat(
            log_messages, self._first_edges, axis=1
        )
        log_beliefs = hub_scores + np.log(self._from_chain(hubs))
        self._hub_cavities = softmax(
            log_beliefs.take(self._hub_of_edge, axis=1) - log_messages
        )
        self._local[:, hubs] = softmax(hub_scores) + np.float32(1e-20)
        self._local[:, mentions] = _normalize(
            unary * (self._skip.T @ self._hub_cavities)
        )

    def _from_chain(self, token_indices: np.ndarray) -> np.ndarray:
        return self._from_left.take(token_indices, axis=1) * self._from_right.take(
            token_indices, axis=1
        )


def compute_gradients(
    weights: Weights, graph: TokenGraph, labels: np.ndarray
) -> Weights:
    """Compute the negative log-likelihood gradient as expected minus observed counts."""
    beliefs = Beliefs(weights, graph)
    errors = beliefs.marginals()
    errors[labels, np.arange(len(labels))] -= 1
    feature_ids = graph.features.ravel()
    num_templates = len(graph.features)
    label_gradients = [
        np.bincount(feature_ids, np.tile(e, num_templates), len(weights["emission"]))
        for e in errors
    ]
    gradients = {
        "emission": np.stack(label_gradients, axis=1),
        **beliefs.expected_pairs(),
    }
    token_indices = _tokens_with_predecessor(graph)
    np.subtract.at(
        gradients["chain"], (labels[token_indices - 1], labels[token_indices]), 1
    )
    np.subtract.at(
        gradients["skip"], (labels[graph.first_mentions], labels[graph.mentions]), 1
    )
    return gradients


def train(
    batches: Sequence[tuple[TokenGraph, np.ndarray]],
    num_features: int,
    num_labels: int,
    steps: int,
) -> Weights:
    """Train for `steps` gradient steps, cycling through the batches of labelled documents."""
    shapes = {
        "emission": (num_features, num_labels),
        "chain": (num_labels, num_labels),
        "skip": (num_labels, num_labels),
    }
    weights = {name: np.zeros(shape, np.float32) for name, shape in shapes.items()}
    optimizer = Adam(weights, rate=0.2, steps=steps)
    for step in range(steps if batches else 0):
        graph, labels = batches[step % len(batches)]
        gradients = compute_gradients(weights, graph, labels)
        optimizer.step(
            {
                key: gradients[key] / len(labels) + _WEIGHT_DECAY * weights[key]
                for key in gradients
            }
        )
    return weights


def _normalize(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=0)


def _tokens_with_predecessor(graph: TokenGraph) -> np.ndarray:
    """Return the indices of all tokens except the first in each document."""
    return np.delete(np.arange(graph.features.shape[1]), graph.openings)


def _sum_pairwise_beliefs(
    left: np.ndarray, potential: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Sum the pairwise beliefs over edges, given the cavity distribution at each endpoint."""
    left = left.astype(float)
    right = right.astype(float)
    return potential * ((left / (left * (potential @ right)).sum(axis=0)) @ right.T)
