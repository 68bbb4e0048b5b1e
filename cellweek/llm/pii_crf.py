"""A skip-chain conditional random field, using loopy belief propagation for inference and gradients.

Based on Sutton and McCallum, "Collective Segmentation and Labeling of Distant Entities in Information
Extraction" (2004). Scores are in log space, in arrays with one row per label and one column per node.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from cellweek.llm.pii_graph import EDGE_KINDS, NO_FEATURE, TokenGraph

SWEEPS = 6
MIN_FEATURE_COUNT = 3
LEARNING_RATE = 1.0
MAX_GRADIENT = 2.0
L1_PENALTY = 0.005

# Score added to clamp a node to its known label, and the sentinel for nodes without one.
_CLAMP_SCORE = 60.0
UNKNOWN = -1


def _shifted_exp(scores: np.ndarray) -> np.ndarray:
    shifted = scores - scores.max(axis=0)
    return np.exp(shifted, out=shifted)


def _sum_by(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.stack([np.bincount(index, row, size) for row in values])


def propagate_beliefs(
    scores: np.ndarray,
    edges: Sequence[np.ndarray],
    potentials: np.ndarray,
    sweeps: int = SWEEPS,
) -> tuple[np.ndarray, np.ndarray]:
    """Run sum-product message passing; return node marginals and expected label-pair counts per edge kind."""
    # Each edge kind passes messages in both directions; entry 2k + 1 is the reverse of entry 2k.
    arcs = [
        arc
        for (left, right), factor in zip(edges, np.exp(potentials))
        for arc in ((left, right, factor.T), (right, left, factor))
    ]
    messages = [np.zeros((len(scores), len(senders))) for senders, _, _ in arcs]
    beliefs = scores

    def compute_cavity_beliefs() -> list[np.ndarray]:
        return [
            _shifted_exp(beliefs.take(arc[0], axis=1) - messages[i ^ 1])
            for i, arc in enumerate(arcs)
        ]

    for _ in range(sweeps):
        messages = [
            np.log(factor @ cavity)
            for (_, _, factor), cavity in zip(arcs, compute_cavity_beliefs())
        ]
        beliefs = scores.copy()
        for (_, receivers, _), message in zip(arcs, messages):
            for belief, row in zip(beliefs, message):
                np.add.at(belief, receivers, row)

    cavity_beliefs = compute_cavity_beliefs()
    expected_pairs = [
        factor * ((left / (left * (factor @ right)).sum(axis=0)) @ right.T)
        for left, right, factor in zip(
            cavity_beliefs[::2], cavity_beliefs[1::2], np.exp(potentials)
        )
    ]
    unnormalized = _shifted_exp(beliefs)
    return unnormalized / unnormalized.sum(axis=0), np.stack(expected_pairs)


@dataclass(frozen=True)
class SkipChainCrf:
    """A CRF with weights per label and known feature, and potentials per edge kind and label pair.

    The last column of ``weights`` is shared by all out-of-vocabulary features and stays zero.
    """

    features: np.ndarray
    weights: np.ndarray
    potentials: np.ndarray

    def to_dict(self) -> dict[str, list]:
        """Return the model as a JSON-serializable dict of lists."""
        return {name: values.tolist() for name, values in vars(self).items()}

    @classmethod
    def from_dict(cls, state: dict[str, list]) -> "SkipChainCrf":
        return cls(
            np.uint64(state["features"]),
            np.array(state["weights"]),
            np.array(state["potentials"]),
        )

    def _columns(self, graph: TokenGraph) -> np.ndarray:
        indices = np.searchsorted(self.features, graph.features)
        candidates = np.append(self.features, np.uint64(NO_FEATURE))[indices]
        return np.where(candidates == graph.features, indices, len(self.features))

    def _scores(self, columns: np.ndarray, known_labels: np.ndarray) -> np.ndarray:
        scores = sum(self.weights.take(template, axis=1) for template in columns)
        clamped_nodes = np.flatnonzero(known_labels != UNKNOWN)
        scores[known_labels[clamped_nodes], clamped_nodes] += _CLAMP_SCORE
        return scores

    def probabilities(self, graph: TokenGraph, known_labels: np.ndarray) -> np.ndarray:
        """Return each node's marginal label probabilities, conditioned on ``known_labels``."""
        return propagate_beliefs(
            self._scores(self._columns(graph), known_labels),
            graph.edges,
            self.potentials,
        )[0]

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[TokenGraph, np.ndarray, np.ndarray]],
        label_count: int,
        epochs: int,
    ) -> "SkipChainCrf":
        """Maximize the likelihood with AdaGrad, taking one step per (graph, known labels, true labels) batch."""
        all_features = np.concatenate(
            [np.uint64([]), *(graph.features.ravel() for graph, _, _ in batches)]
        )
        features, counts = np.unique(all_features, return_counts=True)
        features = features[(counts >= MIN_FEATURE_COUNT) & (features != NO_FEATURE)]
        model = cls(
            features,
            np.zeros((label_count, len(features) + 1)),
            np.zeros((EDGE_KINDS, label_count, label_count)),
        )
        parameters = model.weights, model.potentials
        accumulators = [np.ones_like(param) for param in parameters]
        indexed_batches = [
            (graph, model._columns(graph), known, targets)
            for graph, known, targets in batches
        ]
        for batch in indexed_batches * epochs:
            for param, sum_squares, gradient in zip(
                parameters, accumulators, model._gradients(*batch)
            ):
                gradient = gradient.clip(-MAX_GRADIENT, MAX_GRADIENT)
                sum_squares += gradient**2
                step_size = LEARNING_RATE / np.sqrt(sum_squares)
                param += step_size * gradient
                param -= param.clip(-step_size * L1_PENALTY, step_size * L1_PENALTY)
            # Edge potentials only penalize label disagreement, so repetition alone never produces an entity.
            model.potentials[:] = model.potentials.clip(max=0) * (
                1 - np.eye(label_count)
            )
        return model

    def _gradients(
        self,
        graph: TokenGraph,
        columns: np.ndarray,
        known_labels: np.ndarray,
        true_labels: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return observed minus expected counts for feature-label pairs and for edge label pairs."""
        marginals, expected_pairs = propagate_beliefs(
            self._scores(columns, known_labels), graph.edges, self.potentials
        )
        identity = np.eye(len(self.weights))
        observed = identity[:, true_labels]
        feature_grad = _sum_by(
            columns.ravel(),
            np.tile(observed - marginals, len(columns)),
            self.weights.shape[1],
        )
        feature_grad[:, -1] = 0
        pair_grad = (
            np.stack(
                [
                    observed[:, left] @ observed[:, right].T
                    for left, right in graph.edges
                ]
            )
            - expected_pairs
        )
        # Tie the skip-edge parameters: all mismatched label pairs share one potential.
        pair_grad[-1] = (pair_grad[-1] * (1 - identity)).sum()
        return feature_grad.astype(float), pair_grad
