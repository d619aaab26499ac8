"""A tree-structured graphical model, with exact marginals by sum-product message passing.

Each node is a FRAME around the article, part of its CONTENT, or BOILERPLATE. Edge potentials give
the probability of the child's state conditioned on the parent's state and the child's features.
Node potentials are weighted by the node's share of the page, so a thousand comments have no more
influence on their container than ten do. An upward pass propagates evidence to the root, and a
downward pass propagates beliefs back. All trees of a forest are processed together, level by level.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from snapwatch.llm.learning import log_softmax, minimise_with_adam

FRAME, CONTENT, BOILERPLATE = range(3)
# Added to the edge potentials, indexed by parent and child state. Content cannot contain a frame,
# and boilerplate can contain only boilerplate.
_FORBIDDEN_TRANSITION_PENALTIES = np.array([[0, 0, 0], [-1, 0, 0], [-1, -1, 0]]) * 1e4
_N_STEPS, _RATE, _DECAY = 400, 0.15, 2e-4


class Forest:
    """Trees stored as flat arrays. `parents` is -1 for roots, and `levels` groups nodes by depth."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray):
        self.parents = parents
        nodes_by_depth = np.argsort(depths, kind="stable")
        self.levels = np.split(nodes_by_depth, np.cumsum(np.bincount(depths))[:-1])

    def sum_below(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of `values` over each node's subtree, including the node itself."""
        sums = values.astype(np.int64)
        for nodes in self.levels[:0:-1]:
            np.add.at(sums, self.parents[nodes], sums[nodes])
        return sums

    def any_above(self, mask: np.ndarray) -> np.ndarray:
        """Return whether `mask` is set for each node or any of its ancestors."""
        mask = mask.copy()
        for nodes in self.levels[1:]:
            mask[nodes] |= mask[self.parents[nodes]]
        return mask


class ForestFeatures(NamedTuple):
    """A forest with each node's feature indices and its share of the page."""

    forest: Forest
    features: np.ndarray
    shares: np.ndarray


def edge_marginals(
    forest: Forest, node_potentials: np.ndarray, edge_potentials: np.ndarray
) -> np.ndarray:
    """Compute each node's joint distribution over (parent state, own state) from log-potentials.

    Roots are treated as having a FRAME parent.
    """
    inside_scores = node_potentials.copy()
    messages = np.empty_like(node_potentials)
    for depth, nodes in reversed(list(enumerate(forest.levels))):
        messages[nodes] = np.logaddexp.reduce(
            edge_potentials[nodes] + inside_scores[nodes, None, :], axis=2
        )
        if depth:
            np.add.at(inside_scores, forest.parents[nodes], messages[nodes])
    # The downward message is the parent's belief divided by the upward message.
    joint = np.exp(edge_potentials + inside_scores[:, None, :] - messages[:, :, None])
    joint[forest.levels[0]] *= np.eye(3)[FRAME][:, None]
    for nodes in forest.levels[1:]:
        joint[nodes] *= joint[forest.parents[nodes]].sum(axis=1)[:, :, None]
    return joint


class TreeModel:
    """Per-feature weights for the potentials of a node and of the edge to its parent."""

    def __init__(self, n_features: int):
        self.node_weights = np.zeros((n_features, 3))
        self.edge_weights = np.zeros((n_features, 3, 3))

    def potentials(self, inputs: ForestFeatures) -> tuple[np.ndarray, np.ndarray]:
        node_scores = sum(self.node_weights[column] for column in inputs.features.T)
        edge_scores = sum(self.edge_weights[column] for column in inputs.features.T)
        return node_scores * inputs.shares[:, None], log_softmax(
            edge_scores + _FORBIDDEN_TRANSITION_PENALTIES
        )

    def marginals(self, inputs: ForestFeatures) -> np.ndarray:
        """Return the marginal probability of each state at each node."""
        return edge_marginals(inputs.forest, *self.potentials(inputs)).sum(axis=1)

    def gradients(self, inputs: ForestFeatures, states: np.ndarray) -> list[np.ndarray]:
        """Return the loss gradients for the true `states`, as expected minus observed counts.

        The loss is the negative log-likelihood under the full model plus that under the edge
        potentials alone. Without the second term, training would rely too heavily on the node
        potentials and miss articles that make up a small share of their page.
        """
        node_potentials, edge_potentials = self.potentials(inputs)
        nodes = np.arange(len(states))
        parents = inputs.forest.parents
        observed = np.zeros_like(edge_potentials)
        observed[nodes, np.where(parents < 0, FRAME, states[parents]), states] = 1
        residuals = (
            edge_marginals(inputs.forest, node_potentials, edge_potentials) - observed
        )
        node_grads = residuals.sum(axis=1) * inputs.shares[:, None]
        edge_grads = residuals - observed
        edge_grads -= np.exp(edge_potentials) * edge_grads.sum(axis=2, keepdims=True)
        indicators = np.zeros((len(self.node_weights), len(nodes)), np.float32)
        indicators[inputs.features.T, nodes] = 1
        return [
            np.tensordot(indicators, grad.astype(np.float32), 1)
            for grad in (node_grads, edge_grads)
        ]

    def fit(
        self, batches: Sequence[tuple[ForestFeatures, np.ndarray]], seed: int = 0
    ) -> None:
        """Fit the weights with Adam, sampling one (features, states) batch per step."""
        rng = np.random.default_rng(seed)
        weights = [self.node_weights, self.edge_weights]

        def compute_gradients() -> list[np.ndarray]:
            inputs, states = batches[rng.integers(len(batches))]
            n_trees = len(inputs.forest.levels[0])
            grads = self.gradients(inputs, states)
            return [
                grad / n_trees + _DECAY * weight for grad, weight in zip(grads, weights)
            ]

        minimise_with_adam(
            weights, compute_gradients, _N_STEPS if batches else 0, _RATE
        )
