"""Learned partitions of a vector space (Dong et al., "Learning Space Partitions", 2020).

The k-NN graph of a sample is split into balanced partitions with few edges between them. A small
classifier is then trained on those partitions. It assigns all other vectors to a partition, and
ranks the partitions by how likely they are to contain a query's neighbours.
"""

from typing import NamedTuple

import numpy as np

from snapwatch.llm.learning import minimise_with_adam, softmax

_SMOOTHING_STEPS = 40
_N_STEPS, _BATCH_ROWS, _RATE = 400, 512, 0.05


class Router(NamedTuple):
    """A softmax classifier that maps unit vectors to partitions."""

    weights: np.ndarray
    bias: np.ndarray

    def logits(self, unit_vectors: np.ndarray) -> np.ndarray:
        return unit_vectors @ self.weights + self.bias

    def home(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's most probable partition, which is the first in its `ranking`."""
        return self.logits(unit_vectors).argmax(axis=1).astype(np.int32)

    def ranking(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return all partitions for each vector, sorted by descending probability."""
        return np.argsort(-self.logits(unit_vectors), axis=1, kind="stable")


def partition_graph(
    neighbours: np.ndarray, n_levels: int, rng: np.random.Generator
) -> np.ndarray:
    """Return each node's partition after `n_levels` bisections. Sizes differ by at most one node.

    Each level splits all partitions at once by spectral bisection: power iteration smooths random
    values along a partition's edges until they vary only across its sparsest cut, and the nodes
    are then split at the median value.
    """
    n_nodes, degree = neighbours.shape
    edges = np.stack([np.repeat(np.arange(n_nodes), degree), neighbours.ravel()])
    src, dst = np.hstack([edges, edges[::-1]])
    partitions = np.zeros(n_nodes, np.int64)
    for _ in range(n_levels):
        is_internal = partitions[src] == partitions[dst]
        src, dst = src[is_internal], dst[is_internal]
        degrees = np.bincount(src, minlength=n_nodes)
        sizes = np.bincount(partitions)
        # Regularise by the mean degree so that small dangling subgraphs do not determine the cut.
        regularised_degrees = degrees + 1 + degrees.mean()
        values = rng.normal(size=n_nodes)
        for _ in range(_SMOOTHING_STEPS):
            values = (
                values + np.bincount(src, values[dst], n_nodes)
            ) / regularised_degrees
            values -= np.bincount(partitions, values)[partitions] / sizes[partitions]
            values /= np.sqrt(np.bincount(partitions, values**2))[partitions] + 1e-30
        ranks = np.empty(n_nodes, np.int64)
        ranks[np.lexsort((values, partitions))] = np.arange(n_nodes)
        partitions = 2 * partitions + (
            ranks >= (np.cumsum(sizes) - sizes // 2)[partitions]
        )
    return partitions


def train_router(
    unit_vectors: np.ndarray,
    neighbours: np.ndarray,
    n_levels: int,
    rng: np.random.Generator,
) -> Router:
    """Partition the graph and train a router on soft labels from each node and its neighbours."""
    n_partitions = 2**n_levels
    weights = np.zeros((unit_vectors.shape[1], n_partitions))
    bias = np.zeros(n_partitions)
    if not n_levels:
        return Router(weights, bias)
    partitions = partition_graph(neighbours, n_levels, rng)
    neighbourhood_labels = np.column_stack([partitions, partitions[neighbours]])
    mean = unit_vectors.mean(axis=0)
    scale = 1 / ((unit_vectors - mean).std() + 1e-6)

    def compute_gradients() -> list[np.ndarray]:
        batch_idx = rng.integers(len(unit_vectors), size=_BATCH_ROWS)
        inputs = (unit_vectors[batch_idx] - mean) * scale
        logit_grads = softmax(inputs @ weights + bias)
        label_idx = (np.arange(_BATCH_ROWS)[:, None], neighbourhood_labels[batch_idx])
        np.subtract.at(logit_grads, label_idx, 1 / neighbourhood_labels.shape[1])
        return [inputs.T @ logit_grads, logit_grads.sum(axis=0)]

    minimise_with_adam([weights, bias], compute_gradients, _N_STEPS, _RATE)
    return Router(weights * scale, bias - mean @ weights * scale)
