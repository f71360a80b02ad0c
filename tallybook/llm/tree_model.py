"""A tree-structured conditional random field (CRF) with binary node labels.

The score of a labelling is the sum of the feature weights of all nodes labelled 1, plus a potential
per edge that depends on both endpoint labels and the child's kind. Sum-product computes exact
marginals in one upward and one downward pass, vectorized over all nodes at each depth of a forest.
"""

from dataclasses import dataclass

import numpy as np

from tallybook.llm.arrays import run_bounds
from tallybook.llm.linear import minimise


class Forest:
    """Trees represented by each node's parent index and depth. Roots have depth 0."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray):
        order = np.argsort(depths, kind="stable")
        self.parents, self.depths = parents, depths
        self.roots, *self.levels = np.split(order, run_bounds(depths[order])[1:-1])

    def below(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of `values` over each node's subtree, including the node itself."""
        totals = values.astype(np.int64)
        for level in reversed(self.levels):
            np.add.at(totals, self.parents[level], totals[level])
        return totals

    def within(self, mask: np.ndarray) -> np.ndarray:
        """Return whether each node or any of its ancestors is set in `mask`."""
        subtree_mask = mask.copy()
        for level in self.levels:
            subtree_mask[level] |= subtree_mask[self.parents[level]]
        return subtree_mask


@dataclass(frozen=True)
class NodeFeatures:
    """The feature indices and parent-edge kind of each node in a forest."""

    forest: Forest
    features: np.ndarray
    kinds: np.ndarray


@dataclass(frozen=True)
class TreeModel:
    """Log-space CRF parameters: feature `weights` and `potentials[kind, parent_label, child_label]`."""

    weights: np.ndarray
    potentials: np.ndarray

    def marginals(self, inputs: NodeFeatures) -> np.ndarray:
        """Return each node's marginal probability of label 1."""
        return self.infer(inputs)[0][:, 1]

    def infer(self, inputs: NodeFeatures) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the node marginals, the parent-edge marginals and the log partition function."""
        forest = inputs.forest
        num_nodes = len(inputs.kinds)
        subtree_scores = np.zeros((num_nodes, 2))
        subtree_scores[:, 1] = self.weights[inputs.features].sum(axis=1)
        edge_probs = np.zeros((num_nodes, 2, 2))
        for level in reversed(forest.levels):
            joint = (
                self.potentials[inputs.kinds[level]] + subtree_scores[level, None, :]
            )
            message = np.logaddexp(joint[:, :, 0], joint[:, :, 1])
            np.add.at(subtree_scores, forest.parents[level], message)
            edge_probs[level] = np.exp(joint - message[:, :, None])

        node_probs = np.zeros((num_nodes, 2))
        log_z = np.logaddexp(*subtree_scores[forest.roots].T)
        node_probs[forest.roots] = np.exp(subtree_scores[forest.roots] - log_z[:, None])
        for level in forest.levels:
            edge_probs[level] *= node_probs[forest.parents[level], :, None]
            node_probs[level] = edge_probs[level].sum(axis=1)
        return node_probs, edge_probs, log_z.sum()


def fit_tree_model(
    examples: list[tuple[NodeFeatures, np.ndarray]], prior: TreeModel, penalty: float
) -> TreeModel:
    """Fit the MAP estimate on labelled forests, with a Gaussian prior centred on `prior`."""
    prior_mean = np.concatenate([prior.weights, prior.potentials.ravel()])

    def unpack_model(params: np.ndarray) -> TreeModel:
        weights, potentials = np.split(params, [len(prior.weights)])
        return TreeModel(weights, potentials.reshape(prior.potentials.shape))

    def count_features(
        inputs: NodeFeatures, pos_probs: np.ndarray, edge_probs: np.ndarray
    ) -> np.ndarray:
        """Return each parameter's expected count under the given node and edge probabilities."""
        per_feature = np.repeat(pos_probs, inputs.features.shape[1])
        counts = np.bincount(inputs.features.ravel(), per_feature, len(prior.weights))
        kinds = range(len(prior.potentials))
        return np.append(
            counts, [edge_probs[inputs.kinds == kind].sum(axis=0) for kind in kinds]
        )

    observed = np.zeros_like(prior_mean)
    for inputs, labels in examples:
        parents = inputs.forest.parents
        one_hot = np.eye(2)[labels.astype(int)]
        edge_probs = (
            one_hot[parents, :, None]
            * one_hot[:, None, :]
            * (parents >= 0)[:, None, None]
        )
        observed += count_features(inputs, one_hot[:, 1], edge_probs)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss = (
            penalty * (params - prior_mean) @ (params - prior_mean) / 2
            - observed @ params
        )
        gradient = penalty * (params - prior_mean) - observed
        for inputs, _ in examples:
            node_probs, edge_probs, log_z = unpack_model(params).infer(inputs)
            loss += log_z
            gradient += count_features(inputs, node_probs[:, 1], edge_probs)
        return loss, gradient

    return unpack_model(minimise(objective, prior_mean))
