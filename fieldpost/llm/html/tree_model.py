"""A conditional random field over DOM trees.

Every node has one of three states: frame (a wrapper around the content), content or boilerplate. Unary potentials
come from a node's features, and pairwise parent-child potentials come from a table for each node kind. Strong evidence
high in the tree, such as a comments section, therefore propagates to all the text below it. Sum-product belief
propagation gives exact marginals.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from fieldpost.llm.html.dom import CONTAINER, TEXT, Forest
from fieldpost.llm.html.features import N_WEIGHTS, node_features

FRAME, CONTENT, BOILERPLATE = range(3)
_NUM_STATES = 3
_NUM_KINDS = CONTAINER + 1
_UNARY_LOSS_WEIGHT = 0.1


@dataclass(frozen=True)
class TreeModel:
    """Log potentials: unary ``own[feature value, state]`` and pairwise ``with_parent[kind, parent state, state]``."""

    own: np.ndarray
    with_parent: np.ndarray

    def content_marginals(self, forest: Forest) -> np.ndarray:
        """Return the probability that each node is content."""
        return self.marginals(forest, node_features(forest))[0][:, CONTENT]

    def evidence(self, features: np.ndarray) -> np.ndarray:
        """Return each node's unary log potential for each state, computed from its own features only."""
        return sum(self.own.take(indices, axis=0) for indices in features)

    def marginals(
        self, forest: Forest, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the marginal distribution of each node's state and of each (parent state, node state) pair.

        Message passing runs one level at a time, vectorised across all trees: an upward pass, then a downward pass.
        """
        depth_order = np.argsort(forest.depth, kind="stable")
        roots, *levels = np.split(
            depth_order, np.cumsum(np.bincount(forest.depth))[:-1]
        )
        evidence = self.evidence(features)
        potentials = np.exp(self.with_parent)
        edge_marginals = np.zeros((len(evidence), _NUM_STATES, _NUM_STATES))
        for nodes in reversed(levels):
            weights = (
                potentials[forest.kind[nodes]] * _softmax(evidence[nodes])[:, None, :]
            )
            message = np.einsum("nps->np", weights)
            edge_marginals[nodes] = weights / message[:, :, None]
            np.add.at(evidence, forest.parent[nodes], np.log(message))

        node_marginals = np.empty_like(evidence)
        node_marginals[roots] = _softmax(evidence[roots])
        for nodes in levels:
            edge_marginals[nodes] *= node_marginals[forest.parent[nodes]][:, :, None]
            node_marginals[nodes] = np.einsum("nps->ns", edge_marginals[nodes])
        return node_marginals, edge_marginals


def fit_tree_model(
    forest: Forest,
    is_content: np.ndarray,
    num_steps: int = 120,
    l2_penalty: float = 0.1,
) -> TreeModel:
    """Use Adam to maximise the L2-regularised likelihood of the states derived from the content text nodes.

    An auxiliary loss makes each node's unary potentials predict its state on their own. Without it, small errors that
    the parent overrides during training accumulate in subtrees much larger than any in the training data.
    """
    params = np.zeros((N_WEIGHTS + _NUM_KINDS * _NUM_STATES, _NUM_STATES))
    model = TreeModel(
        params[:N_WEIGHTS],
        params[N_WEIGHTS:].reshape(_NUM_KINDS, _NUM_STATES, _NUM_STATES),
    )
    features = node_features(forest)
    node_targets = np.eye(_NUM_STATES)[_derive_target_states(forest, is_content)]
    edge_targets = node_targets[forest.parent][:, :, None] * node_targets[:, None, :]
    kind_mask = (np.arange(_NUM_KINDS)[:, None] == forest.kind) * (
        forest.parent >= 0
    ).astype(float)

    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, num_steps + 1):
        node_marginals, edge_marginals = model.marginals(forest, features)
        errors = (
            node_marginals
            - node_targets
            + _UNARY_LOSS_WEIGHT * (_softmax(model.evidence(features)) - node_targets)
        ).T
        unary_gradient = [
            sum(np.bincount(indices, error, N_WEIGHTS) for indices in features)
            for error in errors.copy()
        ]
        pairwise_gradient = kind_mask @ (edge_marginals - edge_targets).reshape(
            len(edge_marginals), -1
        )
        gradient = (
            np.vstack(
                [
                    np.transpose(unary_gradient),
                    pairwise_gradient.reshape(-1, _NUM_STATES),
                ]
            )
            + l2_penalty * params
        )
        first_moment += (gradient - first_moment) / min(step, 5)
        second_moment += (gradient**2 - second_moment) / min(step, 5)
        params -= (
            0.25
            * (1 - step / (num_steps + 1))
            * first_moment
            / (np.sqrt(second_moment) + 0.5)
        )
    return model


def _derive_target_states(forest: Forest, is_content: np.ndarray) -> np.ndarray:
    """Label each node. Content is rooted at the deepest container that holds all of it, whose ancestors are ``FRAME``."""
    content_counts = forest.total_below(is_content & (forest.kind == TEXT))
    has_all_content = (content_counts == content_counts[forest.roots[forest.page]]) & (
        forest.kind == CONTAINER
    )
    is_frame = forest.total_below(has_all_content) > has_all_content
    return np.where(
        content_counts == 0, BOILERPLATE, np.where(is_frame, FRAME, CONTENT)
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - np.maximum.reduce(list(logits.T))[:, None])
    return exp_logits / np.einsum("ns->n", exp_logits)[:, None]
