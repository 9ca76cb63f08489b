"""A linear-chain conditional random field with binary labels.

The score of a label sequence is the sum of the feature weights of every item labelled 1, plus a transition weight
for each pair of adjacent labels. Transition weights depend on the type of the edge between the items.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class LabelledSequences:
    """Labelled sequences, concatenated into flat arrays."""

    feature_names: Sequence[str]
    features: np.ndarray
    """The features of all items, as indices into `feature_names`."""
    feature_items: np.ndarray
    """The item index for each entry in `features`."""
    edges: np.ndarray
    """The type of the edge preceding each item."""
    labels: np.ndarray
    lengths: np.ndarray
    """The number of items in each sequence, at least 1."""


@dataclass(frozen=True)
class ChainCrf:
    weights: dict[str, float]
    transitions: list[list[list[float]]]
    """Transition weights, indexed by edge type, previous label and next label."""

    @classmethod
    def fit(
        cls,
        sequences: LabelledSequences,
        n_edge_types: int,
        penalty: float = 1.0,
        max_iter: int = 80,
    ) -> "ChainCrf":
        """Fit by maximising the conditional log-likelihood, with L2 regularisation of strength `penalty`."""
        n_features = len(sequences.feature_names)

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = negative_log_likelihood(
                sequences, params[:n_features], params[n_features:].reshape(-1, 2, 2)
            )
            return loss + penalty / 2 * (params @ params), gradient + penalty * params

        solution = _minimise(
            objective, np.zeros(n_features + 4 * n_edge_types), max_iter
        )
        return cls(
            dict(zip(sequences.feature_names, solution.tolist())),
            solution[n_features:].reshape(-1, 2, 2).tolist(),
        )

    def decode(
        self, features: Sequence[Sequence[str]], edges: Sequence[int]
    ) -> list[bool]:
        """Return the most likely labels using Viterbi. Unknown features have zero weight, and ties resolve to 0."""
        if not features:
            return []
        first_score, *scores = [
            sum(filter(None, map(self.weights.get, names))) for names in features
        ]
        best_0 = 0.0
        best_1 = first_score
        backpointers = []
        for score, edge in zip(scores, edges[1:]):
            (trans_00, trans_01), (trans_10, trans_11) = self.transitions[edge]
            scores_to_0 = (best_0 + trans_00, best_1 + trans_10)
            scores_to_1 = (best_0 + trans_01, best_1 + trans_11)
            backpointers.append(
                (scores_to_0[1] > scores_to_0[0], scores_to_1[1] > scores_to_1[0])
            )
            best_0 = max(scores_to_0)
            best_1 = max(scores_to_1) + score
        labels = [best_1 > best_0]
        for prev_labels in reversed(backpointers):
            labels.append(prev_labels[labels[-1]])
        return labels[::-1]


def negative_log_likelihood(
    sequences: LabelledSequences, weights: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the loss and its weight and transition gradients in one forward-backward pass over all sequences."""
    labels = sequences.labels.astype(np.int64)
    n_items = len(sequences.labels)
    ends = np.cumsum(sequences.lengths)
    starts = ends - sequences.lengths
    scores = np.bincount(sequences.feature_items, weights[sequences.features], n_items)
    emissions = np.column_stack([np.zeros(n_items), scores])
    log_potentials = transitions[sequences.edges] + emissions[:, None, :]

    items_by_step = [
        starts[sequences.lengths > step] + step
        for step in range(1, sequences.lengths.max())
    ]
    forward = emissions.copy()
    backward = np.zeros((n_items, 2))
    for items in items_by_step:
        path_scores = forward[items - 1, :, None] + log_potentials[items]
        forward[items] = np.logaddexp(path_scores[:, 0], path_scores[:, 1])
    for items in reversed(items_by_step):
        path_scores = log_potentials[items] + backward[items, None, :]
        backward[items - 1] = np.logaddexp(path_scores[:, :, 0], path_scores[:, :, 1])
    log_partition = np.logaddexp(*forward[ends - 1].T)
    backward -= np.repeat(log_partition, sequences.lengths)[:, None]

    non_initial = np.delete(np.arange(n_items), starts)
    pair_residuals = np.exp(
        forward[non_initial - 1, :, None]
        + log_potentials[non_initial]
        + backward[non_initial, None, :]
    )
    pair_residuals[
        np.arange(len(non_initial)), labels[non_initial - 1], labels[non_initial]
    ] -= 1
    transition_grad = np.eye(len(transitions))[
        sequences.edges[non_initial]
    ].T @ pair_residuals.reshape(-1, 4)
    residuals = np.exp(forward[:, 1] + backward[:, 1]) - labels
    weight_grad = np.bincount(
        sequences.features, residuals[sequences.feature_items], len(weights)
    )
    gold_score = (
        scores @ labels
        + transitions[
            sequences.edges[non_initial], labels[non_initial - 1], labels[non_initial]
        ].sum()
    )
    return float(log_partition.sum() - gold_score), np.concatenate(
        [weight_grad, transition_grad.ravel()]
    )


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(max_iter):
        if np.abs(gradient).max() < 1e-3:
            break
        step = -_newton_direction(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        history = [*history, (step, trial[1] - gradient)][-LBFGS_HISTORY_SIZE:]
        params, (loss, gradient) = params + step, trial
    return params


def _newton_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
