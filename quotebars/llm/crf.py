"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001)."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Chain(NamedTuple):
    """A labelled sequence: feature names per item, transition types between adjacent items, and binary labels."""

    features: Sequence[Sequence[str]]
    steps: Sequence[int]
    labels: Sequence[int]


@dataclass(frozen=True)
class ChainModel:
    """The parameters of a linear-chain CRF.

    The score of a label sequence is the sum of the feature `weights` of the items labelled 1, plus
    `transitions[kind][from][to]` for each transition.
    """

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[Sequence[float]]]

    def viterbi(
        self, features: Sequence[Sequence[str]], steps: Sequence[int]
    ) -> list[int]:
        """Return the highest-scoring label sequence. Unknown features have zero weight."""
        emissions = [
            sum(self.weights.get(name, 0.0) for name in names) for names in features
        ]
        if not emissions:
            return []
        best_scores, backpointers = (0.0, emissions[0]), []
        for emission, kind in zip(emissions[1:], steps, strict=True):
            from_0, from_1 = self.transitions[kind]
            to_0, to_1 = (
                (best_scores[0] + from_0[label], best_scores[1] + from_1[label])
                for label in (0, 1)
            )
            backpointers.append((int(to_0[1] > to_0[0]), int(to_1[1] > to_1[0])))
            best_scores = (max(to_0), max(to_1) + emission)
        labels = [int(best_scores[1] > best_scores[0])]
        for prev_labels in reversed(backpointers):
            labels.append(prev_labels[labels[-1]])
        return labels[::-1]


def fit_chain_model(
    chains: Sequence[Chain], step_kinds: int, ridge: float = 0.5, max_iter: int = 60
) -> ChainModel:
    """Fit a CRF to non-empty `chains` by maximising the L2-regularised conditional log-likelihood.

    The penalty is `ridge` times half the sum of squared weights.
    """
    chains = sorted(chains, key=lambda chain: -len(chain.labels))
    feature_names = sorted(
        {name for chain in chains for item in chain.features for name in item}
    )
    feature_index = {name: index for index, name in enumerate(feature_names)}
    # Pack items in time-major order, so that one slice holds the same position of every chain that is long enough.
    items = [
        (chain, pos)
        for pos in range(len(chains[0].labels))
        for chain in chains
        if pos < len(chain.labels)
    ]
    batch_sizes = np.bincount([pos for _, pos in items])
    offsets = np.cumsum(batch_sizes) - batch_sizes
    step_slices = [
        (slice(prev, prev + size), slice(curr, curr + size))
        for prev, curr, size in zip(offsets, offsets[1:], batch_sizes[1:], strict=False)
    ]
    coords = [
        (row, feature_index[name])
        for row, (chain, pos) in enumerate(items)
        for name in sorted(chain.features[pos])
    ]
    rows, columns = np.array(coords).T
    labels = np.array([chain.labels[pos] for chain, pos in items])
    kinds = np.array([chain.steps[pos - 1] if pos else 0 for chain, pos in items])
    observed_transitions = np.zeros((step_kinds, 2, 2))
    for prev, curr in step_slices:
        np.add.at(observed_transitions, (kinds[curr], labels[prev], labels[curr]), 1)
    observed = np.concatenate(
        [np.bincount(columns, labels[rows]), observed_transitions.ravel()]
    )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[: len(feature_names)]
        transitions = params[len(feature_names) :].reshape(-1, 2, 2)
        emissions = np.outer(np.bincount(rows, weights[columns], len(items)), [0, 1])
        log_partition, marginals, expected_transitions = _forward_backward(
            emissions, transitions, kinds, step_slices
        )
        expected = np.concatenate(
            [np.bincount(columns, marginals[rows, 1]), expected_transitions.ravel()]
        )
        return (
            log_partition - params @ observed + ridge / 2 * params @ params,
            expected - observed + ridge * params,
        )

    optimum = _minimize(loss_and_gradient, np.zeros(len(observed)), max_iter)
    return ChainModel(
        dict(zip(feature_names, optimum.tolist(), strict=False)),
        optimum[len(feature_names) :].reshape(-1, 2, 2).tolist(),
    )


def _forward_backward(
    emissions: np.ndarray,
    transitions: np.ndarray,
    kinds: np.ndarray,
    step_slices: Sequence[tuple[slice, slice]],
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the summed log partition function, per-item label marginals, and expected transition counts."""
    log_scales = np.logaddexp(emissions[:, 0], emissions[:, 1])
    marginals = np.exp(emissions - log_scales[:, None])
    factors = np.exp(transitions)[kinds]
    log_partition = log_scales.sum()
    pair_marginals = np.zeros_like(factors)
    for prev, curr in step_slices:
        joint = marginals[prev, :, None] * factors[curr]
        forward_message = joint[:, 0] + joint[:, 1]
        pair_marginals[curr] = joint / forward_message[:, None]
        marginals[curr] *= forward_message
        scales = marginals[curr].sum(axis=1, keepdims=True)
        marginals[curr] /= scales
        log_partition += np.log(scales).sum()
    for prev, curr in reversed(step_slices):
        pair_marginals[curr] *= marginals[curr, None]
        marginals[prev] = pair_marginals[curr, :, 0] + pair_marginals[curr, :, 1]
    return (
        log_partition,
        marginals,
        np.array(
            [
                pair_marginals[kinds == kind].sum(axis=0)
                for kind in range(len(transitions))
            ]
        ),
    )


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise `objective` using BFGS with a backtracking line search.

    Intended for smooth, strictly convex functions of a few hundred variables.
    """
    value, gradient = objective(params)
    inv_hessian = np.eye(len(params))
    for _ in range(max_iter):
        if np.abs(gradient).max() < 1e-4:
            break
        step = -inv_hessian @ gradient
        step /= max(1, np.abs(step).max())
        while (trial := objective(params + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
        gradient_delta = trial[1] - gradient
        if (curvature := gradient_delta @ step) <= 0:
            break
        projection = np.eye(len(params)) - np.outer(step, gradient_delta) / curvature
        inv_hessian = (
            projection @ inv_hessian @ projection.T + np.outer(step, step) / curvature
        )
        params, (value, gradient) = params + step, trial
    return params
