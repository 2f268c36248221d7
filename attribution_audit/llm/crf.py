"""A batched linear-chain conditional random field (Lafferty et al., 2001).

The tokens of all sequences are concatenated, each with a fixed number of feature ids. Time step ``t`` of
training or decoding processes the ``t``-th token of every sequence in one NumPy operation. Every sequence
has implicit start and end tokens labelled ``OUTSIDE_LABEL``.
"""

from dataclasses import dataclass

import numpy as np

from attribution_audit.llm.arrays import changes, lengths_to_offsets, concat_ranges

OUTSIDE_LABEL = 0
# Each step stores a score per sequence and label pair, so whole sequences are decoded in batches of about this size.
_TOKENS_PER_BATCH = 1 << 14


class PackedSequences:
    """Token indices for sequences of the given lengths, ordered by time step and then by descending length.

    The sequences active at each step are therefore a prefix of those active at the previous step.
    """

    def __init__(self, lengths: np.ndarray) -> None:
        longest_first = np.argsort(-lengths, kind="stable")
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        starts = lengths_to_offsets(lengths)[longest_first]
        self.order = starts[concat_ranges(0, batch_sizes)] + np.repeat(
            np.arange(len(batch_sizes)), batch_sizes
        )
        bounds = lengths_to_offsets(batch_sizes).tolist()
        self.steps = [slice(start, stop) for start, stop in zip(bounds, bounds[1:])]


@dataclass(frozen=True)
class LinearChainCrf:
    """A CRF parameterised by ``weights[label, feature]`` and ``transitions[from_label, to_label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def _emissions(self, features: np.ndarray) -> np.ndarray:
        return sum(self.weights.take(feature_ids, axis=1) for feature_ids in features)

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Predict each token's label with Viterbi decoding. ``features`` has one column per token."""
        offsets = lengths_to_offsets(lengths)
        split_indices = np.flatnonzero(changes(offsets[:-1] // _TOKENS_PER_BATCH))[1:]
        batches = zip(
            np.split(features, offsets[split_indices], axis=1),
            np.split(lengths, split_indices),
            strict=True,
        )
        return np.concatenate([self._best_paths(*batch) for batch in batches])

    def _best_paths(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        packed = PackedSequences(lengths)
        scores = self._emissions(features[:, packed.order])
        scores[:, : len(lengths)] += self.transitions[OUTSIDE_LABEL, :, None]
        for prev_step, step in zip(packed.steps, packed.steps[1:]):
            prev_scores = scores[:, prev_step][:, None, : step.stop - step.start]
            scores[:, step] += (prev_scores + self.transitions[:, :, None]).max(axis=0)

        labels = np.empty(len(packed.order), np.int64)
        next_labels = np.full(len(lengths), OUTSIDE_LABEL)
        for step in reversed(packed.steps):
            step_labels = next_labels[: step.stop - step.start]
            step_labels[:] = (
                scores[:, step] + self.transitions[:, step_labels]
            ).argmax(axis=0)
            labels[packed.order[step]] = step_labels
        return labels

    def expectations(
        self, features: np.ndarray, packed: PackedSequences
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute label marginals (in ``packed.order``) and expected transition counts by forward-backward."""
        emissions = self._emissions(features)
        exp_emissions = np.exp(emissions - emissions.max(axis=0))
        exp_transitions = np.exp(self.transitions)
        boundary_probs = np.zeros((len(exp_transitions), packed.steps[0].stop))
        boundary_probs[OUTSIDE_LABEL] = 1

        forward = [boundary_probs]
        for step in packed.steps:
            unscaled_alpha = exp_emissions[:, step] * (
                exp_transitions.T @ forward[-1][:, : step.stop - step.start]
            )
            forward.append(unscaled_alpha / unscaled_alpha.sum(axis=0))

        marginals = np.empty_like(exp_emissions)
        transition_counts = np.zeros_like(exp_transitions)
        backward = boundary_probs.copy()
        for step, alpha in zip(
            [*reversed(packed.steps), None], reversed(forward), strict=True
        ):
            active_backward = backward[:, : alpha.shape[1]]
            beta = exp_transitions @ active_backward
            normaliser = (alpha * beta).sum(axis=0)
            transition_counts += exp_transitions * (
                (alpha / normaliser) @ active_backward.T
            )
            if step:
                marginals[:, step] = alpha * beta / normaliser
                active_backward[:] = exp_emissions[:, step] * beta / normaliser
        return marginals, transition_counts


def train_crf(
    features: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    n_features: int,
    n_labels: int,
    epochs: int = 60,
    l2: float = 0.05,
) -> LinearChainCrf:
    """Maximise the L2-regularised conditional likelihood of ``labels`` using full-batch AdaGrad."""
    weights = np.zeros((n_labels, n_features), np.float32)
    transitions = np.zeros((n_labels, n_labels))
    if not len(labels):
        return LinearChainCrf(weights, transitions.astype(np.float32))

    packed = PackedSequences(lengths)
    used_feature_ids, features = np.unique(
        features[:, packed.order], return_inverse=True
    )
    features = features.reshape(-1, len(labels))
    one_hot_labels = np.eye(n_labels)[:, labels[packed.order]]
    padded_labels = np.insert(labels, lengths_to_offsets(lengths), OUTSIDE_LABEL)
    observed_transitions = np.bincount(
        padded_labels[:-1] * n_labels + padded_labels[1:], minlength=n_labels**2
    ).reshape(n_labels, n_labels)

    model = LinearChainCrf(np.zeros((n_labels, len(used_feature_ids))), transitions)
    squared_grad_sums = [np.ones_like(model.weights), np.ones_like(model.transitions)]
    for _ in range(epochs):
        marginals, expected_transitions = model.expectations(features, packed)
        weight_gradients = [
            np.bincount(features.ravel(), np.tile(residual, len(features)))
            for residual in one_hot_labels - marginals
        ]
        gradients = [
            np.array(weight_gradients),
            observed_transitions - expected_transitions,
        ]
        for parameters, gradient, squared_grad_sum in zip(
            [model.weights, model.transitions],
            gradients,
            squared_grad_sums,
            strict=True,
        ):
            gradient -= l2 * parameters
            squared_grad_sum += gradient**2
            parameters += gradient / np.sqrt(squared_grad_sum)
    weights[:, used_feature_ids] = model.weights
    return LinearChainCrf(weights, model.transitions.astype(np.float32))
