"""Batched forward-backward algorithm for a linear-chain conditional random field (CRF)."""

import numpy as np

from tillhouse.llm import arrays


def forward_backward(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal and normalized forward label probabilities at each position.

    `emissions` has one row per position and one column per label, for concatenated sequences of
    the given `lengths`. `transitions[i, j]` is the score of label j following label i.
    """
    # Pack the sequences in time-major order, longest sequence first.
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    timesteps = arrays.concat_ranges(0, lengths)
    offsets = arrays.sizes_to_offsets(np.bincount(timesteps))
    packed_indices = offsets[timesteps] + np.repeat(length_ranks, lengths)
    source_indices = np.empty_like(packed_indices)
    source_indices[packed_indices] = np.arange(len(packed_indices))
    offsets = offsets.tolist()
    step_bounds = list(zip(offsets, offsets[1:], offsets[2:]))

    potentials = np.exp(
        emissions - np.asfortranarray(emissions).max(axis=1, keepdims=True)
    )
    potentials = potentials.take(source_indices, axis=0)
    exp_transitions = np.exp(transitions - transitions.max()).astype(emissions.dtype)
    ones = np.ones_like(exp_transitions)
    forward = potentials / (potentials @ ones)
    backward = np.ones_like(potentials)
    for prev_start, start, end in step_bounds:
        current = forward[start:end]
        current *= forward[prev_start : prev_start + end - start].dot(exp_transitions)
        current /= current.dot(ones)
    for prev_start, start, end in reversed(step_bounds):
        messages = (potentials[start:end] * backward[start:end]).dot(exp_transitions.T)
        backward[prev_start : prev_start + end - start] = messages / messages.dot(ones)
    backward *= forward
    backward /= backward @ ones
    return backward.take(packed_indices, axis=0), forward.take(packed_indices, axis=0)


def compute_gradients(
    emissions: np.ndarray,
    lengths: np.ndarray,
    transitions: np.ndarray,
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return gradients of the log-likelihood of `labels` w.r.t. `emissions` and `transitions`."""
    marginals, forward = forward_backward(emissions, lengths, transitions)
    one_hot = np.eye(len(transitions))[labels]
    exp_transitions = np.exp(transitions - transitions.max())
    non_initial = np.flatnonzero(arrays.concat_ranges(0, lengths))
    prev_forward = forward[non_initial - 1]
    expected_counts = (
        prev_forward.T
        @ (marginals[non_initial] / (prev_forward @ exp_transitions))
        * exp_transitions
    )
    return (
        one_hot - marginals,
        one_hot[non_initial - 1].T @ one_hot[non_initial] - expected_counts,
    )
