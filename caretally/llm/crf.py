"""A linear-chain conditional random field (CRF), vectorized across sequences.

Label 0 is the background label. Each sequence is implicitly preceded and followed by a token with
that label. ``emissions`` has one row of label scores per token, with all sequences concatenated.
"""

import numpy as np

from caretally.llm.arrays import lengths_to_offsets, concat_ranges


def viterbi(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the labels on each sequence's highest-scoring path."""
    timesteps = _steps(offsets)
    best_scores = np.empty_like(emissions)
    for t, token_idx in enumerate(timesteps):
        incoming_scores = (
            (best_scores[token_idx - 1, :, None] + transitions).max(axis=1)
            if t
            else transitions[0]
        )
        best_scores[token_idx] = incoming_scores + emissions[token_idx]
    labels = np.zeros(len(emissions), np.intp)
    next_labels = np.zeros(len(offsets) - 1, np.intp)
    for token_idx in reversed(timesteps):
        outgoing_scores = transitions.T[next_labels[: len(token_idx)]]
        labels[token_idx] = next_labels[: len(token_idx)] = (
            best_scores[token_idx] + outgoing_scores
        ).argmax(axis=1)
    return labels


def decode(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the same labels as ``viterbi``, skipping tokens that must have label 0.

    If a token's emission margin for label 0 exceeds any possible transition gain, every best path
    assigns it that label. Such tokens split even very long texts into short, independent segments.
    """
    max_transition_gain = (transitions - transitions[:, :1]).max(axis=0)
    max_transition_gain += (transitions - transitions[:1]).max(axis=1)
    ambiguous_idx = np.flatnonzero(
        (emissions + max_transition_gain > emissions[:, :1]).any(axis=1)
    )
    is_segment_start = (np.diff(ambiguous_idx, prepend=-2) > 1) | np.isin(
        ambiguous_idx, offsets
    )
    segment_offsets = np.append(np.flatnonzero(is_segment_start), len(ambiguous_idx))
    labels = np.zeros(len(emissions), np.intp)
    labels[ambiguous_idx] = viterbi(
        emissions[ambiguous_idx], segment_offsets, transitions
    )
    return labels


def compute_marginals(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
):
    """Return per-token label marginals and expected transition counts, using forward-backward."""
    timesteps = _steps(offsets)
    exp_transitions = np.exp(transitions)
    likelihood = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    prev_forward = np.zeros_like(likelihood)
    forward = np.empty_like(likelihood)
    prev_forward[:, 0] = 1
    for t, token_idx in enumerate(timesteps):
        if t:
            prev_forward[token_idx] = forward[token_idx - 1]
        forward[token_idx] = _normalize_rows(
            prev_forward[token_idx] @ exp_transitions * likelihood[token_idx]
        )
    backward = likelihood * exp_transitions[:, 0]
    for token_idx in reversed(timesteps[1:]):
        backward[token_idx - 1] = likelihood[token_idx - 1] * _normalize_rows(
            backward[token_idx] @ exp_transitions.T
        )
    backward /= (prev_forward @ exp_transitions * backward).sum(axis=1, keepdims=True)
    marginals = prev_forward @ exp_transitions * backward
    expected_counts = prev_forward.T @ backward * exp_transitions
    expected_counts[:, 0] += marginals[_last_token_indices(offsets)].sum(axis=0)
    return marginals, expected_counts


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    shape: tuple[int, int],
    n_updates: int = 400,
    batch_size: int = 64,
    learning_rate: float = 0.6,
    l2: float = 0.002,
) -> tuple[np.ndarray, np.ndarray]:
    """Maximize the label likelihood with AdaGrad and return the weights and transitions.

    ``features`` has one row of feature ids per token. ``shape`` is the shape of the weight matrix,
    ``(n_features, n_labels)``.
    """
    n_features, n_labels = shape
    parameters = np.zeros((n_features + n_labels, n_labels))
    weights = parameters[:n_features]
    transitions = parameters[n_features:]
    squared_grad_sum = np.ones_like(parameters)
    rng = np.random.default_rng(0)
    lengths = np.diff(offsets)
    for _ in range(n_updates):
        batch = rng.permutation(len(lengths))[:batch_size]
        token_idx = concat_ranges(offsets[batch], lengths[batch])
        batch_offsets = lengths_to_offsets(lengths[batch])
        batch_features = features[token_idx]
        batch_labels = labels[token_idx]
        emission_grad, transition_grad = compute_marginals(
            weights[batch_features].sum(axis=1), batch_offsets, transitions
        )
        emission_grad[np.arange(len(batch_labels)), batch_labels] -= 1
        gold_path = np.concatenate(
            [[0], np.insert(batch_labels, _last_token_indices(batch_offsets) + 1, 0)]
        )
        np.subtract.at(transition_grad, (gold_path[:-1], gold_path[1:]), 1)

        gradient = l2 * parameters
        gradient[n_features:] += transition_grad
        for label, label_grad in enumerate(emission_grad.T):
            feature_grad = np.repeat(label_grad, batch_features.shape[1])
            gradient[:n_features, label] += np.bincount(
                batch_features.ravel(), feature_grad, n_features
            )
        squared_grad_sum += gradient**2
        parameters -= learning_rate * gradient / np.sqrt(squared_grad_sum)
    return weights.astype(np.float32), transitions.astype(np.float32)


def _steps(offsets: np.ndarray) -> list[np.ndarray]:
    """Return the token indices at each timestep, ordered by descending sequence length."""
    order = np.argsort(-np.diff(offsets), kind="stable")
    starts = offsets[order]
    lengths = np.diff(offsets)[order]
    n_active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    return [starts[:count] + t for t, count in enumerate(n_active)]


def _last_token_indices(offsets: np.ndarray) -> np.ndarray:
    return offsets[1:][np.diff(offsets) > 0] - 1


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
