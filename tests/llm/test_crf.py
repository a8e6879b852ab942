"""Test the conditional random field against brute-force enumeration of label paths."""

from itertools import pairwise, product

import numpy as np
import pytest

from caretally.llm import crf
from caretally.llm.arrays import lengths_to_offsets

OFFSETS = lengths_to_offsets(np.array([3, 0, 1, 6, 2, 6, 0]))


def score_all_paths(
    emissions: np.ndarray, transitions: np.ndarray
) -> dict[tuple, float]:
    return {
        path: sum(emissions[n, label] for n, label in enumerate(path))
        + sum(transitions[step] for step in pairwise((0, *path, 0)))
        for path in product(range(len(transitions)), repeat=len(emissions))
    }


@pytest.fixture(params=range(6))
def field(request):
    rng = np.random.default_rng(request.param)
    emissions = 2 * rng.normal(size=(OFFSETS[-1], 3))
    emissions[:, 0] += request.param
    return emissions, rng.normal(size=(3, 3))


@pytest.mark.parametrize("decoder", [crf.viterbi, crf.decode])
def test_decoding_finds_the_best_path(field, decoder):
    emissions, transitions = field
    labels = decoder(emissions, OFFSETS, transitions)
    for start, end in pairwise(OFFSETS):
        scores = score_all_paths(emissions[start:end], transitions)
        assert tuple(labels[start:end]) == max(scores, key=scores.get)


def test_marginals_match_brute_force(field):
    emissions, transitions = field
    expected_marginals = np.zeros_like(emissions)
    expected_counts = np.zeros_like(transitions)
    for start, end in (bounds for bounds in pairwise(OFFSETS) if bounds[0] < bounds[1]):
        scores = score_all_paths(emissions[start:end], transitions)
        weights = np.exp(list(scores.values()))
        for path, probability in zip(scores, weights / weights.sum()):
            expected_marginals[range(start, end), path] += probability
            np.add.at(expected_counts, ([0, *path], [*path, 0]), probability)
    marginals, transition_counts = crf.compute_marginals(
        emissions, OFFSETS, transitions
    )
    assert marginals == pytest.approx(
        expected_marginals
    ) and transition_counts == pytest.approx(expected_counts)


def test_training_learns_transition_dependent_labels():
    # Feature 1 has label 2 directly after feature 2, and label 0 anywhere else.
    features = np.tile([1, 1, 2, 1, 1, 0, 1, 2, 1, 0], 20)[:, None]
    labels = np.tile([0, 0, 1, 2, 0, 0, 0, 1, 2, 0], 20)
    offsets = np.arange(0, 201, 10)
    weights, transitions = crf.fit(features, labels, offsets, (3, 3))
    assert (crf.decode(weights[features[:, 0]], offsets, transitions) == labels).all()
