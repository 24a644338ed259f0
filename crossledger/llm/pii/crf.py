"""A linear-chain conditional random field (CRF), vectorized over a batch of sequences.

Emissions have the shape (position, tag, sequence). ``transitions[a, b]`` scores tag *b* after tag *a*.
Decoding assumes that each sequence is preceded and followed by a character with tag 0.
"""

import numpy as np


def gradients(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of ``tags`` and its gradients with respect to emissions and transitions."""
    shifted = emissions - emissions.max(axis=1, keepdims=True)
    exp_emissions = np.exp(shifted, dtype=float)
    exp_transitions = np.exp(transitions, dtype=float)
    forward = np.empty_like(exp_emissions)
    scales = np.empty_like(exp_emissions[:, :1])
    for t in range(len(exp_emissions)):
        unnormalized = exp_emissions[t] * (
            exp_transitions.T @ forward[t - 1] if t else 1
        )
        scales[t] = unnormalized.sum(axis=0)
        forward[t] = unnormalized / scales[t]
    exp_emissions /= scales
    backward = np.ones_like(exp_emissions)
    for t in range(len(exp_emissions) - 1, 0, -1):
        backward[t - 1] = exp_transitions @ (exp_emissions[t] * backward[t])

    one_hot_tags = (tags[:, None] == np.arange(len(transitions))[:, None]).astype(float)
    observed_counts = np.einsum("tas,tbs->ab", one_hot_tags[:-1], one_hot_tags[1:])
    expected_counts = exp_transitions * np.einsum(
        "tas,tbs->ab", forward[:-1], (exp_emissions * backward)[1:]
    )
    loss = (
        np.log(scales).sum()
        - (shifted * one_hot_tags).sum()
        - (transitions * observed_counts).sum()
    )
    return (
        loss,
        (forward * backward - one_hot_tags).astype(emissions.dtype),
        (expected_counts - observed_counts).astype(emissions.dtype),
    )


def has_nonzero_tag(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return whether each sequence's best path contains a non-zero tag, using Viterbi without backtracking."""
    relative_transitions = (transitions - transitions[0, 0])[:, :, None]
    best_scores = emissions[0] - emissions[0, 0] + relative_transitions[0]
    for scores in emissions[1:]:
        best_scores = (best_scores[:, None] + relative_transitions).max(axis=0) + (
            scores - scores[0]
        )
    return (best_scores + relative_transitions[:, 0]).max(axis=0) > 0


def viterbi_decode(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the most likely tags, with the shape (position, sequence)."""
    best_scores = emissions.astype(float)
    best_scores[0] += transitions[0, :, None]
    best_scores[-1] += transitions[:, 0, None]
    for t in range(1, len(best_scores)):
        best_scores[t] += (best_scores[t - 1][:, None] + transitions[:, :, None]).max(
            axis=0
        )
    tags = np.empty((len(best_scores), best_scores.shape[2]), np.uint8)
    tags[-1] = best_scores[-1].argmax(axis=0)
    for t in range(len(best_scores) - 2, -1, -1):
        tags[t] = (best_scores[t] + transitions[:, tags[t + 1]]).argmax(axis=0)
    return tags
