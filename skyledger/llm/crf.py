"""A linear-chain conditional random field (Lafferty et al., ICML 2001) that tags each word 0 or 1.

All texts in a chunk are concatenated into one chain, with the state reset at the first word of each text. The
forward and backward passes multiply adjacent potential matrices pairwise (a parallel prefix scan), so they take
O(log n) array operations whether the chunk contains many short texts or one very long one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from skyledger.llm.word_arrays import Words, mix64

# Number of feature hashing buckets, which caps the model size at 4 MB.
NUM_WEIGHTS = 1 << 20
_STEM_BYTES = (4, 5, 6, 7)
_MAX_SCORE = 30.0


@dataclass(frozen=True)
class Crf:
    """CRF model parameters.

    A word's score for tag 1 is ``bias`` plus its feature ``weights``. ``transitions[i, j]`` scores tag j after tag i.
    """

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def marginals(self, words: Words) -> np.ndarray:
        """Return each word's marginal probability of tag 1 over all tag sequences for its text."""
        scores = self.bias + sum(
            self.weights[indices] for indices in word_features(words)
        )
        return ForwardBackward(scores, self.transitions, words.firsts()).tags()


class ForwardBackward:
    """Forward and backward messages for a chain, each stored as the odds of tag 1 versus tag 0."""

    def __init__(
        self, scores: np.ndarray, transitions: np.ndarray, start_mask: np.ndarray
    ) -> None:
        self._firsts = start_mask
        self._steps = np.where(start_mask, 1.0, np.exp(transitions)[:, :, None])
        self._steps[:, 1] *= np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
        self._forward = _cumulative_odds(self._steps)
        self._backward = np.ones(len(scores))
        self._backward[:-1] = _cumulative_odds(
            self._steps.transpose(1, 0, 2)[:, :, :0:-1]
        )[::-1]

    def tags(self) -> np.ndarray:
        """Return the marginal probability of tag 1 at each position."""
        odds = self._forward * self._backward
        return odds / (1 + odds)

    def transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of tags."""
        pairs = self._steps.copy()
        pairs[1, :, 1:] *= self._forward[:-1]
        pairs[:, 1] *= self._backward
        return (pairs / pairs.sum(axis=(0, 1)))[:, :, ~self._firsts].sum(axis=2)


def word_features(words: Words) -> Iterator[np.ndarray]:
    """Yield an array of per-word weight indices for each feature type."""
    for feature_type, hashes in enumerate(_feature_hashes(words)):
        yield (
            mix64(hashes + np.uint64(feature_type)) & np.uint64(NUM_WEIGHTS - 1)
        ).view(np.int64)


def _feature_hashes(words: Words) -> Iterator[np.ndarray]:
    """Yield hashes of each word, its prefixes, and its bigrams with the previous and next word."""
    word_hashes = words.hashes(words.starts, words.ends)
    has_previous = ~words.firsts()
    yield word_hashes
    for prefix_length in _STEM_BYTES:
        yield words.hashes(
            words.starts, np.minimum(words.starts + prefix_length, words.ends)
        )
    yield mix64(word_hashes) + np.roll(word_hashes, 1) * has_previous
    yield mix64(word_hashes) + np.roll(word_hashes * has_previous, -1)


def fit_crf(
    batches: Sequence[tuple[Words, np.ndarray]],
    epochs: int = 12,
    learning_rate: float = 0.5,
    l2_penalty: float = 0.1,
) -> Crf:
    """Fit a CRF with AdaGrad, maximizing the L2-regularized conditional log-likelihood of each batch's tags."""
    featurized_batches = [
        (*np.unique([*word_features(words)], return_inverse=True), words.firsts(), tags)
        for words, tags in batches
    ]
    # Parameter vector layout: feature weights, then the bias, then the four transition scores.
    shared_ids = NUM_WEIGHTS + np.arange(5)
    params = np.zeros(NUM_WEIGHTS + 5)
    grad_sq_sum = np.ones(NUM_WEIGHTS + 5)
    batch_counts = np.zeros(NUM_WEIGHTS + 5)
    for feature_ids, *_ in featurized_batches:
        batch_counts[np.append(feature_ids, shared_ids)] += 1
    num_positive = sum(tags.sum() for _, tags in batches)
    params[NUM_WEIGHTS] = np.log(
        (num_positive + 1e-3)
        / (sum(len(tags) for _, tags in batches) - num_positive + 1)
    )
    for feature_ids, inverse, start_mask, tags in featurized_batches * epochs:
        chain = ForwardBackward(
            params[NUM_WEIGHTS] + params[feature_ids][inverse].sum(axis=0),
            params[-4:].reshape(2, 2),
            start_mask,
        )
        errors = tags - chain.tags()
        observed_transitions = np.bincount(
            (2 * np.roll(tags, 1) + tags)[~start_mask], minlength=4
        )
        weight_gradient = np.bincount(
            inverse.ravel(), np.tile(errors, len(inverse)), len(feature_ids)
        )
        gradient = np.concatenate(
            [
                weight_gradient,
                [errors.sum()],
                observed_transitions - chain.transitions().ravel(),
            ]
        )
        active_ids = np.append(feature_ids, shared_ids)
        gradient -= l2_penalty * params[active_ids] / batch_counts[active_ids]
        grad_sq_sum[active_ids] += gradient**2
        params[active_ids] += (
            learning_rate * gradient / np.sqrt(grad_sq_sum[active_ids])
        )
    return Crf(
        params[:NUM_WEIGHTS].astype(np.float32),
        float(params[NUM_WEIGHTS]),
        params[-4:].reshape(2, 2).copy(),
    )


def _cumulative_odds(potentials: np.ndarray) -> np.ndarray:
    """Return the odds after applying each 2 x 2 potential matrix, starting from odds of 1.

    The odds at every second position are computed recursively from products of adjacent matrices.
    """
    num_steps = potentials.shape[2]
    odds = np.ones(num_steps + 1)
    if num_steps > 1:
        left = potentials[:, :, : num_steps - 1 : 2]
        right = potentials[:, :, 1::2]
        products = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        odds[2::2] = _cumulative_odds(products / products[0, 0])
    even_steps = potentials[:, :, ::2]
    prev_odds = odds[:num_steps:2]
    odds[1::2] = (even_steps[0, 1] + prev_odds * even_steps[1, 1]) / (
        even_steps[0, 0] + prev_odds * even_steps[1, 0]
    )
    return odds[1:]
