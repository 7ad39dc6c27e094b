"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Each state is a token history, and each n-gram seen in training is an arc out of its history. If a
state has no arc for the next token, its failure arc backs off to the history without its oldest token.

Probabilities are smoothed with Dirichlet priors (MacKay and Peto, 1995):
``P(w | h) = (c(h w) + strength * P(w | shorter h)) / (c(h) + strength)``, so the failure arc has weight
``strength / (c(h) + strength)``. The root adds a pseudocount of 0.5 to every word and to a single
unknown word. Every state's probabilities sum to one.
"""

from typing import NamedTuple

import numpy as np

from tallyworks.llm.batches import mix64

# End-of-text token. As a history, it represents the start of the next text.
END = 0
ROOT = -1
# Tokens per lane. A stream is split into lanes of this length, which are traversed in lockstep.
LANE_TOKENS = 256


class Ngrams(NamedTuple):
    """The distinct n-grams in a stream of texts, sorted by length. The unigram at index i is token i.

    `histories` and `suffixes` hold the index of the n-gram without its last and first token respectively,
    or `ROOT` for unigrams. `counts` only includes occurrences in the stream's training texts.
    """

    lengths: np.ndarray
    tokens: np.ndarray
    histories: np.ndarray
    suffixes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, stream: np.ndarray, is_training: np.ndarray, order: int) -> "Ngrams":
        """Extract the n-grams from a stream with dense token ids. N-grams never cross text boundaries."""
        n_tokens = int(stream.max()) + 1
        root = np.full(n_tokens, ROOT)
        counts = np.bincount(stream[is_training], minlength=n_tokens)
        levels = [_build_ngram_level(1, np.arange(n_tokens), root, root, counts)]
        # Ids of the previous level's n-grams ending at each token, and ending just before it.
        ngram_ids = stream
        history_ids = np.append(END, stream[:-1])
        level_offset = n_tokens
        for length in range(2, order + 1):
            positions = np.flatnonzero(history_ids != ROOT)
            arcs, inverse = np.unique(
                history_ids[positions] * n_tokens + stream[positions],
                return_inverse=True,
            )
            suffixes = np.empty(len(arcs), np.int32)
            suffixes[inverse] = ngram_ids[positions]
            counts = np.bincount(inverse[is_training[positions]], minlength=len(arcs))
            levels.append(
                _build_ngram_level(
                    length, arcs % n_tokens, arcs // n_tokens, suffixes, counts
                )
            )
            ngram_ids = np.full(len(stream), ROOT)
            ngram_ids[positions] = level_offset + inverse
            history_ids = np.append(ROOT, np.where(stream == END, ROOT, ngram_ids)[:-1])
            level_offset = level_offset + len(arcs)
        return cls(*map(np.concatenate, zip(*levels)))

    def level(self, length: int) -> slice:
        """Return the slice containing the n-grams of the given length."""
        return slice(
            *np.searchsorted(self.lengths, np.array([length, length + 1], np.int8))
        )

    def keys(self, token_hashes: np.ndarray) -> np.ndarray:
        """Return a hash of each n-gram that is stable across streams."""
        keys = token_hashes[self.tokens]
        for level in map(self.level, range(2, self.lengths[-1] + 1)):
            keys[level] = mix64(mix64(keys[self.histories[level]]) + keys[level])
        return keys


def _build_ngram_level(length: int, *columns: np.ndarray) -> Ngrams:
    return Ngrams(
        np.full(len(columns[0]), length, np.int8),
        *(column.astype(np.int32) for column in columns)
    )


class NgramAutomaton:
    """The subset of the corpus-wide model reachable from a stream with the given n-grams.

    `counts` holds the n-gram counts across all training texts, and `root_mass` is the root's smoothed total.
    `word_weights` holds the unigram log10 probability of each token.
    """

    def __init__(
        self,
        ngrams: Ngrams,
        counts: np.ndarray,
        root_mass: float,
        order: int,
        strength: float,
    ):
        self._order = order
        self._n_tokens = np.count_nonzero(ngrams.lengths == 1)
        probs = (counts + 0.5) / root_mass
        for level in map(ngrams.level, range(2, order + 1)):
            prior = strength * probs[ngrams.suffixes[level]]
            probs[level] = (counts[level] + prior) / (
                counts[ngrams.histories[level]] + strength
            )
        # The root has an arc for every token, so backoff always terminates there.
        arcs = np.flatnonzero((counts > 0) | (ngrams.lengths == 1))
        self._arcs = (
            ngrams.histories[arcs].astype(np.int64) * self._n_tokens
            + ngrams.tokens[arcs]
        )
        self._arc_weights = np.log10(probs[arcs])
        self._arc_targets = np.where(
            ngrams.lengths[arcs] < order, arcs, ngrams.suffixes[arcs]
        )
        self._arc_targets[ngrams.tokens[arcs] == END] = END if order > 1 else ROOT
        n_states = np.count_nonzero(ngrams.lengths < order)
        self._failure_targets = ngrams.suffixes[:n_states]
        self._failure_weights = np.log10(strength / (counts[:n_states] + strength))
        self.word_weights = self._arc_weights[: self._n_tokens]

    def _step(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance each state by its token, in place, and return the total weight of the arcs each one takes."""
        weights = np.zeros(len(states))
        lanes = np.arange(len(states))
        while len(lanes):
            arc_keys = states[lanes] * self._n_tokens + tokens[lanes]
            arcs = np.searchsorted(self._arcs, arc_keys).clip(max=len(self._arcs) - 1)
            has_arc = self._arcs[arcs] == arc_keys
            matched_lanes = lanes[has_arc]
            lanes = lanes[~has_arc]
            arcs = arcs[has_arc]
            weights[matched_lanes] += self._arc_weights[arcs]
            states[matched_lanes] = self._arc_targets[arcs]
            weights[lanes] += self._failure_weights[states[lanes]]
            states[lanes] = self._failure_targets[states[lanes]]
        return weights

    def walk(self, stream: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token, using a single left-to-right traversal.

        The traversal is vectorized across lanes. A state depends only on the last ``order - 1`` tokens, so a
        lane that warms up on that many from the root reaches the same state as a sequential traversal.
        """
        n_warmup = self._order - 1
        n_lanes = -(-len(stream) // LANE_TOKENS)
        padded = np.pad(
            stream, (n_warmup, n_lanes * LANE_TOKENS - len(stream)), constant_values=END
        )
        states = np.full(n_lanes, ROOT)
        step_weights = [
            self._step(states, padded[step::LANE_TOKENS][:n_lanes])
            for step in range(n_warmup + LANE_TOKENS)
        ]
        return np.column_stack(step_weights[n_warmup:]).ravel()[: len(stream)]
