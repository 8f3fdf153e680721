"""Code length of texts under a context-tree weighting model of bytes.

A text is coded as its words in lower case with one space between them and a
line feed at the end.  Each byte is split into eight binary choices; every
choice has a tree of contexts, the up to ``DEPTH`` bytes before it.  A context's
Krichevsky-Trofimov estimate is mixed with those of its longer contexts, half
and half before seeing data, so all depths take part with the weight that the
training text gives them.

Every context counts, however rare.  A gram is a byte with the ``DEPTH`` bytes
before it, the nearest highest, so in sorted order the contexts that share their
``STEM`` + 1 nearest bytes lie together: a branch.  Branches are weighed apart
from each other; only the stem, contexts of at most ``STEM`` bytes, is weighed in
one place.  It has at most 2**24 choices, whatever the corpus.
"""

from __future__ import annotations

import numpy as np

from wattlake.llm.words import BASE, WordBatch

DEPTH, STEM = 5, 2
END = 10
BRANCH = np.uint64(8 * (DEPTH - STEM))  # bits of a gram below its branch
_SMALL = 1 << 16


def coded_text(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the coded texts of a batch and each row's bounds; a text without words is its end alone."""
    sizes = words.ends - words.starts
    letters = np.repeat(words.starts - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(sizes.sum())
    word_of = np.repeat(np.arange(len(sizes)), sizes)
    empty = np.r_[0, np.cumsum(words.counts == 0)]
    held = np.r_[0, np.cumsum(sizes)][words.first]
    bounds = held + words.first + empty
    out = np.full(bounds[-1], 32, np.uint8)
    out[np.arange(len(letters)) + word_of + empty[words.row_of[word_of]]] = words.data[letters]
    out[bounds[1:] - 1] = END
    return out, bounds


def grams(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each byte with the ``DEPTH`` bytes before it as one number; line feeds stand before a text."""
    out = data.astype(np.uint64)
    place = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
    for back in range(1, DEPTH + 1):
        byte = np.full(len(data), END, np.uint64)
        byte[back:] = data[:-back]
        byte[place < back] = END
        out |= byte << np.uint64(8 * (DEPTH + 1 - back))
    return out


def _log_gammas(start: float) -> np.ndarray:
    """Logarithm of the gamma function at ``start``, ``start`` + 1 and so on, for 1/2 or 1."""
    return np.r_[0.0, np.cumsum(np.log(np.arange(_SMALL - 1) + start))] + (np.log(np.pi) / 2 if start == 0.5 else 0.0)


_HALVES, _WHOLES = _log_gammas(0.5), _log_gammas(1.0)


def _log_gamma(counts: np.ndarray, start: float) -> np.ndarray:
    """Logarithm of the gamma function at counts plus ``start``: from a table, or Stirling's series for large counts."""
    out = (_HALVES if start == 0.5 else _WHOLES)[np.minimum(counts, _SMALL - 1).astype(np.int64)]
    large = counts >= _SMALL
    x = counts[large] + start
    out[large] = (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x)
    return out


def fold(ids: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct ids in order, the place of each given one among them, and the sums of its values."""
    ids, place = np.unique(ids, return_inverse=True)
    return ids, place, [np.bincount(place, v, len(ids)) for v in values]


def weigh(choices: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray, deepest: int, top: int):
    """Mix the estimates of contexts from ``deepest`` bytes up to ``top``.

    A choice is a context and, in its low byte, a node of the binary tree of byte values; ``below``
    is the log probability of its data under longer contexts.  The chance of a 1 is ``own`` plus
    ``passed`` times that given by longer contexts.  Returns both for each choice, and the
    choices of the next shorter contexts with their zeros, ones and log probabilities.
    """
    place = np.arange(len(choices))
    own, passed = np.zeros(len(choices)), np.ones(len(choices))
    for depth in range(deepest, top - 1, -1):
        choices, of, (zeros, ones, below) = fold(choices, zeros, ones, below)
        place = of[place]
        log = _log_gamma(zeros, 0.5) + _log_gamma(ones, 0.5) - _log_gamma(zeros + ones, 1.0) - np.log(np.pi)
        half = np.log(2) if depth < DEPTH else 0.0
        below = np.logaddexp(log, below) - half if half else log
        stop = np.exp(log - half - below)[place]
        own = stop * ((ones + 0.5) / (zeros + ones + 1))[place] + (1 - stop) * own
        passed = (1 - stop) * passed
        choices = choices >> np.uint64(16) << np.uint64(8) | choices & np.uint64(255)
    return own, passed, (choices, zeros, ones, below)


def _choice(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Node of the binary tree (root 1) at which a gram's byte takes its bit ``level``, and that bit."""
    byte = keys & np.uint64(255)
    return byte >> np.uint64(8 - level) | np.uint64(1 << level), (byte >> np.uint64(7 - level) & np.uint64(1)).astype(np.int64)


def weigh_branches(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, tuple]:
    """For sorted grams of whole branches: the chance of a 1 in each of their eight choices, and the stem's choices."""
    chances, stem = np.empty((len(keys), 8)), []
    for level in range(8):
        node, bit = _choice(keys, level)
        chances[:, level], _, up = weigh(keys >> np.uint64(8) << np.uint64(8) | node, counts * (1 - bit), counts * bit,
                                         np.zeros(len(keys)), DEPTH, STEM + 1)
        stem.append(up)
    choices, _, sums = fold(*(np.concatenate(x) for x in zip(*stem)))
    return chances, (choices, *sums)


class Stem:
    """The contexts of at most ``STEM`` bytes, from the sums of what all branches give for them."""

    def __init__(self, choices: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray):
        order = np.argsort(choices)
        self.choices = choices[order]
        self.own, self.passed, _ = weigh(self.choices, zeros[order], ones[order], below[order], STEM, 0)

    def log10(self, keys: np.ndarray, chances: np.ndarray) -> np.ndarray:
        """Log10 probability of each gram's byte after its context, from the chances that its branch gives."""
        total = np.zeros(len(keys))
        for level in range(8):
            node, bit = _choice(keys, level)
            at = np.searchsorted(self.choices, keys >> np.uint64(8 * (DEPTH + 1 - STEM)) << np.uint64(8) | node)
            one = np.clip(self.own[at] + self.passed[at] * chances[:, level], 1e-12, 1 - 1e-12)
            total += np.log10(np.where(bit, one, 1 - one))
        return total


class FrequentGrams:
    """Log probabilities of frequent grams in a hash table with one place per slot; the more frequent gram keeps it."""

    def __init__(self, keys: np.ndarray, used: np.ndarray, scores: np.ndarray):
        self.shift = np.uint64(64 - max(1, int(2 * len(keys)).bit_length()))
        self.keys = np.full(1 << (64 - int(self.shift)), np.uint64(1 << 63))  # no gram has this bit
        self.scores = np.zeros(len(self.keys))
        order = np.argsort(used)
        slot = (keys[order] * BASE) >> self.shift
        self.keys[slot] = keys[order]
        kept = self.keys[slot] == keys[order]
        self.scores[slot[kept]] = scores[order][kept]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which grams are in the table, and their log probabilities (0 for others)."""
        slot = (keys * BASE) >> self.shift
        found = self.keys[slot] == keys
        return found, np.where(found, self.scores[slot], 0.0)
