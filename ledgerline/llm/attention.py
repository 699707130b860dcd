"""Causal self-attention over subwords, trained by counting.

Each of the last subwords votes for the next one: its value is how often each class of
subwords follows its own class. Attention shares the votes out by how near a subword
stands and how telling its class is. A class's subwords are then told apart by how often
they occur, and follow subwords like the last one. Frequent subwords are classes of their own.

All that is trained is a sum over texts, so parts of a corpus can be observed apart, and
the sums of all parts train the model on the whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import as_strided, sliding_window_view

CONTEXT = 32
OWN_CLASSES = 1000
LARGEST_CLASS = 1024
#: Subwords are dealt into so many groups, of which each counts what follows it.
GROUPS = 16
#: Votes of the class shares at large, and of a subword's share in its class, in each count.
PRIOR = 2.0
#: Before training, the last subword's weight is 1 and that of each other one this.
FAR = 0.02
#: Shares are summed as whole numbers of this part, so the order of the parts doesn't matter.
PART = 1 << 10
PLACES_AT_ONCE = 1 << 12


class SubwordClasses:
    """Classes of subword ids by their order of frequency."""

    def __init__(self, counts: np.ndarray):
        self.order = np.argsort(-counts, kind="stable")
        self.rank = np.empty(len(counts), np.int64)
        self.rank[self.order] = np.arange(len(counts))
        #: So many of the most frequent subwords are classes of their own.
        self.own = min(OWN_CLASSES, len(counts) // 2)
        borders = [*range(self.own + 1)]
        while borders[-1] < len(counts):
            borders.append(min(len(counts), borders[-1] + min(LARGEST_CLASS, borders[-1] // 4 + 1)))
        self.borders = np.array(borders)
        self.count = len(borders) - 1
        #: Class of each rank; the rank after the last is the start of a text.
        self.of_rank = np.repeat(np.arange(self.count + 1), np.r_[np.diff(borders), 1])
        self.of = self.of_rank[self.rank]
        self.weigh(counts)

    def weigh(self, counts: np.ndarray) -> None:
        """Set the share that each rank has of its class."""
        seen = counts[self.order] + 1.0
        of = self.of_rank[:-1]
        self.share = seen / np.bincount(of, seen)[of]


class AttentionModel:
    """Trained on sequences of subword ids; scores sequences of any length."""

    def __init__(self, subwords: SubwordClasses, pairs: np.ndarray):
        """``pairs`` counts how often each class follows each other, or the start (last row)."""
        self.subwords, classes = subwords, subwords.count
        common = (pairs.sum(axis=0) + 1) / (pairs.sum() + classes)
        #: By class and the class before it: its share among those that follow that one. The last
        #: two before are the start of a text and nothing, which stands before the start.
        self.values = np.zeros((classes, classes + 2), np.float32)
        self.values[:, :-1] = ((pairs + PRIOR * common) / (pairs.sum(axis=1, keepdims=True) + PRIOR)).T
        #: Attention weights by distance, the farthest first, and by class.
        self.near = np.full(CONTEXT, FAR, np.float32)
        self.near[-1] = 1
        self.telling = np.ones(classes + 2, np.float32)
        self.telling[-1] = 0
        self.learn(np.zeros(self.size(subwords), np.int64))

    @staticmethod
    def size(subwords: SubwordClasses) -> int:
        """How many numbers :meth:`observe` gives."""
        return 2 * (CONTEXT + subwords.count + 2) + GROUPS * len(subwords.rank)

    def _votes(self, of: np.ndarray, lengths: np.ndarray) -> Iterator[tuple]:
        """Some places at a time: which are real, the classes before them, votes and two sums.

        ``CONTEXT`` - 1 places that are not real stand before each text, so that no text sees
        another, and as many more classes before those of the first place. Votes have a row for
        each place and are not weighted by distance yet; the sums are those of the weighted
        votes and of the weights.
        """
        room, classes = CONTEXT - 1, self.subwords.count
        real = np.arange(len(of)) + np.repeat(np.arange(1, len(lengths) + 1) * room, lengths)
        size = len(of) + len(lengths) * room
        is_real, targets = np.zeros(size, bool), np.zeros(size, np.int64)
        is_real[real], targets[real] = True, of * (classes + 2)
        keys = np.full(size + room + 1, classes + 1)
        keys[real + room + 1] = of
        keys[(real + room)[np.diff(real, prepend=-1) > 1]] = classes
        # A text's last subword has nothing after it to vote for.
        ends = real[np.diff(real, append=size + room) > 1] + room + 1
        keys[ends] = classes + 1
        values = (self.values * self.telling).ravel()
        for a in range(0, size, PLACES_AT_ONCE):
            some = slice(a, min(size, a + PLACES_AT_ONCE))
            before = keys[a:some.stop + room]
            votes = values.take(sliding_window_view(before, CONTEXT) + targets[some, None], mode="clip")
            weights = np.convolve(self.telling[before], self.near[::-1], "valid")
            yield is_real[some], before, votes, votes @ self.near, weights

    def observe(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What sequences that stand one after another teach; add up the results of all parts.

        For each distance and each class: the share that it had in the votes for what came
        next, and its share of attention. For each group of subwords: what followed.
        """
        of, ranks = self.subwords.of[ids], self.subwords.rank[ids]
        by_distance = np.zeros((2, CONTEXT))
        by_class = np.zeros((2, self.subwords.count + 2))
        for real, before, votes, total, weights in self._votes(of, lengths):
            telling = self.telling[before]
            part = np.divide(1, total, out=np.zeros_like(total), where=real)
            given = np.divide(1, weights, out=np.zeros_like(weights), where=real)
            by_distance += self.near * np.stack([part @ votes, np.correlate(telling, given, "valid")])
            # A class votes for the next ``CONTEXT`` places: a diagonal of the votes.
            padded = np.zeros((len(votes) + 2 * CONTEXT, CONTEXT), np.float32)
            np.multiply(votes, part[:, None], out=padded[CONTEXT - 1:-CONTEXT - 1])
            row, one = padded.strides
            diagonals = as_strided(padded[:, -1:], (len(before), CONTEXT), (row, row - one))
            by_class[0] += np.bincount(before, diagonals @ self.near[::-1], by_class.shape[1])
            by_class[1] += np.bincount(before, telling * np.convolve(given, self.near), by_class.shape[1])
        first = np.zeros(len(ids), bool)
        first[(np.cumsum(lengths) - lengths)[lengths > 0]] = True
        rare = np.flatnonzero((ranks >= self.subwords.own) & ~first)
        size = len(self.subwords.rank)
        follow = np.bincount(ranks[rare - 1] % GROUPS * size + ranks[rare], minlength=GROUPS * size)
        shares = np.concatenate([by_distance.ravel(), by_class.ravel()])
        return np.concatenate([np.rint(shares * PART).astype(np.int64), follow])

    def learn(self, observed: np.ndarray) -> None:
        """Train on the sums of what :meth:`observe` gave; weights grow where votes were right."""
        classes, of = self.subwords.count, self.subwords.of_rank[:-1]
        by_distance, by_class, follow = np.split(
            observed, np.cumsum([2 * CONTEXT, 2 * (classes + 2)]))
        for weights, sums in ((self.near, by_distance), (self.telling, by_class)):
            right, given = sums.reshape(2, -1) + float(PART)
            weights *= right / given
        follow = follow.reshape(GROUPS, -1)
        starts = self.subwords.borders[:-1]
        total = np.add.reduceat(follow, starts, axis=1)[:, of]
        #: By group of the last subword and rank: log10 of the share within the class.
        self.within = np.log10((follow + PRIOR * self.subwords.share) / (total + PRIOR)
                               ).astype(np.float32).ravel()

    def train(self, sequences: list[np.ndarray]) -> None:
        """Train on whole sequences."""
        if sequences:
            self.learn(self.observe(np.concatenate(sequences), np.array([len(s) for s in sequences])))

    def log10_probabilities(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log10 probability of each subword of sequences that stand one after another."""
        ranks = self.subwords.rank[ids]
        scores = [np.log10(total[real] / weights[real])
                  for real, _, _, total, weights in self._votes(self.subwords.of[ids], lengths)]
        scores = np.concatenate([np.zeros(0, np.float32), *scores])
        # The start of a text is in the group of the rank after the last.
        last = np.r_[len(self.subwords.rank), ranks[:-1]]
        last[(np.cumsum(lengths) - lengths)[lengths > 0]] = len(self.subwords.rank)
        rare = np.flatnonzero(ranks >= self.subwords.own)
        scores[rare] += self.within[last[rare] % GROUPS * len(self.subwords.rank) + ranks[rare]]
        return scores
