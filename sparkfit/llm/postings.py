"""Inverted lists of one shard of documents in compressed blocks, and ranked search in them.

A block holds up to ``BLOCK`` postings of one term. Its head says which document
comes first, how often the term occurs at most in one document, and how short the
shortest document is: enough to bound every score in the block without reading it.
"""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from sparkfit.llm.decontamination import split_words

BLOCK = 128

# Documents in a shard, at most.
SHARD = 1 << 14


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...``, ``counts[i]`` numbers for each ``i``."""
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(starts - before, counts)


@dataclass
class Shard:
    """Documents of a shard and the lists of the terms that occur in them.

    ``lengths`` counts each document's terms. List ``i`` belongs to term ``terms[i]``,
    has ``sizes[i]`` postings and the blocks from ``blocks[i]`` to ``blocks[i + 1]``.
    Block ``j`` has ``count[j]`` postings from place ``place[j]`` on: in ``narrow``, one
    byte each for the step to the next document and for the occurrences, or in ``wide``,
    four bytes each.
    """

    lengths: np.ndarray
    terms: np.ndarray
    sizes: np.ndarray
    blocks: np.ndarray
    first: np.ndarray
    most: np.ndarray
    shortest: np.ndarray
    count: np.ndarray
    place: np.ndarray
    is_wide: np.ndarray
    narrow: np.ndarray
    wide: np.ndarray

    def read(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and occurrences of all postings in ``blocks``."""
        found = []
        for data, chosen in ((self.narrow, blocks[~self.is_wide[blocks]]), (self.wide, blocks[self.is_wide[blocks]])):
            if len(chosen):
                count = self.count[chosen]
                steps, occurrences = data.reshape(-1, 2)[spread(self.place[chosen], count)].astype(np.int64).T
                documents = np.cumsum(steps)
                heads = np.cumsum(count) - count  # the first step of a block is 0
                found.append((documents + np.repeat(self.first[chosen] - documents[heads], count), occurrences))
        return tuple(np.concatenate(parts) for parts in zip(*found))


def index_shard(texts: list[str | None], numbers: Mapping[bytes, int]) -> Shard:
    """Index the terms that have a number; a null text has no terms."""
    lengths, documents, terms, occurrences = [], [], [], []
    for document, text in enumerate(texts):
        words = split_words(text)
        found = Counter(map(numbers.get, words))
        found.pop(None, None)
        lengths.append(len(words))
        documents += [document] * len(found)
        terms += found.keys()
        occurrences += found.values()
    term = np.array(terms, np.int64)
    order = np.argsort(term, kind="stable")
    term, document, tf = term[order], np.array(documents, np.int64)[order], np.array(occurrences, np.int64)[order]
    lengths = np.array(lengths, np.int64)

    starts = np.flatnonzero(np.diff(term, prepend=-1))
    sizes = np.diff(np.append(starts, len(term)))
    per_list = -(-sizes // BLOCK)
    heads = spread(np.zeros_like(starts), per_list) * BLOCK + np.repeat(starts, per_list)
    count = np.diff(np.append(heads, len(term)))
    steps = np.diff(document, prepend=0)
    steps[heads] = 0
    extremes = lambda how, values: how.reduceat(values, heads) if len(heads) else np.zeros(0, np.int64)
    most = extremes(np.maximum, tf)
    is_wide = np.maximum(most, extremes(np.maximum, steps)) > 255
    in_wide = np.repeat(is_wide, count)
    before = lambda chosen: np.cumsum(np.where(chosen, count, 0)) - count
    return Shard(
        lengths, term[starts], sizes, np.append(0, np.cumsum(per_list)), document[heads], most,
        extremes(np.minimum, lengths[document]), count, np.where(is_wide, before(is_wide), before(~is_wide)), is_wide,
        np.stack([steps, tf], 1)[~in_wide].astype(np.uint8).ravel(),
        np.stack([steps, tf], 1)[in_wide].astype(np.uint32).ravel(),
    )


@dataclass
class Scoring:
    """Weights of all terms, and what makes long documents count less."""

    weights: np.ndarray
    documents: int
    terms: int

    def gains(self, weights: np.ndarray, occurrences: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Score that a term adds: higher for more occurrences, lower for longer documents."""
        length = 75 + 25 * lengths * self.documents // max(1, self.terms)
        return weights * (1_000_000_000 * occurrences // (1000 * occurrences + 12 * length))


def term_weights(document_counts: np.ndarray, documents: int) -> np.ndarray:
    """Rare terms weigh more: ``1000 ln((2N + 2) / (2 df + 1))``, rounded down."""
    return np.floor(1000 * np.log((2 * documents + 2) / (2 * document_counts + 1))).astype(np.int64)


class Searcher:
    """Finds the best documents of a shard for one query after another."""

    def __init__(self, shard: Shard, scoring: Scoring):
        self.shard, self.scoring = shard, scoring
        self.list_of = np.full(len(scoring.weights), -1)
        self.list_of[shard.terms] = np.arange(len(shard.terms))
        weights = np.repeat(scoring.weights[shard.terms], np.diff(shard.blocks))
        self.block_bounds = scoring.gains(weights, shard.most, shard.shortest)
        starts = shard.blocks[:-1]
        self.list_bounds = np.maximum.reduceat(self.block_bounds, starts) if len(starts) else np.zeros(0, np.int64)
        self.scores = np.zeros(len(shard.lengths), np.int64)

    def _add(self, blocks: np.ndarray, weight: int) -> None:
        documents, occurrences = self.shard.read(blocks)
        self.scores[documents] += self.scoring.gains(weight, occurrences, self.shard.lengths[documents])

    def search(self, terms: np.ndarray, repeats: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores that may be among the best ``k``; all with a score under ``least`` are left out.

        Lists are taken from the highest bound down. While the rest could still lift a
        document to ``least``, a list is essential and read whole. Later lists only add to
        documents found before: bounds of their blocks reject most of these first, and
        only blocks with one left are read. ``least`` rises with the ``k``-th best score so far.
        """
        lists = self.list_of[terms]
        useful = (lists >= 0) & (self.scoring.weights[terms] > 0)
        lists, repeats, weights = lists[useful], repeats[useful], (repeats * self.scoring.weights[terms])[useful]
        bounds = self.list_bounds[lists] * repeats
        order = np.argsort(-bounds, kind="stable")
        rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)
        self.scores[:] = 0
        candidates = None
        for i, n in enumerate(order):
            blocks = np.arange(self.shard.blocks[lists[n]], self.shard.blocks[lists[n] + 1])
            if candidates is None and rest[i] < least:
                candidates = np.flatnonzero(self.scores)
            if candidates is not None:
                at = np.searchsorted(self.shard.first[blocks], candidates, "right") - 1
                here = np.where(at >= 0, self.block_bounds[blocks[at]] * repeats[n], 0)
                left = self.scores[candidates] + here + rest[i + 1] >= least
                candidates, at = candidates[left], at[left]
                blocks = blocks[np.unique(at[at >= 0])]
            if len(blocks):
                self._add(blocks, weights[n])
            scores = self.scores if candidates is None else self.scores[candidates]
            if len(scores) >= k:
                least = max(least, int(np.partition(scores, -k)[-k]))
        if candidates is None:
            candidates = np.arange(len(self.scores))
        found = candidates[self.scores[candidates] >= least]
        return found, self.scores[found]
