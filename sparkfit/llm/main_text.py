"""Takes the main text out of web pages with a linear-chain conditional random field.

A page is a chain of blocks, each main text or not. Features of a block are the names
of the elements around it and the look of its text; neighbouring blocks influence each
other, more so inside one part of the page. Weights are learned from pages with known main text,
and the most probable labels of a page are found by Viterbi's algorithm.
"""

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from sparkfit.llm.page_blocks import Block, split_blocks

# Rarer features get no weight.
MIN_BLOCKS = 20

STEPS = 200
LEARNING_RATE = 0.3
PENALTY = 1e-5


@dataclass
class PageModel:
    """How much each feature speaks for main text, and how well labels follow each other.

    ``links[same, a, b]`` is the weight of label ``b`` after ``a``, where ``same`` is 1
    if both blocks have the same nearest named element; label 1 is main text.
    """

    weights: dict[str, float]
    links: np.ndarray


def _main_blocks(blocks: list[Block], text: str) -> list[bool]:
    """Whether each block is a line of the main text; every line stands for one block."""
    lines = Counter(text.split("\n"))
    found = []
    for block in blocks:
        found.append(lines[block.text] > 0)
        lines[block.text] -= 1
    return found


def features_of(block: Block) -> tuple[str, ...]:
    return (*block.names, *block.near, *block.looks)


def fit_field(chains: list[list[Block]], labels: list[list[bool]], steps: int = STEPS) -> PageModel:
    """Maximum likelihood by Adam; forward and backward sums run over all pages at once."""
    chains, labels = zip(*[(c, y) for c, y in zip(chains, labels) if c])
    counts = Counter(f for chain in chains for block in chain for f in features_of(block))
    number = {f: n for n, f in enumerate(sorted(f for f, n in counts.items() if n >= MIN_BLOCKS))}
    pages, length = len(chains), max(map(len, chains))
    cells, features = np.array(
        [
            (page * length + at, number[f])
            for page, chain in enumerate(chains)
            for at, block in enumerate(chain)
            for f in features_of(block)
            if f in number
        ]
    ).reshape(-1, 2).T
    wanted, same = np.zeros((pages, length), np.int64), np.zeros((pages, length), np.int64)
    sizes = np.array([len(c) for c in chains])
    for page, (chain, known) in enumerate(zip(chains, labels)):
        wanted[page, : len(chain)] = known
        same[page, 1 : len(chain)] = [a.near == b.near for a, b in zip(chain, chain[1:])]
    present = np.arange(length) < sizes[:, None]
    linked = present[:, 1:]
    observed_links = np.zeros((2, 2, 2))
    np.add.at(observed_links, (same[:, 1:][linked], wanted[:, :-1][linked], wanted[:, 1:][linked]), 1)

    values = np.zeros(len(number) + 8)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    n_blocks = sizes.sum()
    for step in range(1, steps + 1):
        scores = np.bincount(cells, values[features], pages * length).reshape(pages, length)
        # Arrays of labels and pages for each place; behind the end of a page the sums stay as they are.
        factors = np.exp([np.minimum(-scores, 0), np.minimum(scores, 0)])
        factors = np.ascontiguousarray(np.where(present, factors, 1).transpose(2, 0, 1))
        links = np.exp(values[len(number) :].reshape(2, 2, 2))[same]
        links[~present] = np.eye(2)
        links = np.ascontiguousarray(links.transpose(1, 2, 3, 0))
        forward, backward = factors / factors.sum(1, keepdims=True), np.ones_like(factors)
        for at in range(1, length):
            now = (forward[at - 1][:, None] * links[at]).sum(0) * factors[at]
            forward[at] = now / now.sum(0)
        behind = factors * backward
        for at in range(length - 1, 0, -1):
            behind[at] = factors[at] * backward[at]
            now = (links[at] * behind[at]).sum(1)
            backward[at - 1] = now / now.sum(0)
        chance = forward * backward
        chance = (chance[:, 1] / chance.sum(1)).T
        pairs = forward[:-1, :, None] * links[1:] * behind[1:, None]
        pairs = (pairs / pairs.sum((1, 2), keepdims=True)).transpose(3, 0, 1, 2)[linked]
        expected_links = np.stack([pairs[same[:, 1:][linked] == s].sum(0) for s in (0, 1)])
        surplus = np.where(present, chance - wanted, 0).ravel()
        of_features = np.bincount(features, surplus[cells], len(number))
        gradient = np.concatenate([of_features, (expected_links - observed_links).ravel()]) / n_blocks + PENALTY * values
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        rate = LEARNING_RATE * (1 - step / (steps + 1)) / (1 - 0.9**step)
        values -= rate * mean / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return PageModel(dict(zip(number, values.tolist())), values[len(number) :].reshape(2, 2, 2))


def train_extractor(pages: Iterable[tuple[str, str]]) -> PageModel:
    """Learn from ``(html, main text)`` of labelled pages; main text has one block a line."""
    chains, labels = [], []
    for html, text in pages:
        chains.append(split_blocks(html))
        labels.append(_main_blocks(chains[-1], text))
    return fit_field(chains, labels)


def best_labels(blocks: list[Block], model: PageModel, known: dict) -> list[int]:
    """The most probable labels of a page; ``known`` keeps the weights of names seen before."""
    weight = lambda f: model.weights.get(f, 0.0)
    links = model.links.tolist()
    other, main, came_from, near = 0.0, 0.0, [], None
    for block in blocks:
        around = block.names, block.near
        if around not in known:
            known[around] = sum(map(weight, sorted(block.names))) + sum(map(weight, sorted(block.near)))
        gain = known[around] + sum(map(weight, block.looks))
        (oo, om), (mo, mm) = links[block.near == near] if came_from else ((0, 0), (0, 0))
        came_from.append((main + mo > other + oo, main + mm > other + om))
        other, main = max(other + oo, main + mo), max(other + om, main + mm) + gain
        near = block.near
    labels, label = [], int(main > other)
    for before in reversed(came_from):
        labels.append(label)
        label = int(before[label])
    return labels[::-1]


def main_text(html: str | None, model: PageModel, known: dict) -> str:
    """All main blocks of a page in page order, one a line."""
    blocks = split_blocks(html)
    return "\n".join(b.text for b, label in zip(blocks, best_labels(blocks, model, known)) if label)


def add_main_text(pages: DataFrame, model: PageModel, name: str = "text", html: str = "html") -> DataFrame:
    """Add the column ``name`` with each page's main text.

    Null and empty pages, and pages without an article, get an empty text. All rows
    and other columns stay; ``name`` must not be a column of ``pages``.
    """
    if name.lower() in map(str.lower, pages.columns):
        raise ValueError(f"the pages already have a column {name}")
    shared = pages.sparkSession.sparkContext.broadcast((model.weights, model.links))  # one number for each feature of the labelled pages

    @arrow_udf(StringType())
    def extract(column: pa.Array) -> pa.Array:
        model, known = PageModel(*shared.value), {}
        return pa.array([main_text(html.as_py(), model, known) for html in column], pa.string())

    return pages.withColumn(name, extract(F.col(html)))
