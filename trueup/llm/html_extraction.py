"""The main text of web pages, chosen block by block by a recurrent network.

After Leonhardt and others, "Boilerplate Removal using a Neural Sequence Labeling Model" (2020).
A block is described by the tags and names on its path and by its hashed words. A bidirectional
LSTM reads all blocks of a page, so each is judged with the whole page in view.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trueup.llm.frames import sample_by_hash
from trueup.llm.html_blocks import Page, parse
from trueup.llm.html_examples import Example, LayoutGenerator, self_labelled
from trueup.llm.lstm import Adam, ForwardPass, Weights, init_weights
from trueup.llm.tasks import make_batch_udf, encode_utf8, with_column_no_pushdown
from trueup.llm.texts import Texts, expand_counts, counts_to_offsets

_PATH_FEATURES = 256
_WORD_BUCKETS = 64
_INPUT_SIZE = 48
_HIDDEN_SIZE = 24

_TRAINING_STEPS = 700
_BATCH_PAGES = 24
_LEARNING_RATE = 0.02
# The share of blocks that are trained on without their words, so that paths carry the decision.
_WORD_DROPOUT = 0.5


@dataclass(frozen=True)
class BlockLabeller:
    """A few hundred kB: the place of each path feature that it knows, and its weights."""

    vocabulary: dict[str, int]
    weights: Weights

    @classmethod
    def trained(cls, examples: Sequence[Example]) -> BlockLabeller:
        """Learn from pages that come with a label per block: whether it is main text."""
        pages, labels = zip(*examples, strict=True)
        seen = Counter(
            feature for page in pages for feature in sorted({*chain(*page.features)})
        )
        common = [feature for feature, _ in seen.most_common(_PATH_FEATURES)]
        random = np.random.default_rng(0)
        weights = init_weights(_INPUT_SIZE, _HIDDEN_SIZE, random)
        labeller = cls(
            {feature: place for place, feature in enumerate(common)}, weights
        )
        paths, path_of, texts = labeller._described(pages)
        weights["paths"] = np.zeros((paths.shape[1], _INPUT_SIZE), np.float32)
        weights["texts"] = np.zeros((texts.shape[1], _INPUT_SIZE), np.float32)

        wanted = np.array([*chain(*labels)], np.float32)
        lengths = np.array([*map(len, labels)])
        firsts = counts_to_offsets(lengths)
        optimiser = Adam(weights)
        for step in range(_TRAINING_STEPS):
            chosen = random.integers(len(pages), size=_BATCH_PAGES)
            page, place = expand_counts(lengths[chosen])
            rows = firsts[chosen][page] + place
            given = {
                "paths": paths[path_of[rows]].astype(np.float32),
                "texts": texts[rows],
            }
            given["texts"][random.random(len(rows)) < _WORD_DROPOUT, :_WORD_BUCKETS] = 0
            inputs = np.tanh(
                sum(values @ weights[name] for name, values in given.items())
            )
            run = ForwardPass(weights, inputs, lengths[chosen])
            errors = (1 + np.tanh(run.logits / 2)) / 2 - wanted[rows]
            gradients, by_inputs = run.gradients(errors / max(len(rows), 1))
            by_sums = by_inputs * (1 - inputs**2)
            gradients |= {name: values.T @ by_sums for name, values in given.items()}
            optimiser.step(gradients, _LEARNING_RATE * (1 - step / _TRAINING_STEPS))
        return labeller

    def labels(self, pages: Sequence[Page]) -> list[np.ndarray]:
        """For each page, which of its blocks are main text."""
        paths, path_of, texts = self._described(pages)
        inputs = np.tanh(
            (paths @ self.weights["paths"])[path_of] + texts @ self.weights["texts"]
        )
        lengths = np.array([len(page.blocks) for page in pages])
        return np.split(
            ForwardPass(self.weights, inputs, lengths).logits > 0, lengths.cumsum()[:-1]
        )

    def main_texts(self, htmls: pa.Array) -> pa.Array:
        pages = [
            parse(html.decode("utf-8-sig", "replace")) for html in htmls.to_pylist()
        ]
        kept = map(compress, (page.blocks for page in pages), self.labels(pages))
        return pa.array(map("\n\n".join, kept), pa.string())

    def _described(
        self, pages: Sequence[Page]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct path vectors, which of them each block has, and each block's text vector."""
        numbers, path_of = {}, []
        for page in pages:
            masks = [0] * len(page.parents)
            for path, features in enumerate(page.features):
                known = {
                    self.vocabulary[name]
                    for name in features
                    if name in self.vocabulary
                }
                masks[path] = masks[page.parents[path]] | sum(
                    1 << place for place in known
                )
            path_of += [
                numbers.setdefault(masks[path], len(numbers)) for path in page.paths
            ]
        packed = b"".join(mask.to_bytes(_PATH_FEATURES // 8) for mask in numbers)
        paths = np.unpackbits(np.frombuffer(packed, np.uint8)).reshape(
            -1, _PATH_FEATURES
        )
        return paths, np.array(path_of, np.int64), _vectorize_blocks(pages)


def fit_block_labeller(
    pages: DataFrame,
    *,
    max_pages: int = 400,
    max_page_bytes: int = 100_000,
    layouts: int = 1600,
) -> BlockLabeller:
    """Train on a sample of ``pages`` (``page_id``, ``html``), and on generated ``layouts``.

    The sample has at most ``max_pages``, drawn by the hash of their id, less those of over
    ``max_page_bytes``. With labels of your own, use ``BlockLabeller.trained``.
    """

    def train(samples: pa.Array) -> pa.Array:
        parsed = [parse(html) for html in sorted(samples.flatten().to_pylist())]
        generator = LayoutGenerator([block for page in parsed for block in page.blocks])
        examples = [*filter(None, map(self_labelled, parsed))]
        labeller = BlockLabeller.trained(
            examples + [generator.example() for _ in range(layouts)]
        )
        return pa.array([pickle.dumps(vars(labeller))])

    chosen = sample_by_hash(pages.select("page_id").distinct(), "page_id", max_pages)
    sample = (
        pages.join(F.broadcast(chosen), "page_id", "left_semi")
        .filter(F.octet_length("html") <= max_page_bytes)
        .groupBy("page_id")
        .agg(F.min("html").alias("html"))
    )
    # In a task numpy keeps to one thread, which for matrices this small is many times faster.
    trained = make_batch_udf(pages.sparkSession, train, "binary")(
        F.collect_list("html")
    )
    return BlockLabeller(**pickle.loads(sample.select(trained).first()[0]))


def with_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Add ``text``: the main blocks of the whole ``html`` in page order, parted by empty lines.

    It is empty for a null page, or one without main text. Nothing is shuffled.
    """
    extract = make_batch_udf(pages.sparkSession, labeller.main_texts, "string")
    return with_column_no_pushdown(pages, "text", extract(encode_utf8("html")))


def _vectorize_blocks(pages: Sequence[Page]) -> np.ndarray:
    """Per block, the shares of its words by hash; then its length, its share of links, and a 1."""
    blocks = [block for page in pages for block in page.blocks]
    texts = Texts(pa.array(blocks, pa.string()))
    words = texts.words()
    buckets = (texts.hashes(words) % _WORD_BUCKETS).astype(np.int64)
    cells = words.owners * _WORD_BUCKETS + buckets
    counts = np.bincount(cells, minlength=len(blocks) * _WORD_BUCKETS)
    sizes = texts.count_owners(words.owners).clip(1)
    link_chars = np.array([count for page in pages for count in page.link_chars])
    links = link_chars / np.array([*map(len, blocks)]).clip(1)
    shares = counts.reshape(-1, _WORD_BUCKETS) / sizes[:, None]
    others = np.column_stack(
        (np.tanh(np.log(sizes) / 3), links.clip(0, 1), np.ones(len(blocks)))
    )
    return np.hstack((shares, others), dtype=np.float32)
