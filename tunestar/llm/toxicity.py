"""Predict categories of unwanted text with a chain of linear classifiers.

The categories are learnt one after the other.  Each model sees which word beginnings, short
words and, in scripts other than plain Latin, groups of characters a text holds, and the probabilities that the earlier models give it.  While training, those
probabilities come from models that did not see the text: the labelled rows are split into
folds, and each fold is judged by a model of the others.

Models are logistic regressions with an L1 penalty.  Only features that tell the classes
apart keep a weight, so a long text does not gather chance evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tunestar.llm.packed import from_bytes, ranges, to_bytes
from tunestar.llm.words import Words, find_words, mix, slices

BEGINNINGS = (4, 5, 6)
CHARACTERS = (1, 2, 3)
FOLDS = 3
STEPS = 300
STRONGEST = 200
SETTLED = 2e-4    # a step that changes every weight by less is the last


def _found(known: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value would stand in a sorted array, and whether it is there."""
    if not len(known):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return at, known[at] == values


def _character_groups(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) of every 1, 2 and 3 characters in a row of the words that are not all ASCII."""
    count = np.concatenate(([0], np.cumsum(words.data >= 128)))
    wide = np.flatnonzero(count[words.end] > count[words.start])
    length = words.end[wide] - words.start[wide]
    at, word = ranges(words.start[wide], length), np.repeat(wide, length)
    head = (words.data[at] & 0xC0) != 0x80
    at, word = at[head], word[head]
    data = np.concatenate((words.data, np.zeros(3, np.uint8)))
    character, inside = data[at].astype(np.uint64), np.ones(len(at), dtype=bool)
    for i in range(1, 4):
        inside &= (data[at + i] & 0xC0) == 0x80
        character |= np.where(inside, data[at + i], 0).astype(np.uint64) << np.uint64(8 * i)
    texts, codes = [], []
    total = np.zeros(len(at), dtype=np.uint64)
    for i in range(max(CHARACTERS)):
        n = max(0, len(at) - i)
        total = mix(total[:n] + character[i:])
        if i + 1 in CHARACTERS:
            whole = word[:n] == word[i:]
            texts.append(words.text[word[:n][whole]])
            codes.append((total[whole] >> np.uint64(8)).astype(np.int64) | (max(BEGINNINGS) + i + 1) << 56)
    return np.concatenate(texts), np.concatenate(codes)


def text_features(words: Words, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) of what the words of each text hold, once for each text.

    Features are the first 4, 5 and 6 bytes of a word, whole words of up to 3 bytes without the
    punctuation behind them, and groups of characters anywhere in words that are not all ASCII: some
    scripts put no spaces between words.  One punctuation mark before a word is skipped.  ``wanted``
    keeps only these features.
    """
    letter = np.zeros(256, dtype=bool)
    letter[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
    text, end = words.text, words.end
    start = words.start + ~letter[words.data[words.start]]
    code = np.zeros(len(words), dtype=np.int64)
    # Where the last letter of each word ends; a word without letters has none.
    last = np.maximum.accumulate(np.where(letter[words.data], np.arange(1, len(words.data) + 1), 0))[end - 1]
    texts, codes = [], []

    def add(text: np.ndarray, code: np.ndarray) -> None:
        there = slice(None) if wanted is None else _found(wanted, code)[1]
        texts.append(text[there])
        codes.append(code[there])

    for i in range(max(BEGINNINGS)):
        long = end - start > i
        text, start, end, last, code = text[long], start[long], end[long], last[long], code[long]
        code = code | words.data[start + i].astype(np.int64) << 8 * i
        if i + 1 in BEGINNINGS:
            add(text, code | (i + 1) << 56)
        elif i + 1 < min(BEGINNINGS):
            whole = last - start == i + 1
            add(text[whole], code[whole] | (i + 1) << 56)
    add(*_character_groups(words))
    text, code = np.concatenate(texts), np.concatenate(codes)
    order = np.lexsort((code, text))
    text, code = text[order], code[order]
    new = np.append(True, (text[1:] != text[:-1]) | (code[1:] != code[:-1]))[:len(text)]
    return text[new], code[new]


@dataclass
class Linear:
    """A fitted model: weights of some features, of the earlier categories, and the constant."""

    features: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    constant: float

    def judge(self, text: np.ndarray, code: np.ndarray, before: np.ndarray) -> np.ndarray:
        at, there = _found(self.features, code)
        total = np.bincount(text[there], self.weights[at[there]], minlength=len(before))
        return _sigmoid(total + before @ self.earlier + self.constant)


def fit(text: np.ndarray, code: np.ndarray, before: np.ndarray, label: np.ndarray, rows: np.ndarray,
        penalty: float) -> Linear:
    """Logistic regression over ``rows``, by accelerated proximal gradient steps."""
    place = np.full(len(label), -1)
    place[rows] = np.arange(len(rows))
    text, code = place[text[place[text] >= 0]], code[place[text] >= 0]
    y = label[rows]
    # A feature whose slope at the start is under the penalty would hardly keep a weight.
    features, at = np.unique(code, return_inverse=True)
    slope = np.abs(np.bincount(at, y[text] - y.mean(), minlength=len(features))) / len(y)
    keep = np.flatnonzero(slope > penalty)
    column = np.full(len(features), -1)
    column[keep] = np.arange(len(keep))
    own = column[at] >= 0
    text, column = text[own], column[at[own]]
    others = np.column_stack([before[rows], np.ones(len(y))])
    w = np.zeros(len(keep) + others.shape[1])
    # Few features get a weight.  So the model is fitted over the strongest, and the strongest of
    # those left out join as long as any would gain from a weight.
    inside = np.ones(len(w), dtype=bool)
    inside[np.argsort(-slope[keep])[STRONGEST:]] = False
    while True:
        part = inside[column]
        place = np.cumsum(inside) - 1
        w[inside] = _descend(text[part], place[column[part]], others, y, w[inside], penalty)
        miss = _sigmoid(np.bincount(text, w[column], minlength=len(y)) + others @ w[len(keep):]) - y
        pull = np.abs(np.bincount(column, miss[text], minlength=len(w))) / len(y)
        pull[inside] = 0
        gains = np.flatnonzero(pull > 1.01 * penalty)
        if not len(gains):
            break
        inside[gains[np.argsort(-pull[gains])[:STRONGEST]]] = True
    used = np.flatnonzero(w[:len(keep)])
    return Linear(features[keep[used]], w[used], w[len(keep):-1], float(w[-1]))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _descend(text: np.ndarray, column: np.ndarray, others: np.ndarray, y: np.ndarray, w: np.ndarray,
             penalty: float) -> np.ndarray:
    """Weights after accelerated proximal gradient steps from ``w``; the last one, the constant, has no penalty."""
    n = len(w) - others.shape[1]
    # Few texts hold a feature, so only the places that are set take part.
    total = lambda w: np.bincount(text, w[column], minlength=len(y)) + others @ w[n:]
    slopes = lambda miss: np.concatenate([np.bincount(column, miss[text], minlength=n), miss @ others])
    direction = np.ones(len(w))
    for _ in range(20):
        direction = slopes(total(direction))
        direction /= np.linalg.norm(direction)
    step = 4 * len(y) / (1.05 * np.linalg.norm(total(direction)) ** 2)
    ahead, pace = w, 1.0
    for _ in range(STEPS):
        new = ahead - step * slopes(_sigmoid(total(ahead)) - y) / len(y)
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - step * penalty, 0)
        pace, last = (1 + np.sqrt(1 + 4 * pace * pace)) / 2, pace
        change = new - w
        ahead, w = new + (last - 1) / pace * change, new
        if np.abs(change).max() < SETTLED:
            break
    return w


def fit_all(text: np.ndarray, code: np.ndarray, labels: np.ndarray, fold: np.ndarray, penalty: float) -> list[Linear]:
    """One model for each column of ``labels``, each fed with held-out probabilities of those before."""
    before, models = np.zeros((len(labels), 0)), []
    for k in range(labels.shape[1]):
        models.append(fit(text, code, before, labels[:, k], np.arange(len(labels)), penalty))
        held_out = np.zeros(len(labels))
        for f in range(FOLDS) if k < labels.shape[1] - 1 else ():
            if (fold != f).any():
                own = fold == f
                held_out[own] = fit(text, code, before, labels[:, k], np.flatnonzero(~own), penalty).judge(text, code, before)[own]
        before = np.column_stack([before, held_out])
    return models


def fit_chain(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...], sample: int = 10_000,
              penalty: float = 1e-3) -> list[Linear]:
    """Learn ``categories``, columns of 0 and 1 in ``labels``, from texts of ``docs`` with the same ``doc_id``.

    At most ``sample`` labelled ids are used, drawn by a hash of the id, so a rerun draws the same
    ones; one task fits all models to them.  Rows without an id or one of the labels are not used.
    Without any labelled text the models call nothing by any category.
    """
    chosen = (labels.select("doc_id", F.array(*(F.col(c).cast("double") for c in categories)).alias("chain_labels"))
              .where(F.col("doc_id").isNotNull() & ~F.exists("chain_labels", lambda x: x.isNull()))
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b)):
            text, code = text_features(find_words(batch["text"], lower=True))
            edges = np.searchsorted(text, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["chain_labels"],
                pa.array([to_bytes(code[a:b]) for a, b in zip(edges, edges[1:])], pa.binary())],
                names=["doc_id", "labels", "codes"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((r for b in batches for r in b.to_pylist()), key=lambda r: (r["doc_id"], r["codes"]))
        if rows:
            codes = [from_bytes(r["codes"], np.int64) for r in rows]
            text = np.repeat(np.arange(len(rows)), [len(c) for c in codes])
            fold = np.unique([r["doc_id"] for r in rows], return_inverse=True)[1] % FOLDS
            found = fit_all(text, np.concatenate(codes), np.array([r["labels"] for r in rows]), fold, penalty)
            yield pa.RecordBatch.from_pylist([{"place": k, "features": m.features.tolist(), "weights": m.weights.tolist(),
                                               "earlier": m.earlier.tolist(), "constant": m.constant}
                                              for k, m in enumerate(found)])

    # The sample's ids are few by its bound, so they go to all tasks and the texts stay where they are.
    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id")
            .mapInArrow(features, "doc_id long, labels array<double>, codes binary"))
    models = (rows.repartition(1).mapInArrow(
        learn, "place long, features array<long>, weights array<double>, earlier array<double>, constant double")
        .orderBy("place").collect())
    if not models:
        return [Linear(np.zeros(0, np.int64), np.zeros(0), np.zeros(k), -50.0) for k in range(len(categories))]
    return [Linear(np.array(m.features, np.int64), np.array(m.weights), np.array(m.earlier), m.constant) for m in models]


def _probabilities(batch: pa.RecordBatch, models: list[Linear]) -> np.ndarray:
    wanted = np.unique(np.concatenate([m.features for m in models]))
    text, code = text_features(find_words(batch["text"], lower=True), wanted)
    found = np.zeros((batch.num_rows, 0))
    for model in models:
        found = np.column_stack([found, model.judge(text, code, found)])
    return found


def score_categories(docs: DataFrame, models: list[Linear], categories: tuple[str, ...]) -> DataFrame:
    """Probability of each category for every row: ``doc_id`` and ``p_<category>``.  A null text counts as empty."""
    names = ["doc_id", *(f"p_{c}" for c in categories)]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b)):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, _probabilities(batch, models).T)], names=names)

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(score, "doc_id long, " + ", ".join(f"{n} double" for n in names[1:])))


def drop_category(docs: DataFrame, models: list[Linear], limit: float = 0.3) -> DataFrame:
    """The rows, with all their columns, whose probability of the chain's last category is under ``limit``."""
    schema = to_arrow_schema(docs.schema)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b)):
            yield batch.filter(pa.array(_probabilities(batch, models)[:, -1] < limit)).cast(schema)

    return docs.mapInArrow(keep, docs.schema)
