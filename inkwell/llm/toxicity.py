"""Toxicity scores from a small recurrent network, trained in numpy.

Each word enters with two kinds of input: how strongly the word itself, and how
strongly its most telling character sequences of three to five letters, speak for the
toxic class (smoothed log-odds in the training texts). A bidirectional gated recurrent
network reads windows of words, attention pools its states, and a text's score is that
of its worst window. So a few words in a long text count as much as in a short one.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.common import text_function
from inkwell.session import ship_package

LETTERS = re.compile(r"[^\W\d_]+")
WINDOW, STEP = 32, 24
HIDDEN = 8
GRAMS = (3, 4, 5)
BUCKETS = 1 << 20
FACTOR = np.uint64(0x9E3779B97F4A7C15)
CACHED_WORDS = 200_000


def words_of(text: str | None) -> list[str]:
    return LETTERS.findall((text or "").lower())


def _bucket(codes: np.ndarray) -> np.ndarray:
    return ((codes ^ (codes >> np.uint64(29))) * FACTOR >> np.uint64(44)).astype(np.int64)


def word_buckets(words: list[str]) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Hash buckets of the words, and of the character sequences that start at each place
    of ``<word><word>..`` (-1 where one would leave its word), and where each word starts."""
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    chars = np.frombuffer("".join([f"<{w}>" for w in words]).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    place = np.arange(len(chars)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), FACTOR, np.uint64))
    whole = _bucket(np.add.reduceat(chars * powers[place], starts))
    left = np.repeat(lengths, lengths) - place
    grams = []
    for n in GRAMS:
        codes = np.full(len(chars), n, np.uint64)
        for k in range(n):
            codes = codes * FACTOR + np.concatenate([chars[k:], np.zeros(min(k, len(chars)), np.uint64)])
        grams.append(np.where(left >= n, _bucket(codes), -1))
    return whole, grams, starts


class Evidence:
    """Log-odds of words and character sequences between toxic and other texts."""

    def __init__(self, texts: list[list[str]], labels: np.ndarray, prior: float = 5.0):
        counts = np.zeros((2, 1 + len(GRAMS), BUCKETS), np.float32)
        for words, label in zip(texts, labels):
            if words:
                whole, grams, _ = word_buckets(list(set(words)))
                for row, found in enumerate([whole, *grams]):
                    counts[int(label), row, np.unique(found[found >= 0])] += 1
        share = min(max(float(np.mean(labels)), 0.01), 0.99) if len(labels) else 0.5
        self.odds = np.log((counts[1] + prior * share) / (counts[0] + prior * (1 - share)) * ((1 - share) / share))

    def inputs(self, words: list[str]) -> np.ndarray:
        """One row per word: its own log-odds, and the highest of its sequences by length."""
        whole, grams, starts = word_buckets(words)
        columns = [self.odds[0, whole]]
        for row, found in enumerate(grams, 1):
            best = np.maximum.reduceat(np.where(found >= 0, self.odds[row, found], -9), starts)
            columns.append(np.where(best > -9, best, 0))
        return np.stack(columns, axis=1).astype(np.float32)


def window_rows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows over texts that lie end to end with ``counts`` words each: the word
    positions of each window (-1 beyond the text's end) and the text it belongs to."""
    per_text = np.maximum(1, -(-(counts - (WINDOW - STEP)) // STEP))
    owner = np.repeat(np.arange(len(counts)), per_text)
    first = (np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)) * STEP
    inner = first[:, None] + np.arange(WINDOW)
    base = np.cumsum(counts) - counts
    return np.where(inner < counts[owner, None], inner + base[owner, None], -1), owner


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Bidirectional gated recurrent units with attention pooling over time."""

    def __init__(self, n_inputs: int, seed: int = 3):
        rng = np.random.default_rng(seed)

        def normal(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) * 0.3).astype(np.float32)

        h = HIDDEN
        self.p = {f"{name}{d}": value for d in "fb" for name, value in
                  {"W": normal(n_inputs, 3 * h), "U": normal(h, 3 * h), "b": np.zeros(3 * h, np.float32)}.items()}
        self.p |= {"attend": normal(2 * h), "out": normal(2 * h), "bias": np.zeros(1, np.float32)}

    def _read(self, x: np.ndarray, mask: np.ndarray, d: str, keep: list | None) -> np.ndarray:
        """States of one direction, (time, window, unit); steps are kept for training."""
        h, size = np.zeros((x.shape[1], HIDDEN), np.float32), HIDDEN
        states = np.empty((*x.shape[:2], size), np.float32)
        w, u, b = self.p["W" + d], self.p["U" + d], self.p["b" + d]
        for t in range(len(x)) if d == "f" else reversed(range(len(x))):
            given, held = x[t] @ w + b, h @ u
            gates = _sigmoid(given[:, :2 * size] + held[:, :2 * size])
            update, reset = gates[:, :size], gates[:, size:]
            new = np.tanh(given[:, 2 * size:] + reset * held[:, 2 * size:])
            if keep is not None:
                keep.append((t, h, update, reset, new, held[:, 2 * size:]))
            h = (new + update * (h - new)) * mask[t]
            states[t] = h
        return states

    def forward(self, x: np.ndarray, mask: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """A logit per window; ``x`` is (time, window, input), ``mask`` (time, window, 1)."""
        steps = {d: [] if keep is not None else None for d in "fb"}
        states = np.concatenate([self._read(x, mask, d, steps[d]) for d in "fb"], axis=2)
        weight = np.exp(np.clip(states @ self.p["attend"], -30, 30)) * mask[:, :, 0] + 1e-9
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tw,twh->wh", weight, states)
        if keep is not None:
            keep.update(steps=steps, states=states, weight=weight, pooled=pooled)
        return pooled @ self.p["out"] + self.p["bias"]

    def gradients(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss, by backpropagation through time."""
        k: dict = {}
        error = ((_sigmoid(self.forward(x, mask, k)) - labels) / len(labels)).astype(np.float32)
        grad = {"out": k["pooled"].T @ error, "bias": error.sum(keepdims=True)}
        pooled = error[:, None] * self.p["out"]
        by_weight = np.einsum("wh,twh->tw", pooled, k["states"])
        scores = k["weight"] * (by_weight - (k["weight"] * by_weight).sum(axis=0))
        grad["attend"] = np.einsum("tw,twh->h", scores, k["states"])
        states = k["weight"][:, :, None] * pooled + scores[:, :, None] * self.p["attend"]
        for at, d in enumerate("fb"):
            size = HIDDEN
            u = self.p["U" + d]
            dw, du, db = (np.zeros_like(self.p[name + d]) for name in "WUb")
            carried = np.zeros((x.shape[1], size), np.float32)
            for t, h, update, reset, new, held in reversed(k["steps"][d]):
                dh = (carried + states[t, :, at * size:(at + 1) * size]) * mask[t]
                dnew = dh * (1 - update) * (1 - new * new)
                gates = np.concatenate([dh * (h - new) * update * (1 - update), dnew * held * reset * (1 - reset)], axis=1)
                given = np.concatenate([gates, dnew], axis=1)
                inner = np.concatenate([gates, dnew * reset], axis=1)
                dw += x[t].T @ given
                db += given.sum(axis=0)
                du += h.T @ inner
                carried = dh * update + inner @ u.T
            grad |= {"W" + d: dw, "U" + d: du, "b" + d: db}
        return grad


class ToxicityModel:
    """Word evidence and the network that reads it."""

    def __init__(self, evidence: Evidence, network: Network):
        self.evidence, self.network = evidence, network
        self.known: dict[str, int] = {}
        self.table = np.empty((0, 1 + len(GRAMS)), np.float32)

    def __getstate__(self) -> dict:
        return {"evidence": self.evidence, "network": self.network, "known": {}, "table": self.table[:0]}

    def _inputs(self, words: list[str]) -> np.ndarray:
        """Input rows of the words; distinct words are looked up once and remembered."""
        new = list({w for w in words if w not in self.known})
        if len(new) + len(self.known) > CACHED_WORDS:
            self.known, self.table, new = {}, self.table[:0], list(set(words))
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.table = np.concatenate([self.table, self.evidence.inputs(new)])
        return self.table[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))]

    def window_logits(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per window of the texts: logit, text number, inputs and mask are returned."""
        inputs = self._inputs([w for words in texts for w in words])
        rows, owner = window_rows(np.array([len(words) for words in texts], np.int64))
        x = np.concatenate([inputs, np.zeros((1, inputs.shape[1]), np.float32)])[rows.T]
        mask = (rows.T >= 0).astype(np.float32)[:, :, None]
        blocks = [self.network.forward(x[:, i:i + 4096], mask[:, i:i + 4096]) for i in range(0, len(owner), 4096)]
        return np.concatenate(blocks), owner, x, mask

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Scores between 0 and 1. Texts are read in groups of bounded size, very long
        ones in stretches that overlap like their windows."""
        scores, stretches, owners, held = np.zeros(len(texts)), [], [], 0
        longest = STEP * 2048

        def flush() -> None:
            if stretches:
                logits, owner, _, _ = self.window_logits(stretches)
                np.maximum.at(scores, np.array(owners)[owner], _sigmoid(logits.astype(np.float64)))

        for at, text in enumerate(texts):
            words = words_of(text)
            for start in range(0, max(len(words) - (WINDOW - STEP), 1), longest):
                stretches.append(words[start:start + longest + WINDOW - STEP])
                owners.append(at)
                held += len(stretches[-1])
            if held > longest:
                flush()
                stretches, owners, held = [], [], 0
        flush()
        return scores


def train(texts: list[str | None], labels: list[int], epochs: int = 24, batch: int = 64, seed: int = 3) -> ToxicityModel:
    """Fit the model on whole texts with 0/1 labels.

    Half of the texts supply the word evidence with which the other half is read, so the
    network learns how far evidence holds on texts it was not taken from. Each text
    teaches by its worst window, chosen anew in every eighth epoch."""
    words = [words_of(t) for t in texts]
    y = np.array(labels, np.float32)
    rng = np.random.default_rng(seed)
    half = rng.permutation(len(words)) % 2
    network = Network(1 + len(GRAMS), seed)
    sides = []
    for side in (0, 1):
        chosen = np.flatnonzero(half == side)
        other = np.flatnonzero(half != side)
        if len(chosen) and len(other):
            model = ToxicityModel(Evidence([words[i] for i in other], y[other]), network)
            _, owner, x, mask = model.window_logits([words[i] for i in chosen])
            sides.append((y[chosen], owner, x, mask))
    if not sides:
        network.p["out"][:] = 0
        return ToxicityModel(Evidence(words, y), network)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.p.items()}
    worst, step = [], 0
    for epoch in range(epochs):
        worst = [] if epoch % 8 == 0 else worst
        for target, owner, x, mask in sides if epoch % 8 == 0 else ():
            logits = x.max(axis=(0, 2)) if not epoch else np.concatenate(
                [network.forward(x[:, i:i + 4096], mask[:, i:i + 4096]) for i in range(0, len(owner), 4096)])
            order = np.lexsort((logits, owner))
            last = order[np.append(np.flatnonzero(np.diff(owner[order])), len(order) - 1)]
            worst.append((x[:, last], mask[:, last], target))
        x, mask, target = (np.concatenate(part, axis=axis) for part, axis in zip(zip(*worst), (1, 1, 0)))
        order = rng.permutation(len(target))
        for start in range(0, len(order), batch):
            at, step = order[start:start + batch], step + 1
            for name, g in network.gradients(x[:, at], mask[:, at], target[at]).items():
                first, second = moments[name]
                first += 0.1 * (g - first)
                second += 0.01 * (g * g - second)
                network.p[name] -= 0.01 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-7)
    return ToxicityModel(Evidence(words, y), network)


def labelled_sample(docs: DataFrame, labels: DataFrame, usable: Column, per_class: int, id_col: str = "doc_id",
                    text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """(text, label) of at most ``per_class`` labelled documents of each class, chosen by a
    hash of the id. ``usable`` says which labels may be learnt from."""
    known = labels.where(usable & F.col(label_col).isin(0, 1)).groupBy(id_col).agg(F.max(label_col).alias("label"))
    picked = None
    for label in (1, 0):
        ids = known.where(F.col("label") == label).orderBy(F.xxhash64(id_col), id_col).limit(per_class)
        picked = ids if picked is None else picked.union(ids)
    # At most two rows per class member go into the broadcast, whatever the input's size.
    return docs.join(F.broadcast(picked), id_col).dropDuplicates([id_col]).select(F.col(text_col).alias("text"), "label")


def _train_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, labels = [], []
    for batch in batches:
        texts += batch["text"].to_pylist()
        labels += batch["label"].to_pylist()
    yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(train(texts, labels))]})


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, per_class: int = 2500,
                 **columns: str) -> ToxicityModel:
    """Train on a bounded sample: ``per_class`` texts of each class at most. They go to one
    task; the driver gets the finished model alone.

    Without labelled documents the model scores every text 0.5."""
    ship_package(docs.sparkSession)
    usable = F.lit(True) if usable is None else usable
    sample = labelled_sample(docs, labels, usable, per_class, **columns).repartition(1)
    found = sample.sortWithinPartitions(F.xxhash64("text"), "text").mapInArrow(_train_in_task, "model binary").first()
    return pickle.loads(found["model"]) if found else train([], [])


def toxicity_score(spark: SparkSession, model: ToxicityModel) -> Callable[[Column], Column]:
    """A column function that scores whole texts; NULL and empty texts are scored too."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def prepare() -> Callable[[list[str | None]], pa.Array]:
        own = shared.value
        return lambda texts: pa.array(own.score(texts), pa.float64())

    return text_function(prepare, "double")
