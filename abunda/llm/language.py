"""Language of documents by a bidirectional gated recurrent network over bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abunda.llm.words import Words

UNDETERMINED = "und"
STEPS = 24
CHUNK_CHARS = 1 << 20


class Pieces:
    """The words of some texts, in pieces of up to ``STEPS`` bytes."""

    def __init__(self, reader: Words, texts: list[str]):
        coded = [t.encode("utf-8", "surrogatepass") for t in texts]
        self.data = np.frombuffer(b" ".join(coded) + bytes(STEPS), np.uint8)
        starts, ends = reader.places(self.data[:-STEPS])
        counts = -(-(ends - starts) // STEPS)
        number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        self.starts = np.repeat(starts, counts) + STEPS * number
        self.ends = np.minimum(self.starts + STEPS, np.repeat(ends, counts))
        self.hashes = reader.hashes(self.data, self.starts, self.ends)
        self.text = np.searchsorted(np.cumsum([len(c) + 1 for c in coded]), self.starts, side="right")

    def bytes_of(self, rows: np.ndarray) -> np.ndarray:
        """Bytes of the pieces ``rows``, with 0 after their end."""
        at = self.starts[rows, None] + np.arange((self.ends[rows] - self.starts[rows]).max(initial=1))
        return np.where(at < self.ends[rows, None], self.data[at], 0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ByteNetwork:
    """Two gated recurrent layers, one per reading direction, and a label for every byte."""

    def __init__(self, labels: list[str], hidden: int = 12, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.labels, self.hidden = labels, hidden
        self.typical = 1.0  # median score of texts in these languages
        self.weights = {}
        for d in ("ahead", "back"):
            self.weights[f"{d}_in"] = rng.normal(0, 0.3, (256, 3 * hidden)).astype(np.float32)
            self.weights[f"{d}_gates"] = rng.normal(0, hidden ** -0.5, (hidden, 2 * hidden)).astype(np.float32)
            self.weights[f"{d}_state"] = rng.normal(0, hidden ** -0.5, (hidden, hidden)).astype(np.float32)
        self.weights["out"] = rng.normal(0, 0.1, (2 * hidden, len(labels))).astype(np.float32)
        self.weights["bias"] = np.zeros(len(labels), np.float32)

    def _read(self, data: np.ndarray, d: str) -> list[tuple]:
        """States after each byte; padding leaves the state as it is."""
        h, n = np.zeros((len(data), self.hidden), np.float32), self.hidden
        w_in, w_gates, w_state = (self.weights[f"{d}_{k}"] for k in ("in", "gates", "state"))
        trace = []
        steps = range(data.shape[1])
        for t in steps if d == "ahead" else reversed(steps):
            x = w_in[data[:, t]]
            gates = _sigmoid(x[:, :2 * n] + h @ w_gates)
            update = gates[:, :n] * (data[:, t] > 0)[:, None]
            reset = gates[:, n:] * h
            new = np.tanh(x[:, 2 * n:] + reset @ w_state)
            before, h = h, h + update * (new - h)
            trace.append((t, before, gates, update, reset, new, h))
        return trace

    def _label(self, data: np.ndarray) -> tuple[np.ndarray, list, list]:
        """Label probabilities of every byte, and what backpropagation needs."""
        ahead, back = self._read(data, "ahead"), self._read(data, "back")
        states = np.concatenate([np.stack([x[-1] for x in ahead], 1), np.stack([x[-1] for x in back[::-1]], 1)], 2)
        scores = states @ self.weights["out"] + self.weights["bias"]
        odds = np.exp(scores - scores.max(2, keepdims=True))
        return odds / odds.sum(2, keepdims=True), states, [ahead, back]

    def _gradients(self, data: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        odds, states, traces = self._label(data)
        real, n = data > 0, self.hidden
        error = odds
        error[np.arange(len(data)), :, label] -= 1
        error *= (real / real.sum())[:, :, None]
        grads = {k: np.zeros_like(v) for k, v in self.weights.items()}
        grads["out"] = np.einsum("bth,btl->hl", states, error)
        grads["bias"] = error.sum((0, 1))
        into = error @ self.weights["out"].T
        for d, trace, part in zip(("ahead", "back"), traces, (slice(0, n), slice(n, None))):
            w_gates, w_state = self.weights[f"{d}_gates"], self.weights[f"{d}_state"]
            carried = np.zeros((len(data), n), np.float32)
            inputs = np.empty((*data.shape, 3 * n), np.float32)
            for t, before, gates, update, reset, new, _ in reversed(trace):
                g = carried + into[:, t, part]
                g_new = g * update * (1 - new ** 2)
                g_reset = g_new @ w_state.T
                g_gates = np.concatenate([g * (new - before) * real[:, t, None], g_reset * before], 1) * gates * (1 - gates)
                grads[f"{d}_state"] += reset.T @ g_new
                grads[f"{d}_gates"] += before.T @ g_gates
                inputs[:, t] = np.concatenate([g_gates, g_new], 1)
                carried = g * (1 - update) + g_reset * gates[:, n:] + g_gates @ w_gates.T
            order = np.argsort(data, axis=None, kind="stable")
            met, first = np.unique(data.ravel()[order], return_index=True)
            grads[f"{d}_in"][met] = np.add.reduceat(inputs.reshape(-1, 3 * n)[order], first)
        return grads

    def fit(self, data: np.ndarray, label: np.ndarray, batches: int = 400, batch: int = 256, rate: float = 0.01,
            seed: int = 2) -> ByteNetwork:
        """Backpropagation through time on random batches, with Adam steps that shrink."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for i in range(1, batches + 1):
            rows = rng.integers(0, len(data), batch)
            for k, g in self._gradients(data[rows], label[rows]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                step = mean[k] / (1 - 0.9 ** i) / (np.sqrt(square[k] / (1 - 0.99 ** i)) + 1e-8)
                self.weights[k] -= (rate * (1 - i / (batches + 1)) * step).astype(np.float32)
        return self

    def scores(self, data: np.ndarray) -> np.ndarray:
        """Label probabilities summed over the bytes of each row."""
        return np.einsum("btl,bt->bl", self._label(data)[0], (data > 0).astype(np.float32))


class PieceScores:
    """Scores of the pieces met so far in a task; a new one replaces that in its slot."""

    BYTES = 50_000_000

    def __init__(self, network: ByteNetwork):
        self.network, self.reader = network, Words()
        self.slots = self.BYTES // (8 + 4 * len(network.labels)) + 1
        self.keys = np.zeros(self.slots, np.uint64)
        self.scores = np.zeros((self.slots, len(network.labels)), np.float32)

    def of(self, pieces: Pieces) -> np.ndarray:
        slots = (pieces.hashes % np.uint64(self.slots)).astype(np.int64)
        result = self.scores[slots]
        missing = np.flatnonzero(self.keys[slots] != pieces.hashes)
        hashes, first, which = np.unique(pieces.hashes[missing], return_index=True, return_inverse=True)
        rows = missing[first]
        order = np.argsort(pieces.ends[rows] - pieces.starts[rows], kind="stable")
        new = np.empty((len(rows), result.shape[1]), np.float32)
        for at in range(0, len(rows), 1024):
            part = order[at:at + 1024]
            new[part] = self.network.scores(pieces.bytes_of(rows[part]))
        result[missing] = new[which]
        self.keys[slots[rows]] = hashes
        self.scores[slots[rows]] = new
        return result


def predict(known: PieceScores, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """The label of each text, and its mean probability over all bytes."""
    label, score = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    readable = [i for i, text in enumerate(texts) if text and any(map(str.isalpha, text))]
    while readable:
        size, part = 0, []
        while readable and size < CHUNK_CHARS:
            part.append(readable.pop())
            size += len(texts[part[-1]])
        pieces = Pieces(known.reader, [texts[i] for i in part])
        own = known.of(pieces)
        totals = np.stack([np.bincount(pieces.text, column, len(part)) for column in own.T], 1)
        shares = totals / totals.sum(1, keepdims=True)
        for i, best, share in zip(part, shares.argmax(1), shares.max(1)):
            label[i], score[i] = known.network.labels[best], min(1.0, share)
    return label, score


def _label_texts(network: ByteNetwork):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = PieceScores(network)
        for batch in batches:
            label, score = predict(known, batch["text"].tolist())
            yield batch.drop(columns="text").assign(lang_pred=label, score=score)
    return run


def least_score(network: ByteNetwork, n_chars: np.ndarray, doubt: float = 2.5) -> np.ndarray:
    """The score that texts of ``n_chars`` characters need to count as identified.

    It lies halfway between that of a pure guess and that of typical texts, and
    is lower for short texts, whose few words say little, by ``doubt`` over the
    root of their length.
    """
    return (1 / len(network.labels) + network.typical) / 2 - doubt / np.sqrt(np.maximum(n_chars, 1))


def _keep_identified(network: ByteNetwork, text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = PieceScores(network)
        for batch in batches:
            texts = batch.column(text_col).to_pylist()
            label, score = predict(known, texts)
            enough = score >= least_score(network, np.array([len(text or "") for text in texts]))
            yield batch.filter(pa.array((np.array(label) != UNDETERMINED) & enough))
    return run


def train_language_network(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                           docs_per_lang: int = 512, sample_chars: int = 600) -> ByteNetwork | None:
    """Fit a network on a bounded sample of ``labelled``; None if no row has a label and a letter.

    Each language gives at most ``docs_per_lang`` documents, those of smallest
    hash in as many slots, and the first ``sample_chars`` characters of each.
    """
    draw = F.xxhash64(text_col)
    usable = labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    sample = (usable.select(F.col(lang_col).alias("lang"), F.pmod(draw, F.lit(docs_per_lang)).alias("slot"),
                            F.struct(draw.alias("draw"), F.substring(text_col, 1, sample_chars).alias("text")).alias("doc"))
              .groupBy("lang", "slot").agg(F.min("doc")["text"].alias("text")).orderBy("lang", "slot").collect())
    labels = sorted({row.lang for row in sample})
    if not labels:
        return None
    pieces = Pieces(Words(), [row.text for row in sample])
    owner = np.array([labels.index(row.lang) for row in sample])[pieces.text]
    most = np.bincount(owner).max()
    rows = np.concatenate([np.resize(np.flatnonzero(owner == i), most) for i in range(len(labels))])
    network = ByteNetwork(labels).fit(pieces.bytes_of(rows), owner[rows])
    network.typical = float(np.median(predict(PieceScores(network), [row.text for row in sample])[1]))
    return network


def identify_languages(docs: DataFrame, network: ByteNetwork | None, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text of ``docs``.

    The network labels every byte of every word, reading the word in both
    directions; a document's probabilities are the mean over all its bytes.
    The result has one row per row of ``docs``: ``doc_id``, ``lang_pred`` and
    ``score``, the probability of that language.  A text that is null or has no
    letter is ``und`` with score 0, and so is every text without a network.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    if network is None:
        return texts.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInPandas(_label_texts(network), f"doc_id {kind}, lang_pred string, score double")


def keep_identified(docs: DataFrame, network: ByteNetwork | None, text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` whose text is in a language that the network knows.

    Texts without a letter go, and those whose best language is less probable than
    ``least_score`` asks for, such as long texts in a language not learned.  Without a network, nothing is known and no row stays.
    """
    if network is None:
        return docs.limit(0)
    return docs.mapInArrow(_keep_identified(network, text_col), docs.schema)
