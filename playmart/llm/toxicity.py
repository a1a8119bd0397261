"""Toxicity by a small convolutional network over words.

Words are embedded through two hash tables, one of whole words and one of their first letters, so
that an insult is known in its inflected and compound forms. Filters of one, two and three words slide over the text, and the largest response of each
filter feeds a logistic score: one insult is enough, wherever it stands. The network is trained on all
labelled texts, part by part. As languages differ in how strongly clean text responds, the
threshold is calibrated per language, which is told from the text's function words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.training import Adam, held_out, labelled_texts, sigmoid
from playmart.llm.words import LETTERS, Words, hash_words, mix, word_blocks

#: Table rows are the low 16 bits of a hash.
ROWS, DIMENSIONS, WIDTHS, FILTERS, RARE, STEM = 1 << 16, 4, (1, 2, 3), 6, 5, 6
#: Learned values are averaged in this many slices.
SLICES = 16
#: The most frequent function words of each language.
FUNCTION_WORDS = {
    "en": "the of and to in is that for it was with as on be at by this are from or",
    "de": "der die und das nicht ein ist zu den mit von auf für im dem sich des eine als auch",
    "fr": "le la les des et est une que dans pour qui sur pas au par avec du ne ce il",
    "es": "el los las una que en por para del con no se su al lo como más pero sus y",
}


def _language_table() -> tuple[np.ndarray, np.ndarray]:
    found = []
    for k, text in enumerate(FUNCTION_WORDS.values()):
        data = np.frombuffer(text.encode(), np.uint8)
        found += [(h, k) for h in hash_words(data, np.array([0, len(data)]), word_bytes=LETTERS)
                  .hashes.tolist()]
    found.sort()
    return np.array([h for h, _ in found], np.uint64), np.array([k for _, k in found])


def guess_language(words: Words) -> np.ndarray:
    """For each text the number of the language with most function words; the number of
    languages where it has none."""
    hashes, language = _language_table()
    at = np.minimum(np.searchsorted(hashes, words.hashes), len(hashes) - 1)
    hit = np.flatnonzero(hashes[at] == words.hashes)
    n = len(FUNCTION_WORDS)
    votes = np.bincount(words.rows()[hit] * n + language[at[hit]],
                        minlength=(words.hi - words.lo) * n).reshape(-1, n)
    return np.where(votes.max(axis=1) > 0, votes.argmax(axis=1), n)


def word_rows(words: Words) -> np.ndarray:
    """The table rows of each word: that of the whole word and that of its first bytes."""
    data = np.append(words.data, np.zeros(STEM, np.uint8))
    data = np.where((data >= 0x41) & (data <= 0x5A), data + 0x20, data)
    stem = np.zeros(len(words.starts), np.uint64)
    for k in range(STEM):
        inside = words.starts + k < words.ends
        stem = stem << np.uint64(8) | np.where(inside, data[words.starts + k], 0).astype(np.uint64)
    return np.stack([words.hashes, mix(stem)], axis=1).astype(np.uint16)


class ConvolutionModel:
    """Embeddings, filters of several widths, max pooling and a logistic score."""

    def __init__(self, seed: int = 5):
        rnd = np.random.default_rng(seed)
        size = 2 * DIMENSIONS
        self.p = {"embed": rnd.normal(0, 0.1, (2, ROWS, DIMENSIONS)).astype(np.float32),
                  "score": np.full(len(WIDTHS) * FILTERS, 0.5, np.float32),
                  "level": np.full(1, -2, np.float32)}
        for w in WIDTHS:
            self.p[f"filter{w}"] = rnd.normal(0, 0.3, (w * size, FILTERS)).astype(np.float32)
        self.known = np.ones((2, ROWS), bool)
        self.thresholds = np.zeros(len(FUNCTION_WORDS) + 1)

    def embed(self, rows: np.ndarray) -> np.ndarray:
        return np.concatenate([self.p["embed"][0][rows[:, 0]], self.p["embed"][1][rows[:, 1]]],
                              axis=1)

    def forward(self, rows: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        """Logits, pooled responses and, per width, responses of every window. Each text ends
        in rows of padding, so no window that counts reaches the next text."""
        x = self.embed(rows)
        pooled, responses = [], []
        for w in WIDTHS:
            f = self.p[f"filter{w}"].reshape(w, -1, FILTERS)
            r = x @ f[0]
            for k in range(1, w):
                r[:-k] += x[k:] @ f[k]
            responses.append(r)
            pooled.append(np.maximum(np.maximum.reduceat(r, begin[:-1], axis=0), 0))
        pooled = np.concatenate(pooled, axis=1)
        return pooled @ self.p["score"] + self.p["level"], pooled, responses

    def gradients(self, rows: np.ndarray, begin: np.ndarray, pooled: np.ndarray, responses: list,
                  error: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean loss; only the windows with the largest response have a share."""
        error = (error / len(error)).astype(np.float32)
        out = {"score": error @ pooled, "level": error.sum(keepdims=True),
               "embed": np.zeros_like(self.p["embed"])}
        text = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
        for i, (w, r) in enumerate(zip(WIDTHS, responses)):
            mine = slice(i * FILTERS, (i + 1) * FILTERS)
            top = pooled[:, mine]
            at, column = np.nonzero((r == top[text]) & (r > 0))
            share = error[text[at]] * self.p["score"][mine][column]
            name = f"filter{w}"
            out[name] = np.zeros_like(self.p[name])
            size = 2 * DIMENSIONS
            for k in range(w):
                near = np.minimum(at + k, len(rows) - 1)
                x, f = self.embed(rows[near]), self.p[name][k * size:(k + 1) * size]
                for c in range(FILTERS):
                    out[name][k * size:(k + 1) * size, c] += share[column == c] @ x[column == c]
                dx = share[:, None] * f.T[column]
                for side in (0, 1):
                    np.add.at(out["embed"][side], rows[near, side],
                              dx[:, side * DIMENSIONS:(side + 1) * DIMENSIONS])
        return out

    def start(self, seen: np.ndarray) -> None:
        """Starts each word's first dimension from how much more often toxic texts have it, as the
        largest responses would otherwise be those of random words for long. ``seen`` counts the texts
        by label, table and row; its last row counts all texts. Words of fewer than ``RARE`` texts stay
        at zero: they could only be learned by heart."""
        totals = seen[:, 0, ROWS] + 1.0
        seen = seen[:, :, :ROWS]
        odds = np.log((seen[1] + 0.2) / totals[1]) - np.log((seen[0] + 0.2) / totals[0])
        count = seen.sum(axis=0)
        self.known = count >= RARE
        self.p["embed"][:, :, 0] = odds * count / (count + 10)
        self.p["embed"][~self.known] = 0
        for w in WIDTHS:
            self.p[f"filter{w}"][[0, DIMENSIONS]] = np.abs(
                self.p[f"filter{w}"][[0, DIMENSIONS]]) + 0.2

    def learn(self, texts: list[np.ndarray], labels: np.ndarray, adam: Adam) -> None:
        """One step of learning from a few texts."""
        begin = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        rows = np.concatenate(texts)
        logit, pooled, responses = self.forward(rows, begin)
        gradients = self.gradients(rows, begin, pooled, responses, sigmoid(logit) - labels)
        gradients["embed"][~self.known] = 0
        adam.step(gradients)

    def learned(self) -> np.ndarray:
        """All learned values as one vector."""
        return np.concatenate([(v[self.known] if k == "embed" else v).ravel() for k, v in self.p.items()])

    def take(self, values: np.ndarray) -> None:
        """Takes over a vector of learned values."""
        at = 0
        for k, v in self.p.items():
            mine = v[self.known] if k == "embed" else v
            part = values[at:at + mine.size].reshape(mine.shape)
            v[self.known if k == "embed" else ...] = part
            at += mine.size

    def calibrate(self, logits: np.ndarray, language: np.ndarray, toxic: np.ndarray,
                  clean: np.ndarray) -> None:
        """Sets each language's threshold to where labels and scores agree best, a clean text called
        toxic counting twice, and to that of all texts where a language has few toxic ones. An entry
        counts the toxic and clean texts of one language with the same response.
        """
        def best(mine: np.ndarray) -> float:
            x, at = np.unique(logits[mine], return_inverse=True)
            missed, blamed = np.bincount(at, toxic[mine]), 2 * np.bincount(at, clean[mine])
            wrong = np.concatenate([[0], np.cumsum(missed)]) + np.concatenate(
                [np.cumsum(blamed[::-1])[::-1], [0]])
            least = np.flatnonzero(wrong == wrong.min())
            edge = np.concatenate([[x[0] - 1], (x[1:] + x[:-1]) / 2, [x[-1] + 1]])
            return float(edge[least].mean())

        self.thresholds[:] = best(np.ones(len(logits), bool))
        for k in range(len(self.thresholds)):
            if toxic[language == k].sum() >= 10:
                self.thresholds[k] = best(language == k)


def _padded(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of all words, each text followed by padding, and where the texts begin."""
    gap = max(WIDTHS)
    begin = words.first + gap * np.arange(len(words.first))
    rows = np.zeros((begin[-1], 2), np.uint16)
    rows[np.arange(len(words.hashes)) + gap * words.rows()] = word_rows(words)
    return rows, begin


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in word_blocks(batch.column("text"), LETTERS):
            rows, begin = _padded(words)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).slice(words.lo, words.hi - words.lo)
                   for c in ("doc_id", "label")),
                 pa.array(guess_language(words), pa.int32()),
                 pa.array([rows[a:b].tobytes() for a, b in zip(begin[:-1], begin[1:])],
                          pa.binary())], names=["doc_id", "label", "language", "words"])


def _texts(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(w.as_buffer(), np.uint16).reshape(-1, 2) for w in batch.column("words")]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each label have each table row; one row more counts all texts."""
    seen = np.zeros((2, 2, ROWS + 1), np.int64)
    for batch in batches:
        for text, label in zip(_texts(batch), batch.column("label").to_pylist()):
            seen[label, :, ROWS] += 1
            for side in (0, 1):
                seen[label, side, np.unique(text[:, side])] += 1
    at = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen.ravel()[at])], ["at", "n"])


def _improve(batches: Iterator[pa.RecordBatch], model: ConvolutionModel, rate: float,
             size: int = 64) -> Iterator[pa.RecordBatch]:
    """The values that the model learns from one part of the texts, in slices."""
    adam = Adam(model.p, rate)
    for batch in batches:
        texts, labels = _texts(batch), batch.column("label").to_numpy().astype(np.float32)
        for at in range(0, len(texts), size):
            model.learn(texts[at:at + size], labels[at:at + size], adam)
    if adam.steps:
        slices = np.array_split(model.learned(), SLICES)
        yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array(
            [v.tobytes() for v in slices], pa.binary())], ["slice", "learned"])


def _mean(slices: pa.Table) -> pa.Table:
    parts = sorted(slices["learned"].to_pylist())  # the same sum, whichever part comes first
    mean = np.mean([np.frombuffer(v, np.float32) for v in parts], axis=0, dtype=float)
    return pa.table({"slice": slices["slice"][:1],
                     "learned": pa.array([mean.astype(np.float32).tobytes()], pa.binary())})


def _respond(batches: Iterator[pa.RecordBatch], model: ConvolutionModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        logits = [model.forward(t, np.array([0, len(t)]))[0][0] for t in _texts(batch)]
        yield pa.RecordBatch.from_arrays([pa.array(np.round(np.array(logits, float), 2)),
                                          batch.column("language"), batch.column("label")],
                                         ["logit", "language", "label"])


def train(texts: DataFrame, rounds: int = 6, rate: float = 0.01) -> ConvolutionModel:
    """A model fitted on all encoded ``texts``, a third of which only set the thresholds.

    In each round every part of the texts improves a copy of the model, and the mean of the copies
    is the model of the next round. Only counts and learned values, whose number is fixed by the
    model's tables, reach the session.
    """
    model = ConvolutionModel()
    apart = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    few = texts.count() < 30
    fitted, judged = (texts, texts) if few else (texts.where(~apart), texts.where(apart))
    counts = fitted.mapInArrow(_count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(2 * 2 * (ROWS + 1))
    seen[counts["at"].to_numpy()] = counts["n"].to_numpy()
    model.start(seen.reshape(2, 2, ROWS + 1))
    for k in range(rounds):
        improve = partial(_improve, model=model, rate=rate * (1 - k / rounds))
        means = (fitted.mapInArrow(improve, "slice int, learned binary").groupBy("slice")
                 .applyInArrow(_mean, "slice int, learned binary").collect())
        if means:
            model.take(np.frombuffer(b"".join(r.learned for r in sorted(means)), np.float32))
    responses = judged.mapInArrow(partial(_respond, model=model), "logit double, language int, label int")
    bins = responses.groupBy("logit", "language").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).toArrow()
    if bins.num_rows:
        model.calibrate(*(bins[c].to_numpy() for c in ("logit", "language", "toxic", "clean")))
    return model


def _score(batches: Iterator[pa.RecordBatch], model: ConvolutionModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in word_blocks(batch.column("text"), LETTERS):
            logit = model.forward(*_padded(words))[0] - model.thresholds[guess_language(words)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).slice(words.lo, words.hi - words.lo)
                   for c in ("doc_id", "held_out")), pa.array(sigmoid(logit.astype(float)))],
                names=["doc_id", "held_out", "score"])


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0,
                   part_rows: int = 10_000) -> DataFrame:
    """The chance that each document is toxic: ``doc_id, held_out, score, predicted``.

    Takes ``doc_id, text`` and ``doc_id, toxic`` with 1 for toxic. The model is fitted on all labelled
    documents outside the held-out fold, in parts of about ``part_rows``, and a third of them sets the
    thresholds; a score of 0.5 is the threshold of the text's language. Labels that are null or
    name no document are passed over. Null and empty texts respond to nothing and score low;
    repeated rows score alike; without any label the untrained model's scores mean nothing, and all
    are 0.
    """
    texts = labelled_texts(docs, labels, "toxic", folds, fold, part_rows, _encode,
                           "doc_id long, label int, language int, words binary")
    if texts.isEmpty():
        model = ConvolutionModel()
        model.thresholds[:] = np.inf
    else:
        model = train(texts)
    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        held_out(F.col("doc_id"), folds, fold).alias("held_out"), "text")
    return given.mapInArrow(partial(_score, model=model),
                            "doc_id long, held_out boolean, score double").withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
