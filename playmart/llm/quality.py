"""Text quality by attention over passages, learned from labels of whole documents.

A document is a bag of passages of ``PASSAGE`` words. Each passage is described by its kinds of
characters, their order, and how much it repeats itself or earlier text, and is encoded to a short
vector. Gated attention learns which passages decide, so a good text with one damaged stretch is
told from a damaged text though only documents are labelled; the weighted mean of the vectors gives
the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.training import Adam, held_out, labelled_sample, sigmoid
from playmart.llm.words import Words, mix, word_blocks

PASSAGE = 64
#: Kinds of characters: small letter, capital, digit, space, line break, full stop, comma, other
#: common marks, rare marks, the rest of ASCII, and bytes of other characters.
_KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r", ".",
          ",", "'\"-:;()?!", "%&$#*|<>{}[]\\^~_=+@/`"]
KINDS = len(_KINDS) + 2
_KIND = np.full(256, len(_KINDS), np.int64)
for _k, _chars in enumerate(_KINDS):
    _KIND[list(_chars.encode())] = _k
_KIND[0x80:] = KINDS - 1
FEATURES = KINDS * KINDS + KINDS + 4


def passage_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """A row of features per passage, and where each text's passages begin (one entry more than
    texts). A text without words is one passage of zeros."""
    counts = np.diff(words.first)
    parts = np.maximum(-(-counts // PASSAGE), 1)
    begin = np.concatenate([[0], np.cumsum(parts)])
    total = int(begin[-1])
    out = np.zeros((total, FEATURES), np.float32)
    n = len(words.hashes)
    if not n:
        return out, begin
    row = words.rows()
    passage = begin[row] + (np.arange(n) - words.first[row]) // PASSAGE
    # Bytes belong to the passage of the last word that has begun.
    owner = np.repeat(passage, np.diff(np.append(words.starts, len(words.data))))
    kind = _KIND[words.data[words.starts[0]:]]
    single = np.bincount(owner * KINDS + kind, minlength=total * KINDS).reshape(total, KINDS)
    double = np.bincount((owner[1:] * KINDS + kind[:-1]) * KINDS + kind[1:],
                         minlength=total * KINDS * KINDS).reshape(total, KINDS * KINDS)
    length = np.maximum(single.sum(axis=1, keepdims=True), 1)
    size = np.maximum(np.bincount(passage, minlength=total), 1)

    def first_seen(keys: np.ndarray) -> np.ndarray:
        seen = np.zeros(n, bool)
        seen[np.unique(keys, return_index=True)[1]] = True
        return np.bincount(passage, seen, total) / size

    runs = words.hashes + 3 * np.roll(words.hashes, -1) + 5 * np.roll(words.hashes, -2)
    out[:, :KINDS] = single / length
    out[:, KINDS:-4] = double / length
    out[:, -4] = np.log1p(np.bincount(passage, words.ends - words.starts, total) / size)
    out[:, -3] = first_seen(mix(words.hashes + passage.astype(np.uint64)))
    out[:, -2] = first_seen(mix(runs + row.astype(np.uint64)))
    out[:, -1] = np.log1p(size) / 5
    return out, begin


class AttentionModel:
    """Encoder, gated attention and score of bags of passages."""

    def __init__(self, units: int = 16, seed: int = 3):
        rnd = np.random.default_rng(seed)

        def start(*shape: int) -> np.ndarray:
            return rnd.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)

        self.mean, self.scale = np.zeros(FEATURES, np.float32), np.ones(FEATURES, np.float32)
        self.p = {"encode": start(FEATURES, units), "bias": np.zeros(units, np.float32),
                  "look": start(units, units), "gate": start(units, units),
                  "weigh": start(units, 1), "score": start(units, 1),
                  "level": np.zeros(1, np.float32)}

    def forward(self, x: np.ndarray, begin: np.ndarray) -> dict[str, np.ndarray]:
        p, bag = self.p, np.repeat(np.arange(len(begin) - 1), np.diff(begin))
        x = np.clip((x - self.mean) / self.scale, -5, 5)
        h = np.tanh(x @ p["encode"] + p["bias"])
        look, gate = np.tanh(h @ p["look"]), sigmoid(h @ p["gate"])
        e = ((look * gate) @ p["weigh"])[:, 0]
        a = np.exp(e - np.maximum.reduceat(e, begin[:-1])[bag])
        a /= np.add.reduceat(a, begin[:-1])[bag]
        z = np.add.reduceat(a[:, None] * h, begin[:-1], axis=0)
        return {"x": x, "h": h, "look": look, "gate": gate, "a": a, "z": z, "bag": bag,
                "y": sigmoid((z @ p["score"])[:, 0] + p["level"])}

    def gradients(self, f: dict[str, np.ndarray], error: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean loss, given each bag's error in the score before the sigmoid."""
        p, error = self.p, (error / len(error)).astype(np.float32)
        dz = (error[:, None] * p["score"].T)[f["bag"]]
        pull = (dz * (f["h"] - f["z"][f["bag"]])).sum(axis=1) * f["a"]
        gated = pull[:, None] * p["weigh"].T
        dlook = gated * f["gate"] * (1 - f["look"] ** 2)
        dgate = gated * f["look"] * f["gate"] * (1 - f["gate"])
        dh = (f["a"][:, None] * dz + dlook @ p["look"].T + dgate @ p["gate"].T) * (1 - f["h"] ** 2)
        return {"encode": f["x"].T @ dh, "bias": dh.sum(axis=0), "look": f["h"].T @ dlook,
                "gate": f["h"].T @ dgate, "weigh": (f["look"] * f["gate"]).T @ pull[:, None],
                "score": f["z"].T @ error[:, None], "level": error.sum(keepdims=True)}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = 30, batch: int = 64,
            rate: float = 0.01, seed: int = 4) -> AttentionModel:
        rnd, every = np.random.default_rng(seed), np.concatenate(bags)
        self.mean, self.scale = every.mean(axis=0), every.std(axis=0) + 1e-3
        adam = Adam(self.p, rate)
        for epoch in range(epochs):
            adam.rate = rate * (1 - epoch / epochs)
            order = rnd.permutation(len(bags))
            for at in range(0, len(order), batch):
                some = order[at:at + batch]
                begin = np.concatenate([[0], np.cumsum([len(bags[i]) for i in some])])
                f = self.forward(np.concatenate([bags[i] for i in some]), begin)
                adam.step({k: g + 1e-4 * self.p[k] for k, g in
                           self.gradients(f, f["y"] - labels[some]).items()})
        return self


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in word_blocks(batch.column("text")):
            x, begin = passage_features(words)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).slice(words.lo, words.hi - words.lo)
                   for c in ("doc_id", "label")),
                 pa.array([x[a:b].tobytes() for a, b in zip(begin[:-1], begin[1:])], pa.binary())],
                names=["doc_id", "label", "passages"])


def _score(batches: Iterator[pa.RecordBatch], model: AttentionModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in word_blocks(batch.column("text")):
            y = model.forward(*passage_features(words))["y"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).slice(words.lo, words.hi - words.lo)
                   for c in ("doc_id", "held_out")), pa.array(y.astype(float))],
                names=["doc_id", "held_out", "score"])


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 4, fold: int = 2,
                  threshold: float = 0.7, sample_rows: int = 6_000) -> DataFrame:
    """The chance that each document is of good quality: ``doc_id, held_out, score, predicted``.

    Takes ``doc_id, text`` and ``doc_id, quality`` with 1 for good. The model is fitted on at most
    ``sample_rows`` labelled documents outside the held-out fold; labels that are null or name no
    document are passed over. Only the text enters a score. Null and empty texts are scored as a
    passage without words; repeated rows score alike; without any label every score is 0.5.
    """
    sample = labelled_sample(docs, labels, "quality", folds, fold, sample_rows, _encode,
                             "doc_id long, label int, passages binary")
    model = AttentionModel()
    model.p["score"] *= bool(sample)
    if sample:
        model.fit([np.frombuffer(r.passages, np.float32).reshape(-1, FEATURES) for r in sample],
                  np.array([r.label for r in sample], np.float32))
    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        held_out(F.col("doc_id"), folds, fold).alias("held_out"), "text")
    return given.mapInArrow(partial(_score, model=model),
                            "doc_id long, held_out boolean, score double").withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
