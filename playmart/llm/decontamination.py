"""Benchmark items inside documents, found despite edits.

The search runs over words. A CGK walk turns the words at a window's start into a fixed number of
symbols: at every step it writes down the current word, and a random bit of step and word decides
whether it moves on. Two texts a few edits apart take the same course again after each edit, so
their edit distance becomes a small Hamming distance, and sampling a few steps is a hash under
which they collide often. Items are entered under several walks and from several places, so that one
collision out of many suffices. Every window of every document takes the same walks, and leaves as
soon as a sampled word is not one that an item has at that step. What is left is compared with the
whole item by exact edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.words import LETTERS, Words, hash_words, mix, word_blocks
from playmart.session import ensure_checkpoint_dir

#: Bytes of words: letters and digits, so that changed punctuation is no edit.
SPOKEN = LETTERS.copy()
SPOKEN[0x30:0x3A] = True

#: Steps of a walk and how many of them are sampled. A walk needs as many words up to the item's
#: end as it has steps.
STEPS, SAMPLED = 12, 7
#: Walks from each place, and words between the places of an item where walks begin. With these,
#: items with a tenth of their words edited are nearly always met, and over nine in ten of those
#: with a fifth edited.
REPEATS, STRIDE = 4, 4
#: Items of fewer words have too few places for that. They are cut into one part more than they may have
#: edits, so one part is untouched, and walks that always move on find it. Items of fewer than
#: LEAST words are not searched: so few words occur by chance.
SHORT, LEAST = 24, 3
LONGEST = 120


@dataclass
class _Walk:
    """One hash: its sampled steps, the moves, and where the items' places have their values."""

    steps: np.ndarray
    moves: np.ndarray
    allowed: list[np.ndarray] = field(default_factory=list)
    keys: np.ndarray = None
    places: np.ndarray = None


def _walk(walk: _Walk, symbols: np.ndarray, at: np.ndarray, prune: bool
          ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the walks from the positions ``at``; with ``prune``, of those only that can meet
    an item. Returns the surviving starts and their hashes."""
    start, now, key, k = at, at, np.zeros(len(at), np.uint64), 0
    for step in range(int(walk.steps[-1]) + 1):
        here = symbols[now]
        if step == walk.steps[k]:
            if prune:
                keep = np.flatnonzero(walk.allowed[k][here])
                start, now, key, here = start[keep], now[keep], key[keep], here[keep]
            else:
                walk.allowed[k][here] = True
            key = mix(key + here.astype(np.uint64) + np.uint64(1))
            k += 1
        now = now + walk.moves[step][here]
    return start, key


class ItemIndex:
    """Benchmark items, cut into pieces of at most ``LONGEST`` words, ready to be searched for."""

    def __init__(self, items: list[tuple[int, str]], percent: int = 80, seed: int = 11):
        rnd = np.random.default_rng(seed)
        texts = [(t or "").encode() for _, t in items]
        words = hash_words(np.frombuffer(b"".join(texts), np.uint8),
                           np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(int),
                           word_bytes=SPOKEN)
        self.vocabulary = np.unique(words.hashes)
        symbols = self.symbols(words.hashes)
        self.ids, self.pieces, places = [], [], []
        for (item, _), a, b in zip(items, words.first[:-1], words.first[1:]):
            parts = max(1, -(-(b - a) // LONGEST))
            cuts = np.linspace(a, b, parts + 1).astype(int)
            for c, d in zip(cuts[:-1], cuts[1:]):
                n = d - c
                if n >= SHORT:
                    places += [(len(self.ids), p - c, p, 0) for p in range(c, d - STEPS + 1, STRIDE)]
                elif n >= LEAST:
                    few = n // (n * (100 - percent) // 100 + 1)
                    places += [(len(self.ids), p - c, p, few) for p in range(c, d - few + 1, few)]
                if n >= LEAST:
                    self.ids.append(item)
                    self.pieces.append(symbols[c:d])
        self.places = np.array(places, np.int64).reshape(-1, 4)
        lengths = np.array([len(p) for p in self.pieces], np.int64)
        self.most = lengths * (100 - percent) // 100
        self.lengths = lengths
        self.bag = np.zeros(1 << 22, bool)
        if len(lengths):
            self.bag[self._slots(np.repeat(np.arange(len(lengths)), lengths),
                                 np.concatenate(self.pieces))] = True
        padded = np.concatenate([symbols, np.zeros(SHORT, symbols.dtype)])
        self.walks = []
        for part in np.unique(self.places[:, 3]):
            mine = np.flatnonzero(self.places[:, 3] == part)
            for _ in range(1 if part else REPEATS):
                # The first step is always sampled, so most windows leave there.
                later = rnd.choice(np.arange(1, STEPS), SAMPLED - 1, replace=False)
                size = len(self.vocabulary) + 1
                walk = (_Walk(np.arange(part), np.ones((part, size), np.int32)) if part else
                        _Walk(np.array([0, *np.sort(later)]), rnd.integers(0, 2, (STEPS, size), np.int32)))
                walk.allowed = [np.zeros(size, bool) for _ in walk.steps]
                _, keys = _walk(walk, padded, self.places[mine, 2], prune=False)
                order = np.argsort(keys)
                walk.keys, walk.places = keys[order], mine[order]
                self.walks.append(walk)

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        """Words as numbers: 0 for those that no item has."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int32)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0).astype(np.int32)

    def _slots(self, pieces: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        return (pieces * 1_000_003 + symbols.astype(np.int64) * 7919) % len(self.bag)

    def candidates(self, symbols: np.ndarray) -> np.ndarray:
        """Distinct pairs of piece and word position where the piece may begin."""
        found = [np.zeros((0, 2), np.int64)]
        padded = np.concatenate([symbols, np.zeros(SHORT, symbols.dtype)])
        opening = np.zeros(len(self.vocabulary) + 1, bool)
        for walk in self.walks:
            opening |= walk.allowed[0]
        starts = np.flatnonzero(opening[symbols]).astype(np.int32)
        for walk in self.walks:
            start, keys = _walk(walk, padded, starts, prune=True)
            low, high = (np.searchsorted(walk.keys, keys, side) for side in ("left", "right"))
            n = high - low
            which = np.repeat(np.arange(len(n)), n)
            at = low[which] + np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
            place = self.places[walk.places[at]]
            found.append(np.stack([place[:, 0], start[which] - place[:, 1]], axis=1))
        # Most have met by chance: at least n - most of a piece's n words must stand here at all.
        pairs = np.concatenate(found)
        pairs = pairs[np.argsort(pairs[:, 0] * (len(symbols) + LONGEST) + pairs[:, 1])]
        pairs = pairs[(np.diff(pairs, axis=0, prepend=-1 - LONGEST) != 0).any(axis=1)]
        n, most = self.lengths[pairs[:, 0]], self.most[pairs[:, 0]]
        width = n + 2 * most
        begin = np.cumsum(width) - width
        owner = np.repeat(np.arange(len(pairs)), width)
        at = np.arange(len(owner)) - (begin + most - pairs[:, 1])[owner]
        here = symbols[np.clip(at, 0, len(symbols) - 1)] if len(owner) else symbols[:0]
        shared = np.bincount(owner, self.bag[self._slots(pairs[owner, 0], here)] & (here > 0),
                             len(pairs))
        return pairs[shared >= n - most]


def edits_within(piece: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """For each row of ``texts``, the fewest word edits between ``piece`` and any run of the row's
    words. Missing words are -1."""
    columns = np.arange(texts.shape[1] + 1, dtype=np.int32)
    row = np.zeros((len(texts), len(columns)), np.int32)
    for i, symbol in enumerate(piece):
        new = np.empty_like(row)
        new[:, 0] = i + 1
        # A word that no item has is no match, not even of another such word.
        np.minimum(row[:, :-1] + ((texts != symbol) | (symbol == 0)), row[:, 1:] + 1,
                   out=new[:, 1:])
        row = np.minimum.accumulate(new - columns, axis=1) + columns
    return row.min(axis=1)


def _matches(index: ItemIndex, words: Words) -> list[tuple[int, int, int, int]]:
    """``row, piece, edits, word`` of every piece found in the texts of a block."""
    symbols = index.symbols(words.hashes)
    found = index.candidates(symbols)
    out = []
    cuts = np.flatnonzero(np.diff(found[:, 0], prepend=-1))
    for a, b in zip(cuts, [*cuts[1:], len(found)]):
        piece, starts = index.pieces[found[a, 0]], found[a:b, 1]
        n, most = len(piece), int(index.most[found[a, 0]])
        # The walk met the item at one word at least, and that word names the row.
        row = np.searchsorted(words.first, np.clip(starts + n // 2, 0, len(symbols) - 1),
                              "right") - 1
        for r in np.unique(row):
            lo, hi = words.first[r], words.first[r + 1]
            own = starts[row == r]
            # Windows that begin next to each other are one window.
            own = own[np.diff(own, prepend=-n) > most // 2] if most > 1 else own
            for part in np.array_split(own, -(-len(own) // 256)):
                at = part[:, None] + np.arange(-most, n + most)
                texts = np.where((at >= lo) & (at < hi), symbols[np.clip(at, 0, len(symbols) - 1)],
                                 -1)
                same = (texts[:, most:most + n] == piece).all(axis=1) & piece.all()
                edits = edits_within(piece, texts) if not same.any() else n * ~same
                best = int(edits.argmin())
                if edits[best] <= most:
                    out.append((int(r), int(found[a, 0]), int(edits[best]),
                                int(max(part[best], lo) - lo)))
    return out


def _search(batches: Iterator[pa.RecordBatch], index: ItemIndex) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id")
        rows = [(ids[words.lo + r].as_py(), index.ids[piece], edits, len(index.pieces[piece]), at)
                for words in word_blocks(batch.column("text"), SPOKEN)
                for r, piece, edits, at in _matches(index, words)]
        columns = list(zip(*rows)) or [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                         names=["doc_id", "item_id", "edits", "words", "at_word"])


def benchmark_leaks(docs: DataFrame, items: DataFrame, percent: int = 80,
                    pass_chars: int = 8_000_000) -> DataFrame:
    """Documents that hold a benchmark item, word for word or edited.

    Takes ``doc_id, text`` and ``item_id, text``. Returns a row for each document and item:
    ``doc_id, item_id, edits, words, at_word``, where ``edits`` words of the item's ``words`` differ
    from the document around its word ``at_word``. An item is found when at least ``percent`` of its
    words are as in the item, so those of three or four words only word for word. Items of one or two
    words are not searched; items of over 120 are searched in pieces, and one piece counts. Null and empty texts hold nothing; repeated rows
    give one row; rows without an id are reported under a null id.

    The items are held in memory by every task. Where they have more than ``pass_chars``
    characters, they are split by hash, and the documents are read once for each part.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where(
        "text is not null").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = max(1, -(-chars // pass_chars))
    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = None
    for part in range(passes):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == part).orderBy(
            "item_id", "text").collect()
        leaks = given.mapInArrow(
            partial(_search, index=ItemIndex([tuple(r) for r in rows], percent)),
            "doc_id long, item_id long, edits long, words long, at_word long")
        found = leaks if found is None else found.unionByName(leaks)
    return (found.groupBy("doc_id", "item_id")
            .agg(F.min(F.struct("edits", "at_word", "words")).alias("m"))
            .select("doc_id", "item_id", "m.edits", "m.words", "m.at_word"))


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    ensure_checkpoint_dir(docs.sparkSession)
    leaks = benchmark_leaks(docs, items).select(F.col("doc_id").alias("_judged_doc_id")).distinct()
    return docs.join(leaks.checkpoint(), F.col("doc_id").eqNullSafe(F.col("_judged_doc_id")), "left_anti")
