"""Phrases whose words stand together more often than chance, counted in tries.

A phrase can only be frequent if every shorter phrase in it is. So phrases are counted length by
length, and each pass counts those alone whose parts were frequent in the pass before. The tasks
know the frequent parts from a bit set of fixed size: it may let a rare phrase through, which
costs a row and changes nothing, and never stops a frequent one.

A task counts in a trie. The trie is shallow: its first level is the first word, and below that lies
a hash container with the counts of what follows. A container that grows too large bursts into
one container per second word, so frequent words get a deeper trie and rare ones stay compact. When
a trie is full, whole subtrees leave the task as sorted runs, those first that gained least from
being held. All runs of one prefix, the first two words, go to the same partition, where equal
phrases are added up. A word in a third of all phrases is thus spread over as many partitions as
words follow it.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.words import mix
from playmart.operators.topk import top_k_per_group
from playmart.session import ensure_checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Phrases do not run across these characters.
STOPS = ".,;:!?\n\x0b\x0c\r"
_FOLD = bytes.maketrans((UPPER + STOPS).encode(), (LOWER + "." * len(STOPS)).encode())
#: Entries of one container before it bursts, and of all containers before subtrees are spilled.
BURST, HELD = 4096, 1_000_000
#: The bit set has 2 to this power bits (16 MB).
SCREEN_BITS = 27
ID_BITS = 24
RUNS = "lang string, prefix string, last string, count long"
Entry = tuple[bytes, bytes | None, int]


def _word_hash(lang: str, word: bytes) -> int:
    return int.from_bytes(blake2b(word, digest_size=8, key=lang.encode()[:64]).digest(), "little")


def _places(parts: list[np.ndarray]) -> np.ndarray:
    """Where phrases stand in the bit set, from the hashes of their words. A single word stands at
    the first bits of its own hash."""
    return reduce(lambda h, p: mix(h + p), parts) >> np.uint64(64 - SCREEN_BITS)


def _screen(phrases: DataFrame) -> bytes:
    """The bit set of ``lang, phrase`` rows, put together in blocks of 8 kB."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = [_places([np.array([_word_hash(lang, w)], np.uint64)
                           for w in phrase.encode().split(b" ")])[0]
                  for lang, phrase in zip(*(b.column(c).to_pylist() for c in ("lang", "phrase")))]
            at = np.array(at, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(at >> 16), pa.array(at & 0xFFFF)],
                                             ["block", "bit"])

    def pack(table: pa.Table) -> pa.Table:
        bits = np.zeros(1 << 16, bool)
        bits[table["bit"].to_numpy()] = True
        return pa.table({"block": table["block"][:1], "bits": [np.packbits(bits).tobytes()]})

    packed = (phrases.select("lang", "phrase").mapInArrow(place, "block long, bit long").distinct()
              .groupBy("block").applyInArrow(pack, "block long, bits binary"))
    out = np.zeros((1 << SCREEN_BITS - 16, 1 << 13), np.uint8)
    for row in packed.toLocalIterator():
        out[row.block] = np.frombuffer(row.bits, np.uint8)
    return out.tobytes()


class _Ids(dict):
    """Numbers for a language's words, from 1; rare words and stops are 0."""

    def __init__(self, lang: str, screen: np.ndarray):
        super().__init__({b".": 0})
        self.lang, self.screen, self.words = lang, memoryview(screen), [b"."]
        self.hashes = array("Q", [0])  # numpy reads it in place

    def __missing__(self, word: bytes) -> int:
        h = _word_hash(self.lang, word)
        at = h >> 64 - SCREEN_BITS
        known = self.screen[at >> 3] >> 7 - (at & 7) & 1
        self[word] = number = len(self.words) if known else 0
        if known:
            self.words.append(word)
            self.hashes.append(h)
        return number


def _has(screen: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (screen[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8)) & 1 == 1


class PhraseTrie:
    """Counts of one language's phrases of ``length`` words, two or three, with frequent parts."""

    def __init__(self, lang: str, length: int, screen: np.ndarray, burst: int, held: int):
        self.lang, self.length, self.screen = lang, length, screen
        self.burst, self.held = burst, held
        self._clear()

    def _clear(self) -> None:
        self.ids = _Ids(self.lang, self.screen)
        self.boxes: dict[int, dict[int, int]] = {}
        self.deep: set[int] = set()

    def add(self, text: bytes) -> None:
        """Count the phrases of a text."""
        # Between stops, words end at spaces and tabs alone.
        words = text.translate(_FOLD).replace(b".", b" . ").split()
        row = np.fromiter(map(self.ids.__getitem__, words), np.int64, len(words))
        live = row != 0
        at = np.flatnonzero(live[:-1] & live[1:])
        if self.length == 3 and len(at):
            hashes = np.frombuffer(self.ids.hashes, np.uint64)
            at = at[_has(self.screen, _places([hashes[row[at]], hashes[row[at + 1]]]))]
            at = at[:-1][np.diff(at) == 1]
        rest = row[at + 1] if self.length == 2 else row[at + 1] << ID_BITS | row[at + 2]
        boxes, deep = self.boxes, self.deep
        for a, r in zip(row[at].tolist(), rest.tolist()):
            if a in deep:
                a = self._below(a, r)
            box = boxes.get(a)
            if box is None:
                box = boxes[a] = {}
            box[r] = box.get(r, 0) + 1

    def _below(self, first: int, rest: int) -> int:
        return first << ID_BITS | (rest >> ID_BITS if self.length == 3 else rest)

    def settle(self) -> Iterator[Entry]:
        """Burst large containers; if the trie is full, take out subtrees until half is left."""
        for a in [a for a, box in self.boxes.items() if len(box) > self.burst and a >> ID_BITS == 0]:
            self.deep.add(a)
            for rest, n in self.boxes.pop(a).items():
                self.boxes.setdefault(self._below(a, rest), {})[rest] = n
        size = sum(map(len, self.boxes.values()))
        if len(self.ids) > min(self.held, 1 << ID_BITS - 1):
            yield from self.drain()
        elif size > self.held:
            gain = sorted(self.boxes, key=lambda a: sum(self.boxes[a].values()) / len(self.boxes[a]))
            leaving = []
            for a in gain:
                if size <= self.held // 2:
                    break
                size -= len(self.boxes[a])
                leaving.append(a)
            yield from self._run(leaving)

    def drain(self) -> Iterator[Entry]:
        """Take everything out."""
        yield from self._run(list(self.boxes))
        self._clear()

    def _run(self, prefixes: list[int]) -> Iterator[Entry]:
        """Subtrees as a sorted run: the first two words, the third or none, and the count."""
        words, low = self.ids.words, (1 << ID_BITS) - 1
        for first, a in sorted((words[a >> ID_BITS or a], a) for a in prefixes):
            box = self.boxes.pop(a)
            if self.length == 2:
                yield from sorted((first + b" " + words[r], None, n) for r, n in box.items())
            else:
                yield from sorted((first + b" " + words[r >> ID_BITS], words[r & low], n)
                                  for r, n in box.items())


def _parts(text: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """A text in parts that end at a stop, so that very long texts are not held in words at once.
    A stretch without stops stays whole."""
    at = 0
    while len(text) - at > size:
        cuts = [c for c in (text.find(s.encode(), at + size) for s in STOPS) if c >= 0]
        if not cuts:
            break
        yield text[at:min(cuts)]
        at = min(cuts)
    yield text[at:]


def _count(batches: Iterator[pa.RecordBatch], length: int, bits: bytes, burst: int, held: int
           ) -> Iterator[pa.RecordBatch]:
    tries: dict[str, PhraseTrie] = {}
    screen = np.frombuffer(bits, np.uint8)

    def rows(lang: str, found: Iterator[Entry]) -> Iterator[pa.RecordBatch]:
        found = list(found)
        for at in range(0, len(found), 50_000):
            prefix, last, n = zip(*found[at:at + 50_000])
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(n)), pa.array(prefix, pa.binary()).cast(pa.string()),
                 pa.array(last, pa.binary()).cast(pa.string()), pa.array(n, pa.int64())],
                ["lang", "prefix", "last", "count"])

    fresh = 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            if lang not in tries:
                tries[lang] = PhraseTrie(lang, length, screen, burst, held)
            for part in _parts(text.as_buffer().to_pybytes()):
                tries[lang].add(part)
                fresh += len(part)
                if fresh > held:  # a phrase has two bytes at least, so the excess stays small
                    fresh = 0
                    for name, trie in tries.items():
                        trie.held = max(1, held // len(tries))  # languages share the room
                        yield from rows(name, trie.settle())
    for name, trie in tries.items():
        yield from rows(name, trie.drain())


def _word_counts(texts: DataFrame) -> DataFrame:
    plain = F.translate("text", UPPER + STOPS + "\t", LOWER + " " * (len(STOPS) + 1))
    return (texts.select("lang", F.explode(F.split(plain, " ")).alias("phrase"))
            .where("phrase <> ''").groupBy("lang", "phrase").agg(F.count(F.lit(1)).alias("f")))


def phrase_counts(texts: DataFrame, least: int = 10, burst: int = BURST, held: int = HELD
                  ) -> tuple[DataFrame, DataFrame]:
    """Words and phrases of two and three words that occur ``least`` times or more, as
    ``lang, phrase, f``, and the number of all words, as ``lang, n``. ``texts`` has ``lang`` and
    ``text``, neither null.
    """
    spark = texts.sparkSession
    ensure_checkpoint_dir(spark)
    counted = _word_counts(texts)
    # One row per language carries its total beside the frequent words.
    words = counted.groupBy("lang", F.when(F.col("f") >= least, F.col("phrase")).alias("phrase")
                            ).agg(F.sum("f").alias("f")).checkpoint()
    known = words.where("phrase is not null")
    for length in (2, 3):
        screen = spark.sparkContext.broadcast(_screen(known))
        runs = texts.mapInArrow(
            lambda b, n=length, s=screen: _count(b, n, s.value, burst, held), RUNS)
        longer = (runs.repartition("lang", "prefix").groupBy("lang", "prefix", "last")
                  .agg(F.sum("count").alias("f")).where(F.col("f") >= least)
                  .select("lang", F.concat_ws(" ", "prefix", "last").alias("phrase"), "f"))
        known = known.unionByName(longer.checkpoint())
    return known, words.groupBy("lang").agg(F.sum("f").alias("n"))


def _score(a: Column, left: Column, right: Column) -> Column:
    """A million times a²/(left·right), rounded down, in whole numbers of up to 38 digits."""
    a, left, right = (c.cast("decimal(15,0)") for c in (a, left, right))
    top = a * a * F.lit(1_000_000).cast("decimal(7,0)")
    return F.call_function("div", top, left * right).cast("long")


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, covered: int = 50
                 ) -> DataFrame:
    """The phrases of two and three words that hold together best, per language.

    ASCII capitals count as small letters. Phrases lie within stretches between ``.,;:!?`` and line
    ends, whose words are parted by spaces and tabs. A phrase with ``a >= least`` occurrences is cut
    into a left part with ``l`` occurrences and a right part with ``r``; of its cuts, the one with
    the lowest score a²/(l·r), in millionths, counts, the shorter left part on a tie. A phrase is
    left out if a longer one contains it in ``covered`` percent of its occurrences or more.

    Returns each language's first ``top``, by score, then count, then phrase: ``lang, rank, phrase,
    a, l, r, n, score``, with ``n`` the words of the language. A null language is ``und``. Null and
    empty texts add nothing; repeated rows count again. Other columns are ignored.
    """
    texts = docs.where("text is not null").select(
        F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    known, totals = phrase_counts(texts, least)
    words = F.split("phrase", " ")
    phrases = known.where(F.size(words) > 1).withColumnRenamed("f", "a")
    inner = F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))
    containing = (phrases.where(F.size(words) == 3).select("lang", F.explode(inner).alias("phrase"),
                                                           F.col("a").alias("longer"))
                  .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    free = phrases.join(containing, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))

    cuts = free.select("lang", "phrase", "a", F.explode(
        F.sequence(F.lit(1), F.size(words) - 1)).alias("k")).select(
        "*", F.expr("substring_index(phrase, ' ', k)").alias("left"),
        F.expr("substring_index(phrase, ' ', k - size(split(phrase, ' ')))").alias("right"))
    for part, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(part), F.col("f").alias(name)),
                         ["lang", part])
    lowest = F.min(F.struct(_score(*map(F.col, "alr")).alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(lowest).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = top_k_per_group(scored, ["lang"], top,
                           [F.desc("score"), F.desc("a"), F.asc("phrase")], spread_by="phrase")
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
