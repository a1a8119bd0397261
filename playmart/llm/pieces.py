"""SentencePiece encoding that keeps, for every piece, the bytes of the text it stands for.

Texts are normalised here and not by the library, so the source of every byte is known. The model's
compiled character map is a trie of byte strings with their replacements. At every character the
longest entry that starts there wins; the walk runs for all characters of a text at once. Each
normalised byte records where its source begins, and a piece, which is a run of normalised
bytes, is projected back through these records. The pieces themselves come from the library, given
the same model with its normalisation switched off.

A text is encoded in segments that end before a space, which no piece spans, so memory follows the
segments even for very long texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_pb

SPACE, MARK = b" ", "▁".encode()
SEGMENT_BYTES = 1 << 16
#: Texts are handed on in record batches of about this many bytes.
BATCH_BYTES = 1 << 21


class CharacterMap:
    """The compiled map: a double-array trie, then the replacements, each ended by a zero byte.

    A unit of the array holds a label in its low byte, a flag (bit 8) that an entry ends there, and
    the offset to its children (bits 10 up, times 256 if bit 9 is set).
    """

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little") if blob else 0
        self.units = np.frombuffer(blob[4:4 + size], "<u4")
        self.texts = blob[4 + size:]

    def _children(self, unit: np.ndarray) -> np.ndarray:
        return (unit >> 10) << ((unit & 512) >> 6)

    def longest(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each start the length of the longest entry there (0: none) and its replacement."""
        length, value = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        if not len(self.units):
            return length, value
        live, depth = np.arange(len(starts)), 0
        node = np.full(len(starts), self._children(self.units[:1])[0], np.int64)
        while len(live):
            inside = starts[live] + depth < len(data)
            live, node = live[inside], node[inside]
            byte = data[starts[live] + depth]
            node = node ^ byte
            unit = self.units[node]
            fits = (unit & 0x800000FF) == byte
            live, node, unit = live[fits], node[fits], unit[fits]
            node = node ^ self._children(unit)
            ends = (unit >> 8) & 1 == 1
            depth += 1
            length[live[ends]] = depth
            value[live[ends]] = self.units[node[ends]] & 0x7FFFFFFF
        return length, value

    def replacement(self, value: int) -> bytes:
        return self.texts[value:self.texts.index(b"\0", value)]


@dataclass
class Encoder:
    """A SentencePiece model read from its bytes. User-defined symbols are refused, since they
    would have to pass the normalisation untouched."""

    model: bytes
    proto: model_pb.ModelProto = field(init=False)

    def __post_init__(self):
        self.proto = model_pb.ModelProto.FromString(self.model)
        kinds = model_pb.ModelProto.SentencePiece
        if any(p.type == kinds.USER_DEFINED for p in self.proto.pieces):
            raise ValueError("models with user-defined symbols are not supported")
        if self.proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("models that keep spaces behind words are not supported")
        self.rules = self.proto.normalizer_spec
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        plain = model_pb.ModelProto.FromString(self.model)
        plain.normalizer_spec.CopyFrom(model_pb.NormalizerSpec(
            name="identity", add_dummy_prefix=False, remove_extra_whitespaces=False,
            escape_whitespaces=False))
        self.pieces = SentencePieceProcessor(model_proto=plain.SerializeToString())
        self.whole = SentencePieceProcessor(model_proto=self.model)
        self.lengths = np.array([1 if p.type == kinds.BYTE else len(p.piece.encode())
                                 for p in self.proto.pieces])
        self.unknown, self.end = self.pieces.unk_id(), self.pieces.eos_id()
        mark = MARK.decode()
        self.splits = self.rules.escape_whitespaces and not any(
            mark in p.piece.lstrip(mark) for p in self.proto.pieces)

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each of its bytes, and its end, where the source begins."""
        data = np.frombuffer(text, np.uint8)
        starts = np.flatnonzero((data & 0xC0) != 0x80)
        length, value = self.map.longest(data, starts)
        if not length.any():
            out, source = text, np.arange(len(text) + 1)
            inner = np.flatnonzero((data & 0xC0) == 0x80)
            if len(inner):  # all bytes of a character begin where it begins
                source[inner] = starts[np.searchsorted(starts, inner) - 1]
        else:
            parts, sources, at = [], [], 0
            whole = np.append(starts, len(text))
            source = np.repeat(starts, np.diff(whole))
            for i in np.flatnonzero(length):
                start = int(starts[i])
                if start < at:
                    continue  # within an entry that began before
                new = self.map.replacement(int(value[i]))
                parts += [text[at:start], new]
                sources += [source[at:start], np.full(len(new), start)]
                at = start + int(length[i])
            parts.append(text[at:])
            sources += [source[at:], [len(text)]]
            out, source = b"".join(parts), np.concatenate(sources).astype(np.int64)
        return self._spaces(out, source)

    def _spaces(self, text: bytes, source: np.ndarray) -> tuple[bytes, np.ndarray]:
        if self.rules.remove_extra_whitespaces:
            blank = np.frombuffer(text, np.uint8) == SPACE[0]
            keep = ~(blank & np.concatenate([[True], blank[:-1]]))
            text = np.frombuffer(text, np.uint8)[keep].tobytes()
            source = np.append(source[:-1][keep], source[-1])
        if not text:
            return b"", source[-1:]
        if self.rules.add_dummy_prefix:
            text, source = SPACE + text, np.concatenate([source[:1], source])
        if self.rules.escape_whitespaces:
            blank = np.frombuffer(text, np.uint8) == SPACE[0]
            source = np.repeat(source, np.append(np.where(blank, len(MARK), 1), 1))
            text = text.replace(SPACE, MARK)
        if self.rules.remove_extra_whitespaces:
            space = MARK if self.rules.escape_whitespaces else SPACE
            text = text.decode().rstrip(space.decode()).encode()
        return text, source[:len(text) + 1]

    def _segments(self, text: bytes) -> Iterator[bytes]:
        """Parts of a normalised text between which no piece can lie."""
        at = 0
        while self.splits and len(text) - at > SEGMENT_BYTES:
            cut = text.find(MARK, at + SEGMENT_BYTES)
            while cut > 0 and text[cut - len(MARK):cut] == MARK:
                cut = text.find(MARK, cut + len(MARK))
            if cut < 0:
                break
            yield text[at:cut]
            at = cut
        yield text[at:]

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece ids, with the end id last, and the first and last (exclusive) source byte of each."""
        normal, source = self.normalise(text)
        ids, sizes = [], []
        for part in self._segments(normal):
            found = np.array(self.pieces.encode(part.decode()), np.int64)
            length = self.lengths[found]
            if (found == self.unknown).any():
                surfaces = self.pieces.encode(part.decode(), out_type=str)
                length = np.where(found == self.unknown,
                                  [len(s.encode()) for s in surfaces], length)
            ids.append(found)
            sizes.append(length)
        bounds = np.cumsum(np.concatenate([[0], *sizes]))
        begin, end = source[bounds[:-1]], source[bounds[1:]]
        last = len(text)
        return (np.append(np.concatenate(ids), self.end), np.append(begin, last),
                np.append(end, last))


@lru_cache(maxsize=2)
def encoder(model: bytes) -> Encoder:
    """The encoder of a model, kept for the tasks that follow in the same Python process."""
    return Encoder(model)


def _blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Slices of batches with about ``BATCH_BYTES`` of ``column``, one row at least."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy())
        at = 0
        while at < batch.num_rows:
            done = sizes[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, done + BATCH_BYTES, "right")))
            yield batch.slice(at, end - at)
            at = end


def _list(parts: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                    pa.array(np.concatenate(parts).astype(np.int32)))


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """The pieces of every text: ``doc_id``, ``ids`` (the end id last), ``begins`` and ``ends``.

    ``ids`` are those that the sentencepiece library gives for the model, without sampling.
    ``begins`` and ``ends`` are the source bytes of each piece, end exclusive; where one character
    becomes several pieces, the last of them has its bytes and those before it have none. ``model``
    is the content of a ``.model`` file. Null, empty and repeated texts each give a row; null counts
    as empty and has the end id alone. Bytes that are no UTF-8 count as U+FFFD. Other columns are
    ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _blocks(batches, "text"):
            found = [encoder(model).encode((t or b"").decode("utf-8", "replace").encode())
                     for t in b.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), *map(_list, zip(*found))], ["doc_id", "ids", "begins", "ends"])

    key = dict(docs.dtypes)["doc_id"]
    return docs.selectExpr("doc_id", "cast(text as binary) as text").mapInArrow(
        run, f"doc_id {key}, ids array<int>, begins array<int>, ends array<int>")


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """Adds ``decoded``, the text that the library gives for ``ids``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            # One text's ids at a time: as Python numbers they take ten times their room.
            texts = [encoder(model).whole.decode(i.values.to_numpy().tolist())
                     for i in b.column("ids")]
            yield b.append_column("decoded", pa.array(texts, pa.string()))

    schema = ", ".join(f"`{c}` {t}" for c, t in encoded.dtypes)
    return encoded.mapInArrow(run, f"{schema}, decoded string")
