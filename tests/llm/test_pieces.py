"""Pieces, spans and decoded texts against the sentencepiece library, on texts made up here."""

import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_pb

from playmart.llm import pieces

ODD = ["", " ", "  two  spaces ", "tab\tand\nline", "▁ marks ▁▁ in text", "nul\0byte", "ﬁne ① Ａ½ ㌔",
       "é ö 한", "🙂 👩‍👩‍👧 \U0001F9FF", "日本語のテキスト", "ｶﾞｷﾞ ﷺ", "​­﻿ x",
       "a" * 3000, "long words " * 20_000, "　wide　space　"]


def model(rules=None):
    """The public model as it is, or with the character map of a rule set of the library."""
    data = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    if rules is None:
        return data
    proto = model_pb.ModelProto.FromString(data)
    made = SentencePieceNormalizer(rule_name=rules, add_dummy_prefix=True,
                                   remove_extra_whitespaces=True, escape_whitespaces=True)
    proto.normalizer_spec.CopyFrom(
        model_pb.ModelProto.FromString(made.serialized_model_proto()).normalizer_spec)
    return proto.SerializeToString()


def texts():
    rnd = random.Random(5)
    letters = "ab  cdé́ßＡﬁ①½\t\n 日ガｶﾞ🙂▁"
    return ODD + ["".join(rnd.choices(letters, k=rnd.randrange(60))) for _ in range(400)]


@pytest.mark.parametrize("rules", [None, "nmt_nfkc", "nfkc_cf"])
def test_pieces_and_spans_equal_the_library(rules):
    data = model(rules)
    ours, library = pieces.Encoder(data), SentencePieceProcessor(model_proto=data)
    for text in texts():
        raw = text.encode()
        ids, begins, ends = ours.encode(raw)
        assert ids.tolist() == library.encode(text, add_eos=True), text[:50]
        if len(text) < 5000:
            expected = [(p.begin, p.end) for p in library.encode(text, out_type="proto").pieces]
            assert list(zip(begins.tolist(), ends.tolist()))[:-1] == expected, text[:50]


def test_documents_decode_like_the_library(spark):
    data = model()
    library = SentencePieceProcessor(model_proto=data)
    rows = [(i, t) for i, t in enumerate(ODD)] + [(50, None), (3, "again"), (3, "again"), (None, "x")]
    docs = spark.createDataFrame([(i, t, "z") for i, t in rows], "doc_id long, text string, ids string")
    encoded = pieces.encode_pieces(docs, data)
    got = pieces.decode_pieces(encoded, data).collect()
    expected = [(i, library.encode(t or "", add_eos=True)) for i, t in rows]
    assert sorted(map(repr, ((r.doc_id, r.ids, r.decoded) for r in got))) == sorted(
        map(repr, ((i, ids, library.decode(ids)) for i, ids in expected)))


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pieces.encode_pieces(docs, model()).count() == 0
