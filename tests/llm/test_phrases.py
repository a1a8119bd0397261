"""Phrase counts and scores against a direct count, on texts made up here."""

import random
import re
from collections import Counter

import pytest

from playmart.llm import phrases

SCHEMA = "doc_id long, lang string, text string, first string, count long"


def brute_force(rows, least=10, top=2000):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for stretch in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", stretch)
            totals[lang] += len(words)
            for k in (1, 2, 3):
                counts.setdefault(lang, Counter()).update(zip(*(words[i:] for i in range(k))))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        hidden = {p[i:i + 2] for p, a in found.items() if len(p) == 3 for i in (0, 1)
                  if 100 * a >= 50 * found[p[i:i + 2]]}
        scored = []
        for p, a in found.items():
            if p not in hidden:
                score, _, left, right = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]],
                                             f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, totals[lang], -s))
    return sorted(out)


def made_up(seed, docs=60):
    rnd = random.Random(seed)
    words = ["Kaba", "lo", "mi", "RU", "se", "to", "ähre", "Äh", "日本", "x\x1cy", "n\xa0m"]
    ends = [" ", " ", " ", "  ", "\t", ". ", ", ", "\n", "!", "\r\n", " kaba lo ", " se to mi "]
    rows = [(rnd.choice(["en", "en", "de", None, "und"]),
             "".join(rnd.choice(words) + rnd.choice(ends) for _ in range(rnd.randrange(80))))
            for _ in range(docs)]
    return rows + [("en", None), ("en", ""), ("fr", " .\n"), ("en", "se to. " * 3000)]


@pytest.mark.parametrize("top", [3, 2000])
def test_collocations_match_a_direct_count(spark, top):
    rows = made_up(3)
    docs = spark.createDataFrame([(1, lang, t, "x", 5) for lang, t in rows], SCHEMA)
    got = sorted(tuple(r) for r in phrases.collocations(docs, top=top).collect())
    assert got == brute_force(rows, top=top) and len(got) > 8


def test_spilled_and_burst_tries_count_alike(spark):
    rows = [(lang or "und", t) for lang, t in made_up(4) if t is not None]
    texts = spark.createDataFrame(rows, "lang string, text string")

    def counted(**limits):
        return sorted(map(tuple, phrases.phrase_counts(texts, **limits)[0].collect()))
    assert counted(burst=2, held=8) == counted()


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 712_345_678_901, 998_765_432_109, 912_345_678_911
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long")
    got = row.select(phrases._score(row.a, row.l, row.r)).first()[0]
    assert got == 1_000_000 * a * a // (left * right)


def test_no_rows(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
