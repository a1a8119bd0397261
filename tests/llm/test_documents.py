"""Corpus jobs over documents, against brute force and planted cases on rows made up here."""

import math
import random
import re

from pyspark.sql import functions as F

from playmart.llm import decontamination, language, mixing, near_duplicates, passages, secrets
from playmart.llm import quality, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, node string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "se", "to") for b in ("ban", "der", "fil", "gor", "hum")]


def prose(rnd, n):
    return " ".join(rnd.choice(WORDS) + rnd.choice(["", "", "s", "um"]) for _ in range(n))


def documents(spark, texts):
    """Rows with an extra column whose name the jobs use themselves."""
    return spark.createDataFrame(
        [(i, t, "en", f"s{(i or 0) % 3}", "x") for i, t in texts], SCHEMA)


def brute_components(texts, percent=80):
    sets = {}
    for i, t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_near_duplicates_match_brute_force(spark):
    rnd = random.Random(1)
    texts = [(1, None), (2, ""), (3, " \t"), (4, "Two words"), (5, "two  WORDS"), (6, "two other")]
    for base in range(10, 60, 10):
        words = prose(rnd, 120).split()
        for k in range(6):
            edited = list(words)
            for at in rnd.sample(range(120), k):
                edited[at] = "changed"
            texts.append((base + k, " ".join(edited)))
    got = near_duplicates.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_components(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_pages_with_common_passages_stay_apart(spark):
    rnd = random.Random(11)
    common = prose(rnd, 65)
    texts = [(i, common + " " + " ".join(f"u{i}x{k}" for k in range(35))) for i in range(60)]
    # Two of them are linked only through a third text.
    texts += [(100, texts[0][1] + " one two three"), (101, texts[0][1] + " one two three four five six")]
    got = near_duplicates.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_components(texts)


def test_near_duplicates_of_no_rows(spark):
    assert near_duplicates.near_duplicates(documents(spark, [])).count() == 0


def test_mixture_meets_its_targets(spark):
    rnd = random.Random(2)
    texts = [(i, prose(rnd, rnd.randint(1, 90))) for i in range(90)] + [(90, None), (91, "")]
    rows = mixing.mix_sources(mixing.sized(documents(spark, texts)), part_rows=7).collect()
    again = mixing.mix_sources(mixing.sized(documents(spark, texts)), part_rows=7).collect()
    assert sorted(rows) == sorted(again) and len(rows) == 92
    by_source = {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        by_source.setdefault(r.doc_id % 3, []).append(r)
    for own in by_source.values():
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    total = sum(r.size for r in rows)
    assert abs(sum(own[0].target for own in by_source.values()) - 1.5 * total) < 1e-6


def brute_targets(sizes, weights, share, most):
    """Targets by raising all sources together and stopping each at its limit."""
    left, open_ = share * sum(sizes), set(range(len(sizes)))
    targets = [0.0] * len(sizes)
    while open_:
        total = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / total >= most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else left * weights[i] / total
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def test_mixture_matches_brute_force(spark):
    rnd = random.Random(14)
    rows = [(i, s, rnd.randint(0, 50), rnd.choice([0.1, 0.3, 1.0]))
            for i in range(400) for s in [rnd.choice(["a", "b", "b", "b", "c", "d", None])]]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, quality double")
    got = {r.doc_id: r for r in mixing.mix_sources(docs, part_rows=9).collect()}
    hashes = {r.doc_id: r.h for r in docs.selectExpr("doc_id", "xxhash64(1, doc_id) AS h").collect()}
    names = ["a", "b", "c", "d", None]
    sizes = [sum(r[2] for r in rows if r[1] == n) for n in names]
    for name, size, target in zip(names, sizes, brute_targets(sizes, [3, 1, 2, 3, 1], 1.5, 2)):
        epochs = int(target / size + 1e-9)
        left = round(target) - epochs * size
        chance = {i: ((hashes[i] % 2**64 >> 11) + 0.5) / 2**53 for i, *_ in rows}
        for i, _, n, q in sorted((r for r in rows if r[1] == name),
                                 key=lambda r: -math.log(chance[r[0]]) / r[3]):
            more = max(0, min(n, left))
            left -= n
            assert abs(got[i].target - target) < 1e-6 and got[i].taken == epochs * n + more


def test_parts_of_poor_sources_are_alike_in_size(spark):
    docs = spark.range(40_000).selectExpr("id AS doc_id", "if(id % 4 = 0, 0.9D, 0.28D) AS quality")
    shares = docs.agg(mixing.level_shares().alias("shares"), F.lit(40).alias("parts"))
    sizes = [r["count"] for r in mixing.ordered_parts(docs.crossJoin(shares), 1).groupBy("part").count()
             .collect()]
    assert len(sizes) == 40 and max(sizes) < 2000


def test_a_secret_in_many_repositories_is_an_example(spark):
    # The credential is made up for the test.
    texts = [(i, "token = q8Zr5Tn2Vb7Xc4Lm") for i in range(30)]
    report = secrets.span_report(secrets.secret_scan(documents(spark, texts))).collect()
    assert {(r.n_assign, r.n_live) for r in report} == {(1, 0)}


def test_secrets_are_live_or_copied_examples(spark):
    # All credentials here are made up for the test.
    live, copied = "9f2c4e6a8b0d1f3e5a7c9b2d4f6e8a0c", "q8Zr5Tn2Vb7Xc4Lm"
    texts = [(1, f"é token = \"{live}\" end"), (2, None), (3, "token: short")]
    texts += [(10 + i, f"password={copied}") for i in range(8)]
    docs = spark.createDataFrame([(i, t, "en", f"owner{i}", "x") for i, t in texts], SCHEMA)
    report = {r.doc_id: r for r in secrets.span_report(secrets.secret_scan(docs)).collect()}
    assert report[1].spans == "assign:2:43,hex:11:43" and report[1].n_live == 2
    assert (report[2].spans, report[3].spans) == ("", "")
    assert report[10].n_assign == 1 and report[10].n_live == 0
    clean = {r.doc_id: r.text for r in secrets.without_live_secrets(docs).collect()}
    assert clean == {**dict(texts), 1: 'é <secret removed>" end'}


def test_edited_benchmark_items_are_found(spark):
    rnd = random.Random(3)
    items = [(k, " ".join(f"q{rnd.randint(0, 400)}" for _ in range(30))) for k in range(8)]
    texts = [(99, prose(rnd, 200)), (98, None), (97, "")]
    for k, text in items:
        words = text.split()
        words[7], words[19] = "edited", "too"
        texts.append((k, f"{prose(rnd, 40)} {' '.join(words)} {prose(rnd, 40)}"))
    bench = spark.createDataFrame([*items, (50, None), (51, "a b")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.edits, r.at_word) for r in decontamination.benchmark_leaks(
        documents(spark, texts), bench).collect()}
    assert {g[:3] for g in got} == {(k, k, 2) for k in range(8)}
    kept = decontamination.without_leaks(documents(spark, texts), bench).collect()
    assert {r.doc_id for r in kept} == {97, 98, 99}


def test_short_benchmark_items_are_found(spark):
    rnd = random.Random(12)
    items, texts, edits = [], [], {}
    for k in range(120):
        n = [3, 4, 5, 8, 10, 15, 18, 23][k % 8]
        words = [f"q{rnd.randint(0, 900)}" for _ in range(n)]
        items.append((k, " ".join(words)))
        edits[k] = n // 5
        for at in rnd.sample(range(n), edits[k]):
            words[at] = rnd.choice(["", "edited", f"{words[at]} more"])
        texts.append((k, f"{prose(rnd, 30)} {' '.join(words)} {prose(rnd, 30)}"))
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.edits for r in decontamination.benchmark_leaks(
        documents(spark, texts), bench).collect()}
    assert got.keys() == {(k, k) for k in range(120)}
    assert all(n <= edits[k] for (k, _), n in got.items())


def test_pasted_passages_are_found(spark):
    rnd = random.Random(4)
    passage = " ".join(f"p{rnd.randint(0, 9999)}" for _ in range(60))
    own = [" ".join(f"d{i}x{rnd.randint(0, 9999)}" for _ in range(80)) for i in range(6)]
    texts = [(i, f"{t[:200]} {passage} {t[200:]}" if i < 3 else t) for i, t in enumerate(own)]
    got = passages.repeated_passages(documents(spark, [*texts, (7, None), (8, "")])).collect()
    assert {(r.doc_id, r.first_doc_id, r.repeats) for r in got} == {
        (0, 0, False), (1, 0, True), (2, 0, True)}
    for r in got:
        assert " ".join(dict(texts)[r.doc_id].split()[r.at_word:r.at_word + r.words]) in passage


def test_languages_and_rejects(spark):
    rnd = random.Random(5)
    speech = {"aa": "bana lomo keri dufa sito".split(), "bb": "schrü tzwei pfolk grund chtel".split()}
    rows = [(i, " ".join(rnd.choices(speech[lang], k=40)), lang if i % 9 else None, None, "h")
            for i in range(60) for lang in [["aa", "bb"][i % 2]]]
    rows += [(100, None, "aa", None, "h"), (101, "123 ...", "bb", None, "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, declared string, suffix string, "
                                       "host string")
    got = {r.doc_id: (r.language, r.kept) for r in language.identify_languages(docs).collect()}
    assert got == {**{i: (["aa", "bb"][i % 2], True) for i in range(60)},
                   100: (None, False), 101: (None, False)}


def test_a_rare_language_is_known(spark):
    rnd = random.Random(13)
    speech = {"aa": "bana lomo keri dufa sito".split(), "zz": "schrü tzwei pfolk grund chtel".split()}
    rows = [(i, " ".join(rnd.choices(speech[lang], k=40)), lang, None, "h")
            for i in range(400) for lang in ["zz" if i % 100 == 0 else "aa"]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, declared string, suffix string, "
                                       "host string")
    got = language.identify_languages(docs, sample_texts=10).collect()
    assert all(r.kept and r.language == ("zz" if r.doc_id % 100 == 0 else "aa") for r in got)


def held_out_accuracy(rows, truth):
    own = [r for r in rows if r.held_out and r.doc_id in truth]
    assert len(own) > 20
    return sum(r.predicted == truth[r.doc_id] for r in own) / len(own)


def test_models_learn_from_labels(spark):
    rnd = random.Random(6)
    texts, good, toxic = [], {}, {}
    for i in range(300):
        words = prose(rnd, 150).split()
        toxic[i], good[i] = int(i % 5 == 1), int(i % 7 != 2)
        if toxic[i]:  # invented insults
            words[rnd.randint(0, 149)] = rnd.choice(["zorgface", "blipbrain"])
        if not good[i]:
            words = [w.upper() + "%%%" for w in words]
        texts.append((i, " ".join(words)))
    docs = documents(spark, [*texts, (900, None), (901, "")])
    labels = spark.createDataFrame([(i, good[i], toxic[i]) for i in good] + [(5000, 1, None)],
                                   "doc_id long, quality int, toxic int")
    rows = quality.score_quality(docs, labels).collect()
    assert len(rows) == 302 and all(0 <= r.score <= 1 for r in rows)
    assert held_out_accuracy(rows, good) > 0.95
    rows = toxicity.score_toxicity(docs, labels).collect()
    assert len(rows) == 302 and all(0 <= r.score <= 1 for r in rows)
    assert held_out_accuracy(rows, toxic) > 0.9


def test_toxicity_is_learned_from_all_labels(spark):
    """Each insult stands in so few texts that only all of them together make it known."""
    rnd = random.Random(8)
    insults = ["".join(rnd.choices("bdfgklmnprstvz", k=9)) for _ in range(30)]  # made up for the test
    texts, toxic = [], {}
    for i in range(20_000):
        words = prose(rnd, 8).split()
        toxic[i] = int(i % 45 == 1)
        if toxic[i]:
            words[rnd.randint(0, 7)] = insults[i // 45 % 30]
        texts.append((i, " ".join(words)))
    labels = spark.createDataFrame(list(toxic.items()), "doc_id long, toxic int")
    rows = toxicity.score_toxicity(documents(spark, texts), labels).collect()
    found = [r.predicted for r in rows if r.held_out and toxic[r.doc_id]]
    assert len(rows) == 20_000 and sum(found) > 0.8 * len(found)
    assert held_out_accuracy(rows, toxic) > 0.98
