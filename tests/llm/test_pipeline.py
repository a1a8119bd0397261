"""The corpus pipeline from end to end, on rows made up here."""

import random

import corpus_pipeline

SPEECH = {"aa": "bana lomo keri dufa sito gela piru".split(),
          "bb": "schrü tzwei pfolk grund chtel kraft wurm".split()}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id string, n int"


def stored_corpus(spark, folder, texts, items):
    rows = [(i, t, lang, f"s{i % 3}", None if t is None else len(t), "x", 1) for i, t, lang in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return str(folder)


def test_every_stage_takes_effect(spark, tmp_path):
    rnd = random.Random(21)

    def prose(lang, n=60):
        return " ".join(rnd.choice(SPEECH[lang]) + rnd.choice(SPEECH[lang]) for _ in range(n))

    texts = [(i, prose(lang), lang) for i in range(60) for lang in [["aa", "bb"][i % 2]]]
    item = prose("aa", 30)
    secret = "9f2c4e6a8b0d1f3e5a7c9b2d4f6e8a0c"  # made up for the test
    texts += [(100, None, "aa"), (101, "", "bb"), (102, texts[0][1] + " lomo", "aa"), texts[5],
              (103, f"{prose('aa')} {item} {prose('aa')}", "aa"),
              (104, f"{prose('bb')} token = {secret} {prose('bb')}", "bb")]
    folder = stored_corpus(spark, tmp_path, texts, [(1, item), (2, None)])
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        columns, docs = docs.columns, spark.read.parquet(f"{folder}/{name}")
        kept[name] = sorted(r.doc_id for r in docs.select("doc_id").collect())
        assert docs.columns == columns + ["epochs"] * (name == "mixing")
    clean = sorted([*range(60), 5])
    assert kept["language"] == [*clean, 102, 103, 104]
    assert kept["near_duplicates"] == [*clean, 103, 104]
    assert kept["benchmark_leaks"] == kept["secrets"] == [*clean, 104]
    assert set(kept["mixing"]) <= {*clean, 104}
    texts = {r.doc_id: r for r in spark.read.parquet(f"{folder}/secrets").collect()}
    assert secret not in texts[104].text and texts[104].n_chars == len(texts[104].text)


def test_an_empty_corpus_stays_empty(spark, tmp_path):
    folder = stored_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, folder).count() == 0
