"""Page texts on markup made up here, and neighbours against exact distances."""

import numpy as np

from playmart.llm.neighbours import nearest_neighbours
from playmart.llm.pages import main_text, text_blocks


def test_blocks_without_named_boilerplate():
    html = ('<head><title>t</title></head><nav>menu</nav><div class="content"><p>A &amp; b<br>c '
            '<script>x="</p>"</script></p><p class="notice">n<p>d</div><div id=comments><div>x</div>'
            'y</div><footer>f</footer>')
    assert text_blocks(html) == [("A & b c", False), ("d", False)]


def test_text_shared_by_a_host_is_template(spark):
    shared = "<div>Our shop is open all week from nine to five</div>"
    pages = [(i, f"https://a.example/{i}", f"{shared}<p>{' '.join(f'w{i}x{k}' for k in range(9))}</p>")
             for i in range(4)]
    pages += [(5, None, None), (6, "https://b.example/", ""), (7, "https://b.example/1", shared)]
    got = {r.page_id: (r.text, r.n_chars) for r in main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for i in range(4):
        text = " ".join(f"w{i}x{k}" for k in range(9))
        assert got[i] == (text, len(text))
    assert got[5] == got[6] == ("", 0)
    assert got[7][0] == "Our shop is open all week from nine to five"


def test_parts_of_an_article_stay_whatever_their_names():
    html = ('<div class="content has-sidebar"><article><h2 id="social-impact">Impact</h2>'
            '<section id="related-work"><p>Others</p></section><section id="comments">c</section>'
            '<div class="share-buttons">s</div></article></div><div class="sidebar">x</div>')
    assert text_blocks(html) == [("Impact", True), ("Others", True)]
    assert text_blocks('<div class="page banner"><b>top</b><main><p>Text</p></main></div>') == [("Text", True)]
    assert text_blocks('<p>Text</p><div class="comments"><article>reply</article></div>') == [("Text", False)]


def test_only_blocks_covered_as_a_whole_are_template(spark):
    def own(i, n):
        return " ".join(f"w{i}x{k}" for k in range(n))
    menu = "".join(f"<li>{w}</li>" for w in ("Home", "News", "Shop", "Jobs", "Press", "Contact"))
    opening = "all of our stories begin with the very same twelve words here"
    pages = [(i, f"https://a.example/{i}", f"<ul>{menu}</ul><p>{opening} {own(i, 300)}</p>")
             for i in range(4)]
    got = {r.page_id: r.text for r in main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {i: f"{opening} {own(i, 300)}" for i in range(4)}


def exact(ids, x, query, k=10):
    d = np.sqrt(((x - x[query]) ** 2).sum(axis=1))
    return [(int(ids[i]), float(d[i])) for i in np.lexsort((ids, d)) if i != query][:k]


def test_neighbours_match_exact_search(spark):
    rnd = np.random.default_rng(1)
    x = np.concatenate([rnd.normal(size=(300, 8)), np.repeat(rnd.normal(size=(1, 8)), 40, axis=0)])
    x = x.astype(np.float32).astype(float)
    ids = np.arange(len(x)) * 5
    odd = [(1, None), (100_000, [0.0] * 8), (3, [float("nan")] * 8), (4, [1.0, None] * 4), (6, [1.0])]
    df = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, x)] + odd,
                               "vec_id long, embedding array<float>")
    got = {}
    for r in nearest_neighbours(df).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got.keys() == {int(i) for i in ids if i % 100 == 0}
    hits = 0
    for query, found in got.items():
        want = exact(ids, x, query // 5)
        hits += len({v for v, _ in found} & {v for v, _ in want})
    assert hits >= 0.95 * 10 * len(got)
    assert [v for v, _ in got[1600]] == [1500 + 5 * k for k in range(10)]


def test_outliers_and_huge_values_find_neighbours(spark):
    rnd = np.random.default_rng(2)
    centres = rnd.normal(size=(20, 12)) * 9
    x = np.repeat(centres, 130, axis=0) + rnd.normal(size=(2600, 12)) * 0.1
    x[::260] = rnd.normal(size=(10, 12)) * 40
    x[7] = 1e9
    ids = np.arange(len(x)) * 5
    df = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, x)],
                               "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_neighbours(df, every=1300).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    assert got.keys() == {int(i) for i in ids if i % 1300 == 0}
    assert all(len(found) == 10 for found in got.values())
    hits = sum(len(found & {v for v, _ in exact(ids, x, q // 5)}) for q, found in got.items())
    assert hits >= 9 * len(got)
