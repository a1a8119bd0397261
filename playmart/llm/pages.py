"""Main text of web pages, with boilerplate told by what the pages of a host share.

Markup names much of what is not article: menus, forms, footers, adverts. The rest of a site's
template looks like any other text, but it stands on many pages. So the words of all pages of a host
are searched for long repeated substrings with a suffix array: the suffixes that begin at text blocks
are sorted, and neighbours in that order show how far a text repeats one on another page. A block goes
only when such repeats cover all of its words, so one that merely opens like another stays whole. A declared article is trusted further: there, only text on at
least half of the host's pages is template.

The suffixes are sorted in pieces that share their first words, so a large host is spread over many
tasks, and equal suffixes are counted before the sort.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from html import unescape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.session import ensure_checkpoint_dir, stored

#: Words of a suffix that are compared, and the fewest that count as a long substring. The last place
#: of a suffix stands for the whole rest of its first block, so long blocks are compared to their end.
REACH, LEAST = 12, 6
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?\]\]>"
    r"|<(script|style|noscript|template|svg|math|iframe|object|textarea|select|head)\b[^>]*>"
    r".*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][\w:-]*)((?:"[^"]*"|'[^']*'|[^>"'])*)>|<[!?][^>]*>""", re.S | re.I)
BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog
dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html label legend
li main menu nav ol option p pre search section summary table tbody td tfoot th thead title tr
ul""".split())
BOILERPLATE = frozenset("nav footer aside form menu dialog button label fieldset search".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
NAME = re.compile(r"""(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|menu|nav\w*|breadcrumbs?|
sidebar|footer|masthead|comments?|disqus|cookies?|consent|notice|alert|popup|modal|newsletter|
subscri\w*|share|sharing|social|related|widget|toolbar|pagination|contentinfo|complementary|search|
login)(?![a-z])""".replace("\n", ""), re.I)
NAMING = re.compile(r"""(?<![\w-])(class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""",
                    re.I)
#: Names that say what a part contains or lacks, as in ``has-sidebar``, not what it is.
ABOUT = re.compile(r"(?:has|with|without|no|not|is)[-_]", re.I)
REMARKS = re.compile(r"comment|disqus", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""",
                    re.I)


def _named(tag: str, attributes: str) -> bool:
    """Whether a class, id, role or label names the element as something beside the article."""
    if not NAME.search(attributes):
        return False
    for kind, *values in NAMING.findall(attributes):
        value = "".join(values)
        if kind.lower() == "id" and (tag in HEADINGS or tag == "section"):
            # These ids are made from headings: "related-work" is a chapter, "comments" is not.
            if tag == "section" and NAME.fullmatch(value):
                return True
        elif any(NAME.search(name) and not ABOUT.match(name) for name in value.split()):
            return True
    return False


def _main_part(html: str) -> int:
    """Where the element begins that must hold the article: the first ``main``, or the only
    ``article``; -1 if there is none."""
    tags = [(m[1].lower(), m.start()) for m in re.finditer(r"<(main|article)\b", html, re.I)]
    mains = [at for tag, at in tags if tag == "main"]
    return mains[0] if mains else tags[0][1] if len(tags) == 1 else -1


def text_blocks(html: str) -> list[tuple[str, bool]]:
    """The blocks of visible text outside of named boilerplate, each with whether it is in a
    declared article. White space in a block is one space."""
    blocks, parts = [], []
    skipping, depth, article, end = "", 0, 0, 0
    main, may_hold = _main_part(html), False

    def close() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append((text, article > 0))
        parts.clear()

    for m in TOKEN.finditer(html):
        if not skipping and m.start() > end:
            parts.append(html[end:m.start()])
        end = m.end()
        if not m[3]:
            continue
        name, closing = m[3].lower(), bool(m[2])
        if skipping and may_hold and m.start() == main:
            skipping = ""
        if skipping:
            # A paragraph or list item ends where the next block begins, closed or not.
            if name == skipping:
                depth = 0 if name in ("p", "li") else depth + (-1 if closing else 1)
            elif skipping in ("p", "li") and name in BLOCKS and (closing or skipping == "p"):
                depth = 0
            if depth > 0:
                continue
            skipping = ""
            if closing:
                continue
        if name == "br":
            parts.append(" ")
        if name in BLOCKS:
            close()
        if name in ("article", "main"):
            article = max(0, article + (-1 if closing else 1))
        elif not closing and name not in VOID and name not in ("html", "body") and (
                name in BOILERPLATE or name == "header" and not article
                or m[4] and (_named(name, m[4]) or HIDDEN.search(m[4]))):
            skipping, depth = name, 1
            may_hold = (name not in BOILERPLATE and name != "header"
                        and not HIDDEN.search(m[4]) and not REMARKS.search(m[4]))
    if not skipping:
        parts.append(html[end:])
    close()
    return blocks


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for key, host, html in zip(*(batch.column(c) for c in ("key", "host", "html"))):
            blocks = text_blocks(html.as_py() or "")
            words = [b[0].split(" ") for b in blocks]
            # A word is never 0, which stands behind the end of the page.
            stream = np.array([crc32(w.encode()) or 1 for b in words for w in b] + [0] * REACH, ">u4")
            page, begin, key, host = crc32(stream.tobytes()), 0, key.as_py(), host.as_py()
            for (_, article), b in zip(blocks, words):
                suffix = stream[begin:begin + REACH]
                if len(b) > REACH:
                    rest = stream[begin + REACH - 1:begin + len(b)]
                    suffix = np.append(suffix[:-1], np.array(crc32(rest.tobytes()) or 1, ">u4"))
                rows.append((key, host, page, begin, article, suffix.astype(">u4").tobytes()))
                begin += len(b)
        columns = list(zip(*rows)) or [()] * 6
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)],
            names=["key", "host", "page", "at", "article", "suffix"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many words each sorted suffix shares with one of another page next to it."""
    last = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if last is not None:
            table = pa.concat_tables([last, table])
        last = table.slice(table.num_rows - 1)
        x = np.frombuffer(b"".join(table["suffix"].to_pylist()), ">u4").reshape(-1, REACH)
        host, a, b = (table[c].to_numpy() for c in ("host", "a", "b"))
        same = np.cumprod((x[1:] == x[:-1]) & (x[1:] > 0), axis=1).sum(axis=1)
        same *= (host[1:] == host[:-1]) & ((a[1:] != a[:-1]) | (b[1:] != b[:-1]))
        shared = np.where(a != b, (x > 0).sum(axis=1), np.maximum(np.append(same, 0), np.append(0, same)))
        keep = pa.array(shared >= LEAST)
        yield from table.append_column("shared", pa.array(shared, pa.int32())).select(
            ["host", "suffix", "shared"]).filter(keep).combine_chunks().to_batches()


def repeated_runs(pages: DataFrame, template_pages: int = 10) -> DataFrame:
    """Runs of words that repeat text of the host's other pages: ``key`` and its ``runs``, each with
    the first word, the number of words and whether it begins in an article. Takes ``key, host,
    html``; pages with the same text count as one."""
    starts = pages.mapInArrow(_suffixes, "key long, host long, page long, at int, article boolean, "
                                         "suffix binary").transform(stored)
    entries = starts.groupBy("host", "suffix").agg(F.min("page").alias("a"), F.max("page").alias("b"))
    shared = (entries.repartition("host", F.substring("suffix", 1, 4 * LEAST))
              .sortWithinPartitions("host", "suffix")
              .mapInArrow(_neighbours, "host long, suffix binary, shared int")
              .groupBy("host", "suffix").agg(F.max("shared").alias("shared")))
    repeated = starts.join(shared, ["host", "suffix"]).transform(stored)
    spread = (repeated.where("article").select("host", "suffix", "page").distinct()
              .groupBy("host", "suffix").agg(F.count("page").alias("pages")))
    hosts = starts.select("host", "page").distinct().groupBy("host").agg(
        F.count("page").alias("of"))
    template = spread.join(hosts, "host").where(
        (F.col("pages") >= template_pages) & (2 * F.col("pages") >= F.col("of")))
    return (repeated.where("not article").unionByName(
                repeated.where("article").join(template, ["host", "suffix"], "left_semi"))
            .groupBy("key").agg(F.collect_set(F.struct("at", "shared", "article")).alias("runs")))


def _kept(html: str, runs: list[dict]) -> list[str]:
    """The blocks of a page that repeated runs do not cover as a whole."""
    blocks = text_blocks(html)
    if not runs:
        return [text for text, _ in blocks]
    sizes = [text.count(" ") + 1 for text, _ in blocks]
    ends = np.cumsum([0] + sizes)
    size_at = dict(zip(ends.tolist(), sizes))
    covered = np.zeros((2, ends[-1]), bool)
    for run in runs:
        n = max(REACH, size_at[run["at"]]) if run["shared"] == REACH else run["shared"]
        covered[int(run["article"]), run["at"]:run["at"] + n] = True
    return [text for (text, article), a, b in zip(blocks, ends[:-1], ends[1:])
            if not covered[int(article), a:b].all()]


def _extract(batches: Iterator[pa.RecordBatch], keep: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = ["\n\n".join(_kept(html.as_py() or "", runs.as_py() or []))
                 for html, runs in zip(batch.column("html"), batch.column("runs"))]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in keep), pa.array(texts, pa.string()),
             pa.array([len(t) for t in texts], pa.int64())], names=[*keep, "text", "n_chars"])


def main_text(pages: DataFrame) -> DataFrame:
    """The article text of every page: ``page_id, url, text, n_chars``.

    Takes ``page_id, url, html``. Blocks are in page order with an empty line between them, and
    character references are decoded. A null or empty page, or one of nothing but boilerplate, has
    an empty text. Pages without a host in their address are searched as one host. Repeated
    rows give equal texts and never make each other boilerplate.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    given = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html",
                         F.xxhash64("url", "html").alias("key"),
                         F.xxhash64(F.coalesce(host, F.lit(""))).alias("host"))
    runs = repeated_runs(given.select("key", "host", "html")).withColumnRenamed(
        "key", "_key").transform(stored)
    return (given.join(runs, F.col("key") == F.col("_key"), "left")
            .select("page_id", "url", "html", "runs")
            .mapInArrow(partial(_extract, keep=["page_id", "url"]),
                        "page_id long, url string, text string, n_chars long"))
