"""Extract the main text of web pages.

The markup tells menus, footers and the like from text that may be the page's
own. About that text the whole host decides: a sorted array of places in all of
the host's pages shows on how many pages the text at a place occurs.

* Outside articles every word is a place, and a run of words that occurs on
  several pages is boilerplate.
* In an article every block is a place, compared up to its end. Articles may
  share passages, so only a block in most articles of the host is a notice.

The array is kept in slices by the hash of the text at each place, so that equal
texts are neighbours in one slice and a host with very many pages is spread over
all tasks.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm import shared_keys as sk
from cartwise.llm import text_arrays as ta
from cartwise.llm.components import connected_components
from cartwise.llm.url_filter import host
from cartwise.session import ensure_checkpoint_dir

#: Elements whose text is never shown.
HIDDEN = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object", "canvas", "math"}
#: Elements around the main text.
AROUND = {"nav", "footer", "aside", "form", "button", "select", "textarea", "dialog", "menu", "header"}
AROUND_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu"}
#: Words in a class or id that mark menus, sidebars, notices, adverts and comments.
AROUND_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|menu|nav|"
    r"navbar|navigation|newsletter|notices?|popup|promo|related|respond|share|sharing|sidebar|social|sponsor\w*|"
    r"subscribe|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
    "var", "wbr",
}
#: Elements that a new one of the same name closes.
SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}

MARKUP = re.compile(r"<!--.*?(?:-->|$)|<(script|style)\b.*?(?:</\1\s*>|$)|<(/?)([a-zA-Z][\w:-]*)([^>]*)>|<[!?][^>]*>", re.S | re.I)
#: Start of markup that a page breaks off in.
BROKEN_OFF = re.compile(r"<[a-zA-Z/!?]")
#: In the class of a part of an article, this marks its title.
HEADER = re.compile("header", re.I)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def _settled(found: list[tuple[str | int, str]], has_article: bool) -> list[tuple[str, str]]:
    """Decide about articles inside named wrappers, whose place is the number of these wrappers.

    A wrapper may hold the whole page or just comments and teasers. Articles in
    the fewest wrappers are the main text if no article stands outside and they
    are at least as long as what does. Else they are around a main element, or
    loose text of a page that has none.
    """
    least = min((place for place, _ in found if isinstance(place, int) and place > 0), default=0)
    rest = "main" if any(place == "main" for place, _ in found) else "loose"
    length = lambda where: sum(len(text) for place, text in found if place == where)
    if has_article:
        wrapped = "around"
    elif length(least) >= length(rest):
        wrapped = "main"
    else:
        wrapped = "around" if rest == "main" else "loose"
    return [(place if isinstance(place, str) else wrapped if place == least else "around", text) for place, text in found]


def blocks(page: str) -> list[tuple[str, str]]:
    """Visible blocks of a page in order, each with its place: main, around or loose."""
    found: list[tuple[str | int, str]] = []
    # inside named wrappers a place is their number, negative until an article opens
    stack: list[tuple[str, str | int]] = []
    opened = Counter()  # how many elements of each name are on the stack
    place, parts, at, has_article = "loose", [], 0, False
    if broken := BROKEN_OFF.search(page, page.rfind(">") + 1):
        page = page[: broken.start()]

    def flush() -> None:
        nonlocal has_article
        text = " ".join(html.unescape("".join(parts)).split())
        if text and place != "hidden":
            found.append((place, text))
            has_article = has_article or place == "main" and opened["article"] > 0
        parts.clear()

    for tag in MARKUP.finditer(page):
        parts.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name in ("br", "img"):
                parts.append(" ")
            if name != "span":
                continue
        closing = tag[2] == "/"
        new = place
        if opened[name] and (closing or name in SELF_CLOSING):
            inner = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == name), None)
            if not closing and inner is not None and any(x in ("ul", "ol", "dl", "table", "div") for x, _ in stack[inner:]):
                inner = None
            if inner is not None:
                new = stack[inner][1]
                if name not in INLINE or new != place:
                    flush()
                place = new
                opened.subtract(x for x, _ in stack[inner:])
                del stack[inner:]
        if closing or name in VOID or tag[4].endswith("/"):
            if name not in INLINE:
                flush()
            continue
        if name == "main" and place != "hidden":
            new = "main"
        elif place not in ("around", "hidden"):
            named = {k.lower(): a or b or c for k, a, b, c in NAMES.findall(tag[4])} if "=" in tag[4] else {}
            label = f"{named.get('class', '')} {named.get('id', '')}"
            wrapped = isinstance(place, int)
            if place == "main" or wrapped and place > 0:
                label = HEADER.sub("", label)
            if name in HIDDEN:
                new = "hidden"
            elif name == "article":
                new = abs(place) if wrapped else "main"
            elif name in AROUND and not (name == "header" and (place == "main" or wrapped and place > 0)):
                new = "around"
            elif named.get("role", "").lower() in AROUND_ROLES and name not in ("html", "body"):
                new = "around"
            elif name not in ("html", "body") and AROUND_NAMES.search(label):
                inside = wrapped and place > 0 or opened["article"] > 0
                new = "around" if inside else place - 1 if wrapped else -1
            else:
                new = place
        if name not in INLINE or new != place:
            flush()
        stack.append((name, place))
        opened[name] += 1
        place = new
    parts.append(page[at:])
    flush()
    return _settled(found, has_article)


#: Words of the shortest run that counts as boilerplate when several pages of a host share it.
BOILERPLATE_WORDS = 8
#: A block of an article is a notice if so many articles of its host hold it, and this share of all.
NOTICE_ARTICLES, NOTICE_SHARE = 10, 0.75
#: Stands between a page's known boilerplate and the text still to be judged.
DIVIDER = "\x1e"

OWN_TEXTS = "doc_id long, page long, own long, is_article boolean"
STREAMS = "doc_id long, page_id long, url string, host string, page long, part string, text string"


def _parts(page: str) -> tuple[list[str], list[str], list[str]]:
    """Blocks of the article, of what is around it and, if a page has no article, of its loose text."""
    found = blocks(page)
    main, around, loose = ([text for place, text in found if place == name] for name in ("main", "around", "loose"))
    return main, around, [] if main else loose


def _digest(host_name: str, text: str) -> int:
    digest = blake2b(f"{host_name}\n{text}".encode("utf-8", "replace"), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """Rows as a batch with the columns of a Spark schema."""
    types = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    columns = [column.split() for column in schema.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array([row[k] for row in rows], types[kind]) for k, (_, kind) in enumerate(columns)], [name for name, _ in columns]
    )


def _own_texts(batches):
    """Digest of the article or loose text of each page that has some, and of its host."""
    for batch in batches:
        rows = []
        for page in batch.to_pylist():
            main, _, loose = _parts(page["html"] or "")
            if main:
                rows.append((page["row_id"], page["page"], _digest(page["host"], "\n".join(main)), True))
            elif loose:
                rows.append((page["doc_id"], page["page"], _digest(page["host"], " ".join(loose)), False))
        yield _batch(rows, OWN_TEXTS)


def _same_pages(texts: DataFrame) -> DataFrame | None:
    """Pages whose loose text is also served under another URL of their host; None if there are none.

    Returns same_id, the doc_id of the page, first, the doc_id that stands for
    all with its text, and name, shared by all URLs that such texts connect.
    """
    several = texts.groupBy("own").agg(F.min("doc_id").alias("first"), F.min("page").alias("least"), F.max("page").alias("most"))
    several = several.where("least != most").select("own", "first", "least").checkpoint()
    if several.isEmpty():
        return None
    names = connected_components(texts.join(several, "own").select("page", "least")).toDF("page", "name")
    return (
        texts.join(names, "page")
        .join(several, "own", "left")
        .select(F.col("doc_id").alias("same_id"), F.coalesce("first", "doc_id").alias("first"), "name")
        .checkpoint()
    )


def _streams(batches):
    """Each page's article and what is around it, or its loose text together with that."""
    for batch in batches:
        rows = []
        for page in batch.to_pylist():
            main, around, loose = _parts(page["html"] or "")
            known = (page["page_id"], page["url"], page["host"], page["page"])
            if main:
                rows.append((page["row_id"], *known, "article", "\n".join(main)))
            if around or not main:
                rows.append((page["doc_id"], *known, "around" if main else "loose", "\n".join([*around, DIVIDER, *loose])))
        yield _batch(rows, STREAMS)


def _article_places(articles: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each block of the articles and of its host, and its row; an empty block first stands for the article."""
    keys, rows = [], []
    for row, (host_name, article) in enumerate(zip(articles["host"].to_pylist(), articles["text"].to_pylist())):
        places = [_digest(host_name, block) for block in ("", *article.split("\n"))]
        keys += places
        rows += [row] * len(places)
    return ta.mixed(np.array(keys, np.int64).view(np.uint64)), np.array(rows, np.int64)


def _without_notices(article: str, articles: np.ndarray) -> str:
    """An article without its host's notices, given how many articles there are and how many hold each block.

    If notices were most of it, it is one of many like it and stays whole.
    """
    found = article.split("\n")
    notice = (articles[1:] >= NOTICE_ARTICLES) & (articles[1:] >= NOTICE_SHARE * articles[0])
    if notice.any():
        lengths = np.array([len(block) for block in found])
        if 2 * lengths[notice].sum() <= lengths.sum():
            found = [block for block, gone in zip(found, notice) if not gone]
    return "\n\n".join(found)


def _pages_by_key(keys: np.ndarray, pages: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and on how many pages each occurs, leaving out entries that do not count."""
    if not len(keys):
        return keys, np.zeros(0, np.uint32)
    order = np.lexsort((~counts, pages, keys))
    keys, pages, counts = keys[order], pages[order], counts[order]
    new = np.r_[True, keys[1:] != keys[:-1]]
    first = np.flatnonzero(new)
    new[1:] |= pages[1:] != pages[:-1]
    return keys[first], np.add.reduceat(new & counts, first, dtype=np.uint32)


def main_texts(pages: DataFrame) -> DataFrame:
    """Main text of every page: its article, or what no other page of its host has.

    ``pages`` needs page_id, url and html; other columns are ignored. Returns
    page_id, url and text. Character references are decoded, white space inside
    a block becomes one space, and blocks are joined by an empty line.

    An article loses the blocks that most articles of its host hold, if there are
    at least ten of them; a passage that fewer share stays.

    NULL or empty html gives an empty text. Pages without a url form one host.
    Rows with one url are one page, and so are those of a host that have the same
    text outside menus and the like, so neither make each other boilerplate. An
    empty table gives an empty result.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    rows = pages.select(
        F.xxhash64("url", "html").alias("doc_id"),
        F.xxhash64("page_id", "url", "html").alias("row_id"),
        F.col("page_id").cast("long").alias("page_id"),
        "url",
        host(F.col("url")).alias("host"),
        F.xxhash64("url").alias("page"),
        "html",
    )
    texts = rows.drop("page_id", "url").mapInArrow(_own_texts, OWN_TEXTS).distinct().checkpoint()
    same = _same_pages(texts.where("not is_article"))
    streams = rows.mapInArrow(_streams, STREAMS).withColumn("counts", F.lit(True))
    if same is not None:
        streams = streams.join(same, F.col("doc_id") == F.col("same_id"), "left")
        streams = streams.withColumn("page", F.coalesce("name", "page"))
        streams = streams.withColumn("counts", F.expr("first is null or first = doc_id"))
    # two words, so that a page's stream starts with its host and its own name
    site = F.concat(F.lit("host:"), F.col("host"), F.lit(" page:"), F.col("page").cast("string"))
    size = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    is_article, alone = F.col("part") == "article", F.col("doc_id").cast("string")
    streams = streams.withColumn("text", F.when(is_article, F.col("text")).otherwise(F.concat_ws("\n", site, "text")))
    together = F.when(is_article | ~F.col("counts"), alone).otherwise(site)
    slices = sk.text_blocks(streams, size, together, ("page_id", "url", "host", "part", "counts"))
    # most of a page is markup and article, which have few places
    slices.range_bits = range_bits = max(0, slices.range_bits - 2)
    divider = ta.word_hashes(*ta.utf8(pa.array([DIVIDER])))[0][0]

    # an article under several URLs counts once, and so does a URL with several articles
    counted = texts.where("is_article").groupBy("own").agg(F.min(F.struct("doc_id", "page")).alias("first"))
    counted = counted.groupBy("first.page").agg(F.min("first.doc_id").alias("doc_id"))
    counted = slices.dealt(counted.select(slices.block_of(alone).alias("block"), "doc_id"))

    def articles_and_rest(texts: pa.Table) -> tuple[pa.Table, pa.Table]:
        article = pc.equal(texts["part"], "article")
        return texts.filter(article), texts.filter(pc.invert(article))

    def places(texts: pa.Table) -> tuple[np.ndarray, ...]:
        """Hash of the run at each place, its first word and page; all runs of one host differ from those of others."""
        words, page = ta.word_hashes(*ta.utf8(texts["text"]))
        first = np.searchsorted(page, np.arange(texts.num_rows))
        runs, starts = ta.windows(words, page, BOILERPLATE_WORDS)
        return words, page, ta.mixed(runs ^ words[first][page[starts]]), starts, words[np.minimum(first + 1, len(words) - 1)]

    def send_places(texts: pa.Table, counted: pa.Table) -> pa.Table:
        articles, rest = articles_and_rest(texts)
        _, page, runs, starts, url = places(rest)
        whole, article = _article_places(articles)
        ids = articles["doc_id"].to_numpy()
        counts = np.r_[np.array(rest["counts"], bool)[page[starts]], np.isin(ids, counted["doc_id"].to_numpy())[article]]
        on_pages = np.r_[url[page[starts]], ids.view(np.uint64)[article]]
        keys, marks = _pages_by_key(np.r_[runs, whole], on_pages, counts)
        return sk.send(texts["block"][0].as_py(), keys, marks, range_bits)

    def on_several_pages(keys, marks, first):
        found = sk.totals(keys, marks, first)
        told = np.flatnonzero(found > 1)
        return told, found[told].astype(np.uint32)

    def own_articles(articles: pa.Table, keys: np.ndarray, on_pages: np.ndarray) -> list[str]:
        whole, article = _article_places(articles)
        shared, at = sk.find(whole, keys)
        holders = np.ones(len(whole), np.int64)
        holders[shared] = on_pages[at[shared]]
        bounds = np.searchsorted(article, np.arange(articles.num_rows + 1))
        return [_without_notices(text, holders[a:b]) for text, a, b in zip(articles["text"].to_pylist(), bounds, bounds[1:])]

    def own_runs(rest: pa.Table, keys: np.ndarray) -> list[str]:
        kept = []
        words, page, runs, starts, _ = places(rest)
        common, _ = sk.find(runs, keys)
        common = ta.covered(starts[common], starts[common] + BOILERPLATE_WORDS, len(words))
        bounds = np.searchsorted(page, np.arange(rest.num_rows + 1))
        for k, text in enumerate(rest["text"].to_pylist()):
            if words[bounds[k + 1] - 1] == divider:
                kept.append("")
                continue
            lines = text.partition(DIVIDER)[2].strip("\n").split("\n")
            at, own = bounds[k + 1] - sum(len(re.findall(r"[^\x20\x09-\x0D]+", x)) for x in lines), []
            for line in lines:
                parts = re.findall(r"[^\x20\x09-\x0D]+", line)
                own.append(" ".join(x for x, gone in zip(parts, common[at : at + len(parts)]) if not gone))
                at += len(parts)
            kept.append("\n\n".join(x for x in own if x))
        return kept

    def judged(texts: pa.Table, shared: pa.Table) -> pa.Table:
        keys, on_pages = sk.known(shared, np.uint32)
        articles, rest = articles_and_rest(texts)
        loose = rest.filter(pc.equal(rest["part"], "loose"))
        own = pa.array([*own_articles(articles, keys, on_pages), *own_runs(loose, keys)], pa.string())
        return pa.concat_tables([articles, loose]).select(["page_id", "url"]).append_column("text", own)

    by_block = slices.frame.groupBy("block")
    sent = by_block.cogroup(counted.groupBy("block")).applyInArrow(send_places, sk.SENT)
    shared = sk.answer(sent, on_several_pages, slices, np.uint32)
    return by_block.cogroup(shared.groupBy("block")).applyInArrow(judged, "page_id long, url string, text string")


def main_text_by_page(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every crawled page and its length in code points."""
    texts = main_texts(spark.read.parquet(f"{base_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
