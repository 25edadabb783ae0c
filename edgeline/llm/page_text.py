"""Main text of web pages by site style trees.

The element trees of a host's pages are merged: elements with the same path of tags, classes and ids are one node. A node
is important if its pages differ in what it holds, texts as well as elements, and unimportant if they repeat it. With what its
names say (menu, advert, article...), this decides which branches of a page are noise, inside articles too.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeline.llm.common import stored
from edgeline.sources.tables import table

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
INLINE = {"a", "abbr", "b", "big", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "nobr", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: An open element of these kinds ends where the next one of its group begins.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Tags, and words in classes, ids and roles, that mark parts beside the article.
NOISE_TAGS = ("nav", "footer", "aside", "form", "menu", "dialog", "button")
NOISE_WORDS = r"(?:^|[-_ .])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|disqus|footer|menu|masthead|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|respond|search|share|sharing|sidebar|social|sponsored|sponsor|subscribe|widget)(?:[-_ .]|$)"


def page_blocks(text: str) -> list[tuple[str, str, int]]:
    """The blocks of a page in order: path of open elements, text, and how many of its characters are in links."""
    blocks: list[tuple[str, str, int]] = []
    path: list[tuple[str, str]] = []
    parts: list[str] = []
    linked = links = at = 0

    def end_block() -> None:
        nonlocal linked
        if words := html.unescape("".join(parts)).split():
            blocks.append(("/".join(n for t, n in path if t not in INLINE), " ".join(words), linked))
        parts.clear()
        linked = 0

    for m in [*MARKUP.finditer(text), None]:
        piece = text[at : m.start() if m else len(text)]
        parts.append(piece)
        linked += len(piece.strip()) if links else 0
        if m is None:
            break
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag not in INLINE:
            end_block()
        elif tag == "br":
            parts.append(" ")
        elif tag == "a":
            links = 0 if m[2] else 1
        if m[2]:
            last = next((i for i in range(len(path) - 1, -1, -1) if path[i][0] == tag), None)
            if last is not None:
                del path[last:]
        elif tag not in VOID and tag not in INLINE and not m[4].endswith("/"):
            while path and path[-1][0] in CLOSES.get(tag, ()):
                path.pop()
            names = " ".join(x.lower() for n in NAMES.findall(m[4]) for x in " ".join(n).split())
            path.append((tag, f"{tag}.{names.replace('/', ' ')}" if names else tag))
    end_block()
    return blocks


def page_elements(paths: list[str]) -> list[tuple[str, int]]:
    """The nodes above and of a page's blocks, each with a hash of its sequence of child nodes."""
    children: dict[str, list[str]] = {}
    for path in paths:
        children.setdefault(path, [])
        while "/" in path:
            path, name = path.rsplit("/", 1)
            children.setdefault(path, []).append(name)
    return [(path, xxhash.xxh3_64_intdigest("/".join(names)) - 2**63) for path, names in children.items()]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("path", pa.string()), ("text", pa.string()), ("linked", pa.int64())]))
    node = pa.list_(pa.struct([("path", pa.string()), ("children", pa.int64())]))
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            blocks = [[dict(zip(("path", "text", "linked"), b)) for b in page_blocks(t)] for t in part.column(2).to_pylist()]
            elements = [[dict(zip(("path", "children"), e)) for e in page_elements([b["path"] for b in page])] for page in blocks]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(blocks, kind), pa.array(elements, node)], ["page_id", "url", "blocks", "elements"])


def in_article(path: Column) -> Column:
    return path.rlike(r"(?:^|/)(?:article|main)(?:[./]|$)")


def _entropy(rows: DataFrame) -> DataFrame:
    """How evenly each ``node``'s values are spread: from 0 (all the same) to 1 (all different, or only one)."""
    values = rows.groupBy("node", "value").agg(F.count("*").alias("n"))
    n, spread = F.sum("n"), F.sum(F.col("n") * F.log("n"))
    entropy = F.when(n > 1, (F.log(n) - spread / n) / F.log(n)).otherwise(1.0)
    return values.groupBy("node").agg(n.alias("n"), F.greatest(entropy, F.lit(0.0)).alias("importance"))


def node(path: Column | str) -> Column:
    """Hash of an element's place in the merged tree of its host."""
    return F.xxhash64("host", path)


def style_tree(pages: DataFrame) -> DataFrame:
    """Nodes with text of each host's merged tree: ``host``, ``path``, ``pages`` that have it, ``importance`` and ``branch``.

    Importance is the entropy of the node's texts over its pages, from 0 (all the same) to 1 (all different). A node on a
    single page has 1. ``branch`` is the highest importance in the node's branch, where the entropy of each node's
    sequences of child nodes counts too; a heading is part of the branch that it heads. Pages of a host with equal articles,
    or without one with equal blocks, count as one, so copies of a page don't make it unimportant. Of texts, only hashes are
    shuffled.
    """
    article = F.filter("blocks", lambda b: in_article(b["path"]))
    page = F.xxhash64(F.when(F.size(article) > 0, article).otherwise(F.col("blocks")))
    texts = F.transform("blocks", lambda b: F.struct(node(b["path"]).alias("node"), F.xxhash64(b["text"]).alias("value")))
    elements = F.transform("elements", lambda e: F.struct(node(e["path"]).alias("node"), e["children"].alias("value")))
    hashed = pages.select("host", page.alias("page"), texts.alias("texts"), elements.alias("elements"))
    distinct = stored(hashed.dropDuplicates(["host", "page"]).select("texts", "elements"), "page_hashes")
    paths = stored(pages.select("host", F.explode("elements.path").alias("path")).distinct().withColumn("node", node("path")), "page_paths")
    texts, elements = (_entropy(distinct.select(F.inline(c))).join(paths, "node").drop("node") for c in ("texts", "elements"))
    steps = F.split("path", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda i: F.array_join(F.slice(steps, 1, i), "/"))
    branches = texts.unionByName(elements).select("host", F.explode(above).alias("path"), "importance").groupBy("host", "path").agg(F.max("importance").alias("branch"))
    nodes = texts.drop("n").join(elements.select("host", "path", F.col("n").alias("pages")), ["host", "path"])
    whole = F.regexp_replace("path", r"/h[1-6](?:\.[^/]*)?$", "")
    return nodes.withColumn("whole", whole).join(branches.withColumnRenamed("path", "whole"), ["host", "whole"]).drop("whole")


def is_noise(path: Column, importance: Column, linked: Column, repeated: Column, least: float) -> Column:
    """Whether a node is no part of the article: by its names, since its host repeats it, or outside since it is mostly links.

    Inside an article, only branches that are ``repeated`` as a whole go.
    """
    inside = in_article(path)
    named = path.rlike(rf"(?:^|/)(?:{'|'.join(NOISE_TAGS)})(?:[./]|$)") | F.exists(F.split(path, "/"), lambda p: ~p.rlike("^(html|body|main|article)\\b") & F.regexp_replace(p, r"^[^.]*\.?", "").rlike(NOISE_WORDS))
    header = path.rlike(r"(?:^|/)header(?:[./]|$)") & ~inside
    return named | header | F.when(inside, repeated).otherwise((importance < least) | (linked > 0.5))


def extract_text(pages: DataFrame, least: float = 0.3, many: int = 10, sent: int = 1_000_000) -> DataFrame:
    """The article of each page: ``page_id``, ``url`` and ``text``, its blocks joined by an empty line.

    Branches are removed where ``is_noise`` says so, those inside articles if at least ``many`` distinct pages of the host
    have them and hardly differ there. If a page has an ``article`` or ``main`` element with text, only what is
    in there counts. Up to ``sent`` nodes of noise, 8 bytes each, are sent to all tasks; if there are more, pages are
    shuffled by host to meet them. Null and empty pages give the empty text; pages without a host share one tree; repeated rows stay.
    """
    source = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    parsed = source.mapInArrow(_parse, f"page_id {dict(pages.dtypes)['page_id']}, url string, blocks array<struct<path:string,text:string,linked:bigint>>, elements array<struct<path:string,children:bigint>>")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))
    parsed = stored(parsed.withColumn("host", host), "page_blocks")
    share = parsed.select("host", F.explode("blocks").alias("b")).groupBy("host", F.col("b.path").alias("path")).agg((F.sum("b.linked") / F.sum(F.length("b.text"))).alias("share"))
    tree = style_tree(parsed).join(share, ["host", "path"])
    repeated = (F.col("branch") < least) & (F.col("pages") >= many)
    noise = tree.where(is_noise(F.col("path"), F.col("importance"), F.col("share"), repeated, least)).groupBy("host").agg(F.collect_set(node("path")).alias("noise"))
    noise = stored(noise, "page_noise")
    nodes = noise.agg(F.coalesce(F.sum(F.size("noise") + 10), F.lit(0))).first()[0]
    cleaned = parsed.join(F.broadcast(noise) if nodes <= sent else noise, "host", "left").withColumn("noise", F.coalesce("noise", F.array().cast("array<bigint>")))
    kept = cleaned.select("page_id", "url", F.filter("blocks", lambda b: ~F.array_contains("noise", node(b["path"]))).alias("kept"))
    main = kept.withColumn("main", F.filter("kept", lambda b: in_article(b["path"])))
    chosen = F.when(F.size("main") > 0, F.col("main")).otherwise(F.col("kept"))
    return main.select("page_id", "url", F.array_join(F.transform(chosen, lambda b: b["text"]), "\n\n").alias("text"))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all pages and its length."""
    return extract_text(table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
