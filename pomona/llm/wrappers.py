"""Main text of web pages by wrappers inferred from the pages of each host.

Pages of one host share templates. A wrapper is a regular expression without
unions over a host's token streams: fixed tags, text slots, optional parts and
repeated groups. It starts as the first page and is aligned with one page after
another. Texts that differ become slots, neighbours with the same tags become a
repeated group, and what only one side has becomes optional.

The wrapper shows what a single page can't: text that is the same on every page
belongs to the template, and repeated slots made of links are menus. Pages then
give up their article: the text in ``article`` or ``main`` elements where there
are any, without boilerplate elements and what the wrapper assigns to the
template.

Pages with the same content count once. Wrappers are inferred in every task
and merged in a tree, so a host of any size never has to meet in one task. A
wrapper grows with the variety of a host's markup, not with its pages.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomona.llm.html_blocks import Element, Text, read_page
from pomona.llm.texts import stored

#: A text is the template's if at least so many distinct pages of the host, and this share of them, have it in its place, and none has another.
MIN_TEMPLATE_PAGES = 5
MIN_TEMPLATE_SHARE = 0.5
#: Longer texts stand in wrappers by their digest.
LONGEST_TEXT = 32
MAX_LINK_SHARE = 0.6
LONGEST_GROUP = 3
MERGED_AT_ONCE = 32
HELD_HOSTS = 10_000

BOILERPLATE_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog"}
ARTICLE_TAGS = {"article", "main"}
#: Headings such as "Summary" stand in many articles and still belong to them.
HEADING = re.compile(r"/h[1-6][^/]*$")
#: Whole class names, ids and roles of page furniture; numbered ones too.
BOILERPLATE_NAME = re.compile(
    r"(?:ad|ads|adv|advert\w*|banner|sponsor\w*|promo\w*|sidebar|side-bar|menu|navbar|nav|navigation|breadcrumbs?|"
    r"(?:site-|page-)?(?:header|footer)|masthead|cookies?|consent|notice|notices|alert|popup|modal|newsletter|subscribe|subscription|"
    r"signup|login|comments?|commentlist|respond|disqus\w*|reply|replies|share|sharing|social|related|recommended|pagination|pager|"
    r"complementary|contentinfo|search)(?:[_-]?0)?"
)
#: Words that name furniture also beside words for its place or parts, as in "top-nav" or "ad-slot".
FURNITURE_WORD = re.compile(
    r"ads?|advert\w*|banners?|sponsor\w*|promo\w*|sidebar|menus?|nav|navbar|navigation|breadcrumbs?|footer|cookies?|consent|notices?|popup|modal|"
    r"newsletter|subscribe|subscription|share|sharing|social|related|recommended|teasers?|comments?|commentlist|replies|respond|disqus\w*"
)
PLACE_WORDS = set(
    "0 area article articles bar block bottom box button buttons card cards container footer group inner item items left link links list "
    "main message page panel post posts primary reader right secondary section side site slot stories sub thread top unit user widget wrapper".split()
)
#: What readers write can be longer than the article.
COMMENT_WORD = re.compile(r"comments?|commentlist|replies|respond|disqus\w*")
#: Headers of an article hold its title.
HEADER_NAMES = {"header", "page-header"}
#: An element with more than this share of a page's text outside links and comments is no furniture, unless it holds comments.
MOST_TEXT = 0.5


@lru_cache(maxsize=1 << 14)
def _furniture_words(name: str) -> tuple[str, ...]:
    """The words for furniture in a class name or id that has only these and words for places and parts."""
    words = [w for w in re.split("[-_]+", name.removeprefix("#")) if w]
    found = tuple(w for w in words if FURNITURE_WORD.fullmatch(w))
    return found if all(w in found or w in PLACE_WORDS for w in words) else ()


def holds_comments(name: str) -> bool:
    """Whether an element's class names or id say that it holds what readers wrote."""
    tag, *names = name.split(".")
    return tag not in ("html", "body", "main") and any(COMMENT_WORD.fullmatch(w) for n in names for w in _furniture_words(n))


def is_boilerplate(name: str, in_article: bool) -> bool:
    """Whether an element's tag, class names or id mark it as page furniture; ids in articles and of headings name sections."""
    tag, *names = name.split(".")
    if tag in BOILERPLATE_TAGS or (tag == "header" and not in_article):
        return True
    if tag in ("html", "body", "main"):
        return False
    if in_article or HEADING.match(f"/{tag}"):
        names = [n for n in names if n[:1] != "#" and n not in HEADER_NAMES]
    # Teasers are often articles of their own, whose other names say little.
    return any(_furniture_words(n) or (tag != "article" and BOILERPLATE_NAME.fullmatch(n.removeprefix("#"))) for n in names)


def read_content(source: str) -> Element:
    """The page's tree without its furniture.

    What holds the content stays, whatever its names: an element with most of
    the page's text, with a ``main`` element, or with an ``article`` that isn't
    part of another one. Comments go, however long they are.
    """
    page = read_page(source)
    held: dict[int, tuple[int, set]] = {}

    def weigh(element: Element) -> tuple[int, set]:
        chars, tags = 0, set()
        for child in element.children:
            if isinstance(child, Text):
                chars += len(child.text) - child.link_chars
            else:
                own, inner = weigh(child)
                if holds_comments(child.name) and "main" not in inner:
                    continue
                chars += own
                tags |= inner | ({child.name.split(".")[0]} & ARTICLE_TAGS)
        held[id(element)] = chars, tags
        return chars, tags

    def is_furniture(element: Element, around: frozenset) -> bool:
        chars, tags = held[id(element)]
        if holds_comments(element.name):
            return "main" not in tags
        if chars > MOST_TEXT * total or "main" in tags or ("article" in tags and "article" not in around):
            return False
        return is_boilerplate(element.name, bool(around))

    total, _ = weigh(page)
    stack = [(page, frozenset())]
    while stack:
        element, around = stack.pop()
        element.children = [c for c in element.children if isinstance(c, Text) or not is_furniture(c, around)]
        stack += [(c, around | ({c.name.split(".")[0]} & ARTICLE_TAGS)) for c in element.children if isinstance(c, Element)]
    return page


def _short(text: str) -> str:
    """The text itself or, if it is long, a digest that stands for it."""
    return text if len(text) <= LONGEST_TEXT else blake2b(text.encode("utf-8", "surrogatepass"), digest_size=12).hexdigest() + f" {len(text)} characters"


# A wrapper node is [name, pages, optional, repeated, children]; a text slot is
# ["#", pages, optional, repeated, text or None where it varies, characters, characters in links].


def _as_wrapper(element: Element) -> list:
    children = [
        ["#", 1, False, False, _short(child.text), len(child.text), child.link_chars] if isinstance(child, Text) else _as_wrapper(child)
        for child in element.children
    ]
    return [element.name, 1, False, False, _with_groups(children)]


def _merged(a: list, b: list, same_page: bool = False) -> list:
    """One node for two with the same name; ``same_page`` if both stand in one page."""
    pages = max(a[1], b[1]) if same_page else a[1] + b[1]
    head = [a[0], pages, a[2] or b[2], a[3] or b[3] or same_page]
    if a[0] == "#":
        return [*head, a[4] if a[4] == b[4] else None, a[5] + b[5], a[6] + b[6]]
    return [*head, _aligned(a[4], b[4], same_page)]


def _with_groups(nodes: list) -> list:
    """Fold neighbouring runs of nodes with the same names into repeated groups."""
    out: list = []
    for node in nodes:
        out.append(node)
        for size in range(1, LONGEST_GROUP + 1):
            names = [n[0] for n in out[-2 * size :]]
            if len(names) == 2 * size and names[:size] == names[size:]:
                out[-2 * size :] = [_merged(a, b, True) for a, b in zip(out[-2 * size : -size], out[-size:])]
                break
    return out


def _aligned(a: list, b: list, same_page: bool = False) -> list:
    """Align two sequences of nodes; what only one of them has becomes optional."""
    names = [n[0] for n in a], [n[0] for n in b]
    if names[0] == names[1]:
        return [_merged(x, y, same_page) for x, y in zip(a, b)]
    out = []
    for kind, a0, a1, b0, b1 in SequenceMatcher(None, *names, autojunk=False).get_opcodes():
        if kind == "equal":
            out += [_merged(x, y, same_page) for x, y in zip(a[a0:a1], b[b0:b1])]
        else:
            out += [[*n[:2], True, *n[3:]] for n in (*a[a0:a1], *b[b0:b1])]
    return _with_groups(out)


def merge_wrappers(wrappers: Iterator[list]) -> list:
    """The wrapper of all pages behind ``wrappers``."""
    merged = None
    for wrapper in wrappers:
        merged = wrapper if merged is None else _merged(merged, wrapper)
    return merged


def template_parts(wrapper: list) -> dict[str, list]:
    """What the wrapper assigns to the template: ``texts`` as [path, text] and ``links``, the paths of menus.

    Texts inside an article are never the template's: articles of one kind
    share standing phrases.
    """
    texts, links, varies = [], [], False
    enough = max(MIN_TEMPLATE_PAGES, MIN_TEMPLATE_SHARE * wrapper[1])
    queue = [(wrapper, "", False)]
    while queue:
        node, path, in_article = queue.pop()
        for child in node[4]:
            if child[0] != "#":
                queue.append((child, f"{path}/{child[0]}", in_article or child[0].split(".")[0] in ARTICLE_TAGS))
            elif child[4] is None:
                varies = True
                if child[3] and not in_article and child[6] > MAX_LINK_SHARE * child[5]:
                    links.append(path)
            elif child[1] >= enough and not in_article and not HEADING.search(path):
                texts.append([path, child[4]])
    # Where nothing varies, the pages are copies of each other and show no template.
    return {"texts": texts if varies else [], "links": links}


def main_text(source: str, texts: frozenset = frozenset(), links: frozenset = frozenset()) -> str:
    """The article of a page, a line per block, without the given parts of its host's template."""
    inside, outside = [], []

    def walk(element: Element, path: str, in_article: bool) -> None:
        stack = [(child, path, in_article) for child in reversed(element.children)]
        while stack:
            child, path, in_article = stack.pop()
            if isinstance(child, Text):
                if in_article:
                    inside.append(child)
                elif path not in links and (path, _short(child.text)) not in texts:
                    outside.append(child)
                continue
            within = in_article or child.name.split(".")[0] in ARTICLE_TAGS
            stack += [(c, f"{path}/{child.name}", within) for c in reversed(child.children)]

    walk(read_content(source), "", False)
    found = inside or [block for block in outside if block.link_chars <= MAX_LINK_SHARE * len(block.text)]
    return "\n".join(block.text for block in found)


def infer_templates(pages: DataFrame) -> DataFrame:
    """(``host``, ``template``) from all pages (``host``, ``html``) with a host; pages with the same content count once."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            rows = []
            for host, source in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
                wrapper = json.dumps(_as_wrapper(read_content(source)))
                digest = blake2b(f"{host} {wrapper}".encode(), digest_size=16).digest()
                if digest not in seen:
                    seen.add(digest)
                    rows.append((host, digest, wrapper))
            hosts, digests, found = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.string()), pa.array(digests, pa.binary()), pa.array(found, pa.string())], names=["host", "digest", "wrapper"]
            )

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, seen = TaskContext.get().partitionId(), {}, set()

        def flush() -> pa.RecordBatch:
            rows = [pa.array(list(held)), pa.array([part] * len(held), pa.int32()), pa.array([json.dumps(w) for w in held.values()])]
            held.clear()
            return pa.RecordBatch.from_arrays([rows[0].cast(pa.string()), rows[1], rows[2].cast(pa.string())], names=["host", "part", "wrapper"])

        for batch in batches:
            for host, digest, source in zip(*(batch[name].to_pylist() for name in ("host", "digest", "wrapper"))):
                if digest in seen:
                    continue
                seen.add(digest)
                wrapper = json.loads(source)
                held[host] = _merged(held[host], wrapper) if host in held else wrapper
                if len(held) > HELD_HOSTS:
                    yield flush()
        yield flush()

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        merged = merge_wrappers(map(json.loads, group.sort_values(["part", "wrapper"])["wrapper"]))
        return pd.DataFrame({"host": group["host"].iloc[:1], "part": group["part"].iloc[:1] // MERGED_AT_ONCE, "wrapper": json.dumps(merged)})

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [json.dumps(template_parts(json.loads(wrapper))) for wrapper in batch["wrapper"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["host"], pa.array(found, pa.string())], names=["host", "template"])

    schema = "host string, part int, wrapper string"
    # Copies meet by digest; each task has dropped its own before, so a large group of them is no burden.
    distinct = pages.where("host is not null and html is not null").mapInArrow(read, "host string, digest binary, wrapper string")
    wrappers = stored(distinct.repartition("digest").mapInArrow(infer, schema), "page-wrappers")
    parts = wrappers.agg(F.max("part")).first()[0] or 0
    while True:
        wrappers = stored(wrappers.groupBy("host", F.floor(F.col("part") / MERGED_AT_ONCE)).applyInPandas(merge, schema), "host-wrappers")
        parts //= MERGED_AT_ONCE
        if not parts:
            return stored(wrappers.mapInArrow(judge, "host string, template string"), "host-templates")


@lru_cache(maxsize=1000)
def _template(template: str | None) -> tuple[frozenset, frozenset]:
    parts = json.loads(template) if template else {"texts": [], "links": []}
    return frozenset(map(tuple, parts["texts"])), frozenset(parts["links"])


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: its id and url, ``text`` and ``n_chars``.

    Character references are decoded, white space within a block is one space,
    and blocks are lines. A page without text, or null, has an empty text.
    Pages whose url has no host are read without a wrapper.
    """
    rows = pages.select(
        F.col(f"`{id_col}`").alias("page"), F.col(f"`{url_col}`").alias("url"), F.col(f"`{html_col}`").alias("html"),
        F.lower(F.try_parse_url(F.col(f"`{url_col}`"), F.lit("HOST"))).alias("host"),
    )
    templates = infer_templates(rows.select("host", "html"))

    @F.arrow_udf("string")
    def extract(sources: pa.Array, templates: pa.Array) -> pa.Array:
        found = (main_text(source or "", *_template(template)) for source, template in zip(sources.to_pylist(), templates.to_pylist()))
        return pa.array(list(found), pa.string())

    read = rows.join(templates, "host", "left").withColumn("text", extract("html", "template"))
    return read.select(F.col("page").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars"))
