"""Main text of web pages, found by scoring the containers of their paragraphs."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import load

# A comment, a tag with its attributes, or another declaration. What is never closed reaches to the end of the page.
# Nothing that has matched is given up again, so broken markup is read in one pass.
MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s>/]*+)"""
    r"""((?:[\s/]++|=?[^\s/>=]++(?:\s*+=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>"'][^\s>]*+)?+)?+|=)*+)(?:>|\Z)"""
    r"""|<(?:[!?]|/(?![a-zA-Z]))[^>]*+(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""(=?[^\s/>=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|([^\s>"'][^\s>]*+))?+)?+""")
NAMED = frozenset("id class role".split())

RAW = frozenset("script style textarea title noscript template iframe".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
FIELDS = frozenset("input select textarea button".split())
# Elements whose content never belongs to an article.
DROPPED = frozenset("head nav footer aside button select menu dialog svg canvas object video audio".split()) | RAW
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
PARAGRAPHS = frozenset("p pre blockquote td li dd h1 h2 h3 h4 h5 h6".split())
# Whole names in a class, id or role that mark page furniture. Names that only contain such a word,
# like has-sidebar or post-header, often belong to the article.
PARTS = (r"(?:[_-](?:area|articles?|bar|box|buttons?|container|form|icons?|inner|left|links?|list|menu|posts?|right|section|signup"
         r"|widget|wrap(?:per)?))*")
FURNITURE = re.compile(
    r"(?:(?:site|page|global|main|primary|secondary)[_-](?:footer|menu|nav\w*|sidebar)|site[_-]header"
    r"|ads?(?:[_-]?(?:banner|block|frame|label|placement|slot|space|unit|zone))*|adsbygoogle"
    r"|advert\w*|banner|breadcrumbs?|complementary|contentinfo|(?:cookies?|consent)(?:[_-](?:banner|notice|popup))?"
    r"|footer|header|login|masthead|menu|modal|nav\w*|newsletter|notice|pagination|popup|promo\w*|search|share|sharing|sidebar|social"
    r"|sponsor\w*|subscribe|toolbar|widget)" + PARTS, re.I)
# These follow an article; they may be longer than it and hold articles of their own.
FOLLOWING = re.compile(
    r"(?:(?:article|blog|entry|guest|page|post|reader|story|user|visitor)[_-])?(?:comments?|disqus|related|repl(?:y|ies)|respond)" + PARTS, re.I)
LONGEST_NAME = 80  # characters of a class or id that can be one of these
FIELD_TEXT = 40  # characters around each field of a form that is wrapped around a page; one to fill in has fewer


@dataclass(eq=False, slots=True)
class Node:
    """An element with its direct text blocks and children in page order."""

    tag: str
    parent: Node | None
    dropped: bool = False
    furniture: bool = False  # by its name; dropped unless it holds the page's own text
    around: Node | None = None  # the outermost article below the innermost main, else that main
    parts: list = field(default_factory=list)  # text, link text as (text,), or Node
    score: float = 0.0
    length: int = 0
    linked: int = 0
    prose: int = 0  # characters outside links
    article: int = 0  # the same of the longest article inside
    fields: int = 0  # to fill in


def parse(page: str) -> Node:
    """Build the tree of ``page``; elements left open are closed where their parent ends."""
    root = node = Node("html", None)
    open_: Counter[str] = Counter()
    links, at = 0, 0

    def close(tag: str) -> Node:
        """Close up to the innermost open ``tag``; returns what is around it."""
        inner = node
        while inner.tag != tag:
            open_[inner.tag] -= 1
            inner = inner.parent
        open_[tag] -= 1
        return inner.parent

    while True:
        found = MARKUP.search(page, at)
        text = page[at : found.start() if found else len(page)]
        if text and not node.dropped:
            text = html.unescape(text)
            node.parts.append((text,) if links else text)
        if not found:
            _drop_furniture(root)
            return root
        at = found.end()
        closing, tag = found[1], (found[2] or "").lower()
        if not tag:
            continue
        if tag in FIELDS and not closing:
            node.fields += "hidden" not in found[3]
        if tag in RAW and not closing:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*+>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag in ("br", "img"):
            if not node.dropped:
                node.parts.append(" ")
        elif tag == "a":
            links = 0 if closing else 1
        elif tag in BLOCKS or tag in DROPPED:
            links = 0 if tag in BLOCKS else links
            if closing:
                if open_[tag]:  # a stray end tag closes nothing
                    node = close(tag)
                continue
            if tag in BLOCKS and node.tag == "p":
                node = close("p")  # a paragraph ends where the next block starts
            if node.tag == tag in ("li", "dt", "dd", "td", "th", "tr"):
                node = close(tag)
            child = _child(node, tag, found[3])
            if tag not in VOID:
                node = child
                open_[tag] += 1


def _child(parent: Node, tag: str, attributes: str) -> Node:
    dropped = parent.dropped or tag in DROPPED or (tag == "header" and not parent.around)
    furniture = tag == "form"
    if attributes and not dropped and tag not in ("body", "article", "main"):
        for name, *values in ATTRIBUTE.findall(attributes):
            name, value = name.lower(), "".join(values)
            names = [n for n in value.split() if len(n) <= LONGEST_NAME] if name in NAMED else []
            hidden = name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and "display:none" in value.replace(" ", "")
            dropped = dropped or hidden or any(map(FOLLOWING.fullmatch, names))
            furniture = furniture or any(FURNITURE.fullmatch(n) and not (n.lower() == "header" and parent.around) for n in names)
    child = Node(tag, parent, dropped, furniture, parent.around)
    if tag == "main" or tag == "article" and (not parent.around or parent.around.tag == "main"):
        child.around = child
    parent.parts.append(child)
    return child


def _drop_furniture(root: Node) -> None:
    """Drop the elements named as furniture, except those around the page's main article or most of its text."""
    order = [root]
    for node in order:
        order += _children(node)
    for node in reversed(order):
        if node.tag in PARAGRAPHS or node.tag == "div":
            node.prose += sum(len(part.strip()) for part in node.parts if isinstance(part, str))
        if node.tag == "article" or node.tag == "main" and not node.article:
            node.article = node.prose
        if node.parent:
            node.parent.prose += node.prose
            node.parent.article = max(node.parent.article, node.article)
            node.parent.fields += node.fields
    for node in order:
        if node.furniture:
            main = node.article == root.article and 4 * node.article > root.prose
            most = 4 * node.prose > 3 * root.prose and (node.tag != "form" or node.prose >= FIELD_TEXT * node.fields)
            node.dropped = not (main or most)


def _score(root: Node) -> list[Node]:
    """Pass every paragraph's points to its ancestors; returns the containers that have any."""
    order, found = [root], []
    for node in order:  # grows while it is read, so that deep pages need no recursion
        order += _children(node)
    for node in reversed(order):
        own = "".join(part if isinstance(part, str) else part[0] for part in node.parts if not isinstance(part, Node))
        own_length = len(own.strip())
        node.length += own_length
        node.linked += sum(len(part[0].strip()) for part in node.parts if isinstance(part, tuple))
        if node.parent:
            node.parent.length += node.length
            node.parent.linked += node.linked
        if own_length and (node.tag in PARAGRAPHS or node.tag == "div"):
            points = 1 + own.count(",") + min(own_length / 100, 3)
            ancestor, share = node.parent or node, 1.0
            while ancestor and share > 0.1:
                ancestor.score += points * share
                ancestor, share = ancestor.parent, share / 2
    for node in order:
        if node.score:
            node.score *= 1 - node.linked / max(node.length, 1)
            node.score *= 2 if node.tag in ("article", "main") else 1
            found.append(node)
    return found


def _blocks(node: Node) -> Iterator[str]:
    """Text blocks below ``node`` in page order, white space turned into single spaces."""
    stack, text = [iter(node.parts)], []
    while stack:
        part = next(stack[-1], None)
        if isinstance(part, str):
            text.append(part)
        elif isinstance(part, tuple):
            text.append(part[0])
        elif part is None or not part.dropped:  # a block starts or ends here
            if block := " ".join("".join(text).split()):
                yield block
            text = []
            if part is None:
                stack.pop()
            else:
                stack.append(iter(part.parts))


def _belongs(node: Node, tags: frozenset[str]) -> bool:
    """Whether a sibling of the best container is one of ``tags`` and mostly text of its own."""
    return node.tag in tags and node.linked < 0.25 * max(node.length, 1)


def _with_siblings(best: Node) -> list[Node]:
    """The article around the best-scored container, with the siblings that belong to it, in page order."""
    top = best.around or best
    if top.tag == "main" or not top.parent or top.tag == "body":
        return [top]
    if top.tag != "article":
        least = max(2.0, 0.2 * best.score)
        tags = PARAGRAPHS | {"section", "article"}
        return [node for node in _children(top.parent) if node is top or node.score >= least or _belongs(node, tags)]
    # Beside an article stand further ones; within a main element its headline, lead and notes do as well.
    main = top.parent.around
    kept, tags = [top], BLOCKS if main else frozenset(["article"])
    while True:
        parent = top.parent
        kept = [x for node in _children(parent) for x in (kept if node is top else [node] if _belongs(node, tags) else [])]
        if parent is main or not main:
            return kept
        top = parent


def _children(node: Node) -> list[Node]:
    return [part for part in node.parts if isinstance(part, Node) and not part.dropped]


def main_text(page: str | None) -> str:
    """The main text of a page: the article or main element around the best-scored container, and its siblings.

    Without such an element it is the container and the siblings that belong with it. Blocks are joined by
    line feeds. A form or an element named as furniture counts as text if most of the page is in it. A page that
    is null, empty or without text gives an empty text.
    """
    root = parse(page or "")
    scored = _score(root)
    if not scored:
        return "\n".join(_blocks(root))
    best = max(scored, key=lambda node: node.score)
    return "\n".join(block for node in _with_siblings(best) for block in _blocks(node))


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` (``page_id``, ``url``, ``html``) with the main ``text`` in place of the markup.

    Every row gives one row, also repeated ones and those with null ids; further columns are left out.
    """
    rows = pages.select("page_id", "url", "html")
    schema = rows.drop("html").schema.add("text", "string")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = pa.array([main_text(page) for page in part.column("html").to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns[:2], texts], names=["page_id", "url", "text"])

    return rows.mapInArrow(extract, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_text(load(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
