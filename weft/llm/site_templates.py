"""Main text of web pages: what a site repeats on its pages is removed, and so is what isn't the article.

Every element of a page is hashed with all it contains. Spark counts on how many pages of a host each
such subtree occurs. Subtrees that recur on many pages are the site's template and are deleted. Running text
must recur on most pages for that, as articles of a site may share quotes, licences or whole paragraphs.
Menus, adverts and the like that change from page to page are known by their element, role or class.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.session import Stager

#: A subtree is part of a template on so many pages of a host at least, and on this share of them.
LEAST_PAGES, LEAST_SHARE = 5, 0.02
#: The share for running text, and the characters outside links that make a block running text.
TEXT_SHARE, TEXT_CHARS = 0.5, 80

#: A quote opens a value only after an equals sign. What isn't closed reaches to the end, so no text is searched twice.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)(?:>|\Z)""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Elements without content, and elements whose content isn't markup.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe"}
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
ARTICLE = {"article", "main"}
#: Elements that hold prose; short ones count as running text too in articles and among running text.
PROSE = set("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol li dl dt dd table tbody thead tr td th caption figure figcaption".split())
PARAGRAPH = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "li", "dd"}
#: Elements, and names of a class, id or role, that mark what isn't the article.
ASIDE = set("nav footer aside form button select dialog menu object svg canvas audio video".split())
#: Names that a paragraph of the article may have too.
MILD_WORDS = "banner|complementary|search|notice|share|social|related"
ASIDE_WORDS = (
    "ads?|advert|advertisement|sponsored|promo|nav|navigation|menu|breadcrumbs?|sidebar|footer|contentinfo|"
    f"cookies?|consent|popup|modal|newsletter|subscribe|comments?|{MILD_WORDS}"
)


def whole_name(words: str) -> re.Pattern:
    """A name must match as a whole: "ad-slot" and "site-footer" do, "no-sidebar" and "tag-search" describe something else."""
    return re.compile(
        rf"(?:(?:site|page|main|top|post|article|reader|user)[-_]+)?(?:{words})(?:[-_]+(?:{ASIDE_WORDS}|slot|box|bar|block|area|unit|"
        "widget|form|list|items?|links?|buttons?|icons?|posts|articles|stories|section|container|wrapper|thread))*"
    )


ASIDE_NAME, MILD_NAME, COMMENT_NAME = whole_name(ASIDE_WORDS), whole_name(MILD_WORDS), whole_name("comments?")
#: A header is the site's outside the article and part of the story inside it.
HEADER_NAME = whole_name("header|masthead")


class Element:
    __slots__ = ("tag", "names", "parts", "text", "linked", "in_article", "nested", "story")

    def __init__(self, tag: str, names: str):
        self.tag, self.names = tag, names
        self.parts: list[str | Element] = []
        #: Characters outside and inside links.
        self.text = self.linked = 0
        self.in_article = tag in ARTICLE
        #: Characters in articles inside this element, and one more than the longest article in it has of its own.
        self.nested = self.story = 0


def parse(page: str) -> Element:
    """The page as a tree. A new block ends an open paragraph; an end tag ends all that is open inside it."""
    root = Element("", "")
    # The open elements, the depths of those that aren't inline, and how many of each tag are open.
    stack, blocks, open_tags, at = [root], [0], Counter(), 0

    def close(depth: int) -> None:
        open_tags.subtract(element.tag for element in stack[depth:])
        del stack[depth:]
        while blocks[-1] >= depth:
            blocks.pop()

    while match := TAG.search(page, at):
        if match.start() > at:
            stack[-1].parts.append(page[at : match.start()])
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if match[1]:
            if open_tags[tag] > 0:
                close(next(depth for depth in range(len(stack) - 1, 0, -1) if stack[depth].tag == tag))
            continue
        if tag not in INLINE:
            closes = {"p", tag} if tag in ("li", "p", "tr", "td", "th", "dt", "dd", "option") else {"p"}
            if stack[blocks[-1]].tag in closes:
                close(blocks[-1])
        element = Element(tag, " ".join(n.strip("\"'") for n in NAMES.findall(match[3])).lower())
        stack[-1].parts.append(element)
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID:
            if tag not in INLINE:
                blocks.append(len(stack))
            stack.append(element)
            open_tags[tag] += 1
    if at < len(page):
        stack[-1].parts.append(page[at:])
    return root


def subtree_hashes(root: Element) -> list[tuple[int, Element]]:
    """The hashes of all blocks with text, over their tag, names and content.

    Hashes of running text are odd, all others even.
    """
    found = []
    # A list of open elements instead of recursion, as pages may nest deeply. Each has the blocks found directly in it.
    open_ = [(root, iter(root.parts), xxhash.xxh64(), False, [])]
    while open_:
        node, parts, seen, in_link, blocks = open_[-1]
        part = next(parts, None)
        if isinstance(part, Element):
            part.in_article |= node.in_article
            open_.append((part, iter(part.parts), xxhash.xxh64(f"{part.tag}|{part.names}|"), in_link or part.tag == "a", []))
        elif part is not None:
            text = " ".join(part.split())
            seen.update(text)
            if in_link:
                node.linked += len(text)
            else:
                node.text += len(text)
        else:
            open_.pop()
            value = seen.intdigest() - 2**63
            outer = open_[-1] if open_ else None
            if node.tag in ARTICLE:
                node.story = max(node.story, node.text - node.nested + 1)
                node.nested = node.text
            if outer:
                outer[0].nested += node.nested
                outer[0].story = max(outer[0].story, node.story)
                outer[2].update(value.to_bytes(8, "little", signed=True))
                outer[0].text += node.text
                outer[0].linked += node.linked
            if outer and node.tag in INLINE:
                outer[4].extend(blocks)
                continue
            among_text = sum(block.text for _, block in blocks if block.tag in PROSE) >= TEXT_CHARS
            for own, block in blocks:
                prose = block.tag in ARTICLE or block.tag in PROSE and (among_text or block.in_article)
                running = block.text > block.linked and (block.text >= TEXT_CHARS or prose)
                found.append((own | 1 if running else own & ~1, block))
            if outer and node.tag not in ("html", "head", "body") and node.text + node.linked:
                outer[4].append((value, node))
    return found


def page_subtrees(page: str) -> tuple[tuple[int, int], set[int]]:
    """Two marks that near copies of a page share, and the hashes of its subtrees.

    The marks are its first and its longest paragraph of running text. One of them may be part of the template.
    """
    found = subtree_hashes(parse(page))
    prose = [(block.text, value) for value, block in found if value & 1 and block.tag in PARAGRAPH and block.text >= TEXT_CHARS]
    whole = xxhash.xxh64_intdigest(page) - 2**63
    return (prose[0][1], max(prose)[1]) if prose else (whole, whole), {value for value, _ in found}


def is_aside(element: Element, in_article: bool, root: Element) -> bool:
    """Whether an element isn't part of the article.

    Names say nothing about what holds the page's longest article, unless it is a comment, and mild ones
    nothing about a paragraph of running text. A form that holds the article is only a wrapper.
    """
    holds_story = root.story > 0 and element.story == root.story
    if element.tag == "form":
        return not (holds_story or 2 * element.text > root.text)
    if element.tag in ASIDE or element.tag == "head" or element.tag == "header" and not in_article:
        return True
    names = element.names.split()
    if element.tag in ("html", "body", "main"):
        return False
    if any(map(COMMENT_NAME.fullmatch, names)):
        return True
    if element.tag in ARTICLE or holds_story:
        return False
    if element.tag in PARAGRAPH and element.text >= TEXT_CHARS and element.text > element.linked:
        names = [name for name in names if not MILD_NAME.fullmatch(name)]
    return any(map(ASIDE_NAME.fullmatch, names)) or not in_article and any(map(HEADER_NAME.fullmatch, names))


def main_text(root: Element, templates: set[int]) -> str:
    """The text blocks of the page's articles, or of the rest where that holds more running text, joined by empty lines."""
    gone = {id(node) for value, node in subtree_hashes(root) if value in templates}
    texts: dict[bool, list[str]] = {True: [], False: []}
    blocks: dict[bool, list[str]] = {True: [], False: []}
    linked, running = {True: 0, False: 0}, {True: 0, False: 0}

    def end_block(tag: str):
        for inside, parts in texts.items():
            if block := " ".join(html.unescape("".join(parts)).split()):
                blocks[inside].append(block)
                own = len(block) - linked[inside]
                if own > linked[inside] and (own >= TEXT_CHARS or tag in PROSE):
                    running[inside] += own
            parts.clear()
            linked[inside] = 0

    # Each open element with the tag of the block that its text belongs to.
    open_ = [(root, iter(root.parts), False, False, "")]
    while open_:
        node, parts, inside, in_link, block = open_[-1]
        part = next(parts, None)
        if isinstance(part, str):
            texts[inside].append(part)
            if in_link:
                linked[inside] += len(" ".join(html.unescape(part).split()))
        elif part is None:
            open_.pop()
            if node.tag not in INLINE:
                end_block(block)
        elif part.tag == "br":
            texts[inside].append(" ")
        elif id(part) not in gone and not is_aside(part, inside, root):
            if part.tag not in INLINE:
                end_block(block)
            tag = block if part.tag in INLINE else part.tag
            open_.append((part, iter(part.parts), inside or part.tag in ARTICLE, in_link or part.tag == "a", tag))
    chosen = running[True] >= running[False]
    return "\n\n".join(blocks[chosen] or blocks[not chosen])


def site_templates(pages: DataFrame, page_html: str, host: F.Column) -> DataFrame:
    """``host`` and ``templates``, the hashes of the subtrees that recur on many different pages of it.

    A page has a limited number of subtrees, and a template is on a fixed share of the pages at least, so
    the list of a host stays short however many pages it has.
    """

    def subtrees(stream):
        for batch in stream:
            hosts, marks, firsts, values = [], [], [], []
            for name, page in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own, found = page_subtrees(page or "")
                found.add(0)
                for first, mark in zip((True, False), own, strict=True):
                    hosts += [name] * len(found)
                    marks += [mark] * len(found)
                    firsts += [first] * len(found)
                    values += found
            kinds = pa.string(), pa.int64(), pa.bool_(), pa.int64()
            columns = [pa.array(v, k) for v, k in zip((hosts, marks, firsts, values), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["host", "mark", "first", "subtree"])

    # Near copies count once. Subtree 0 stands for the page itself.
    seen = pages.select(host, page_html).mapInArrow(subtrees, "host string, mark bigint, first boolean, subtree bigint").distinct()
    counts = seen.groupBy("host", "subtree", "first").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_PAGES)
    counts = counts.groupBy("host", "subtree").agg(F.max("n").alias("n"))
    counts = Stager(pages.sparkSession)(counts)
    totals = counts.where("subtree = 0").select("host", F.col("n").alias("pages"))
    share = F.when(F.col("subtree") % 2 == 0, LEAST_SHARE).otherwise(TEXT_SHARE)
    shared = counts.where("subtree != 0").join(totals, "host").where(F.col("n") >= share * F.col("pages"))
    return shared.groupBy("host").agg(F.collect_list("subtree").alias("templates"))


def extract_text(pages: DataFrame, page_html: str = "html", url: str = "url") -> DataFrame:
    """``pages`` with the column ``main_text``, the text of the article alone.

    White space inside a block becomes one space; blocks are joined by an empty line. Null and empty pages
    give an empty text. Pages without url share one host. A column named ``main_text`` is replaced; all
    other columns and repeated rows stay.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), "^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    templates = Stager(pages.sparkSession)(site_templates(pages, page_html, host.alias("host")))
    templates = templates.select(F.col("host").alias("__host"), F.col("templates").alias("__templates"))

    def text(htmls: pa.Array, lists: pa.Array) -> pa.Array:
        known = zip(htmls.to_pylist(), lists.to_pylist(), strict=True)
        return pa.array([main_text(parse(page or ""), set(hashes or ())) for page, hashes in known], pa.string())

    text.__annotations__ = {"htmls": pa.Array, "lists": pa.Array, "return": pa.Array}
    joined = pages.withColumn("__host", host).join(templates, "__host", "left")
    extracted = F.arrow_udf(text, "string")(F.col(page_html).cast("string"), "__templates")
    return joined.withColumn("main_text", extracted).drop("__host", "__templates")
