"""Main text of web pages by wrappers inferred from pages of the same host.

Pages of one host come from a few templates. A wrapper describes them as a
union-free regular expression: elements in order, of which some are optional,
some repeat, and text slots in between. It is inferred step by step: the
wrapper so far is aligned with the next page, and every mismatch turns into an
optional element, a repeated group or a slot. Partitions do this for their own
pages first, so only small partial wrappers are shuffled.

The finished wrapper tells which slots belong to the article. They are looked
up by their path of open elements while a page is read once from end to end.
"""

from __future__ import annotations

import html
import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.staging import staged
from tablewright.sources.tables import read_table

# Elements that are part of a line of text rather than blocks of their own.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose end tag may be left out, and what ends them.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
# Elements that never hold article text.
BOILERPLATE = set("head nav footer aside form button select textarea menu dialog noscript iframe object template svg canvas audio video".split())
# Words in a class, id or role that mark such an element.
BOILERPLATE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disqus footer form gdpr login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo "
    "promoted related reply replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Elements and names that mark the article; page headers only count as such outside it.
ARTICLE = {"article", "main"}
ARTICLE_NAMES = set("article articlebody entry main post story".split())
HEADERS = {"header"}
# Elements whose names tell about the page as a whole.
PAGE = {"html", "body"}

# Elements nested deeper count as part of the one around them, as in browsers.
DEEPEST = 150

TEXT = "#"
# A line is template text if so many pages or more have the slot, and all have the
# line in it. In articles it may be so large a part of the text at most: pages that
# share more are near copies.
TEMPLATE_PAGES = 5
TEMPLATE_SHARE = 0.25

_markup = regex.compile(
    # A tag ends at the next "<" at the latest, so that broken ones are read once.
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style)\b.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*+(?:>|\Z)|"
    r"<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attributes>(?:[^<>\"']|\"[^\"]*+\"|'[^']*+')*+)>",
    regex.DOTALL | regex.IGNORECASE,
)
_names = regex.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", regex.IGNORECASE)
# Names that say what a layout has or lacks, not what the element is.
_layout_names = regex.compile(r"(?<![\w-])(?:has|no|with|without)[-_][\w-]+", regex.IGNORECASE)
_name_parts = regex.compile(r"[A-Z]?[a-z]+|[A-Z]+").findall


def element_label(tag: str, attributes: str) -> str:
    """The tag and the words of its class, id and role: ``div.side.menu``."""
    if "=" not in attributes:
        return tag
    words = [part.lower() for found in _names.findall(attributes) for part in _name_parts(_layout_names.sub("", "".join(found)))]
    return ".".join([tag, *dict.fromkeys(words)])


def page_blocks(page: str | None) -> Iterator[tuple[tuple[str, ...], str | None]]:
    """Blocks of a page in order: the labels of the open elements, and the
    text, or None where an element opens. Character references are decoded
    and white space becomes single spaces."""
    page, at = page or "", 0
    open_tags: list[str] = []
    labels: list[str] = []
    parts: list[str] = []
    too_deep: Counter[str] = Counter()

    def text() -> Iterator[tuple[tuple[str, ...], str | None]]:
        line = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if line:
            yield tuple(labels), line

    for match in _markup.finditer(page):
        parts.append(page[at : match.start()])
        at = match.end()
        tag = (match["tag"] or "").lower()
        if tag in ("br", "hr"):
            parts.append("\n")
        if not tag or tag in INLINE or tag in VOID:
            continue
        yield from text()
        if match["end"]:
            if too_deep[tag]:
                too_deep[tag] -= 1
            elif tag in open_tags:
                depth = len(open_tags) - open_tags[::-1].index(tag) - 1
                del open_tags[depth:], labels[depth:]
            continue
        if open_tags and (open_tags[-1] == "p" or tag in ENDED_BY.get(open_tags[-1], ())):
            open_tags.pop(), labels.pop()
        if len(open_tags) == DEEPEST:
            too_deep[tag] += 1
            continue
        open_tags.append(tag)
        labels.append(element_label(tag, match["attributes"]))
        yield tuple(labels), None
    parts.append(page[at:])
    yield from text()


@dataclass
class Part:
    """A part of a wrapper: an element, a text slot, or a repeated group."""

    label: str
    children: list[Part] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    texts: list[int] = field(default_factory=list)  # of a slot: what all pages have there
    pages: int = 1

    def expression(self) -> str:
        """The part as a regular expression over elements."""
        inner = " ".join(child.expression() for child in self.children)
        group = self.label.startswith("(")
        body = f"({inner})" if group else self.label if not inner else f"{self.label}[{inner}]"
        return body + ("*" if self.optional and self.repeated else "?" if self.optional else "+" if self.repeated else "")


def _common(one: list[int], other: list[int]) -> list[int]:
    return sorted(set(one) & set(other))


def _either(one: list[int], other: list[int]) -> list[int]:
    return sorted(set(one) | set(other))


def _merge(one: Part, other: Part, texts: Callable = _common) -> Part:
    """One part for two that have the same label."""
    return Part(one.label, align(one.children, other.children, texts), one.optional or other.optional, one.repeated or other.repeated, texts(one.texts, other.texts), one.pages + other.pages)


def _again(one: Part, other: Part) -> Part:
    """One repeated part for two neighbours on the same page."""
    found = _merge(one, other, _either)
    found.repeated, found.pages = True, max(one.pages, other.pages)
    return found


def fold(parts: list[Part]) -> list[Part]:
    """Turn neighbours with the same labels into repeated parts and groups."""
    folded: list[Part] = []
    for part in parts:
        folded.append(part)
        if len(folded) > 1 and folded[-2].label == part.label:
            folded[-2:] = [_again(*folded[-2:])]
        for width in (2, 3):
            first, second = folded[-2 * width : -width], folded[-width:]
            if len(first) == width and [p.label for p in first] == [p.label for p in second]:
                folded[-2 * width :] = [Part(f"({' '.join(p.label for p in first)})", list(map(_again, first, second)), repeated=True)]
            elif len(folded) > width and folded[-width - 1].label == f"({' '.join(p.label for p in second)})":
                group = folded[-width - 1]
                group.children = list(map(_again, group.children, second))
                del folded[-width:]
    return folded


def _grouped(parts: list[Part], groups: list[Part]) -> list[Part]:
    """``parts`` with single occurrences of ``groups`` as groups."""
    labels = {tuple(child.label for child in group.children): group.label for group in groups}
    widths, found, at = sorted({len(group) for group in labels}, reverse=True), [], 0
    while at < len(parts):
        for width in widths:
            own = parts[at : at + width]
            label = labels.get(tuple(part.label for part in own))
            if label:
                found.append(Part(label, own))
                at += width
                break
        else:
            found.append(parts[at])
            at += 1
    return found


def common_places(one: list[str], other: list[str]) -> list[tuple[int, int]]:
    """Places of equal labels in two sequences, rising in both.

    The n-th occurrence of a label belongs to the n-th in the other sequence, and
    the longest rising run of these pairs is kept, in nearly linear time.
    """
    places: dict[tuple[str, int], int] = {}
    seen: Counter[str] = Counter()
    for j, label in enumerate(other):
        places[label, seen[label]] = j
        seen[label] += 1
    seen.clear()
    pairs, tails, ends, before = [], [], [], []
    for i, label in enumerate(one):
        j = places.get((label, seen[label]))
        seen[label] += 1
        if j is None:
            continue
        length = bisect_left(tails, j)
        before.append(ends[length - 1] if length else -1)
        tails[length : length + 1], ends[length : length + 1] = [j], [len(pairs)]
        pairs.append((i, j))
    run, at = [], ends[-1] if ends else -1
    while at >= 0:
        run.append(pairs[at])
        at = before[at]
    return run[::-1]


def align(one: list[Part], other: list[Part], texts: Callable = _common) -> list[Part]:
    """Merge two sequences along labels that they have in common, in order.
    What only one of them has becomes optional. ``texts`` merges the lines of
    slots: those in common between pages, all within a page."""
    groups = {part.label: part for part in [*one, *other] if part.label.startswith("(")}
    if groups:
        one, other = _grouped(one, list(groups.values())), _grouped(other, list(groups.values()))
    merged, i, j = [], 0, 0
    for next_i, next_j in [*common_places([part.label for part in one], [part.label for part in other]), (len(one), len(other))]:
        for part in [*one[i:next_i], *other[j:next_j]]:
            part.optional = True
            merged.append(part)
        if next_i < len(one):
            merged.append(_merge(one[next_i], other[next_j], texts))
        i, j = next_i + 1, next_j + 1
    return fold(merged)


def line_hash(path: str, line: str) -> int:
    return xxhash.xxh3_64_intdigest(f"{path}\n{line}".encode("utf-8", "replace")) >> 1


def page_wrapper(page: str | None) -> list[Part]:
    """The wrapper of a single page: its elements with repetitions folded."""
    root = Part("")
    stack = [root]
    for labels, line in page_blocks(page):
        if line is None:
            del stack[len(labels) :]
            stack.append(Part(labels[-1]))
            stack[-2].children.append(stack[-1])
        else:
            del stack[len(labels) + 1 :]
            stack[-1].children.append(Part(TEXT, texts=[line_hash("/".join(labels), line)]))

    def folded(part: Part) -> Part:
        part.children = fold([folded(child) for child in part.children])
        return part

    return folded(root).children


def template_lines(wrapper: list[Part]) -> list[int]:
    """Hashes of the lines that all pages of a host have in one slot."""
    found, left = [], list(wrapper)
    while left:
        part = left.pop()
        left += part.children
        if part.pages >= TEMPLATE_PAGES:
            found += part.texts
    return found


def article_paths(wrapper: list[Part]) -> list[list[str]]:
    """Paths of the text slots that can belong to the article, in four lists.

    First the slots in articles, then those elsewhere in the main part. Third
    the slots of articles in an element named like boilerplate: a layout around
    the article, or a box of teasers. Last all slots outside of these. None are
    in menus, adverts and other boilerplate.

    Names never hide a whole page, its main part or an outermost article.
    """
    slots: dict[str, int] = {}

    def walk(parts: list[Part], path: tuple[str, ...], inside: str, framed: bool, hidden: bool) -> None:
        for part in parts:
            if part.label == TEXT:
                if not hidden:
                    slots["/".join(path)] = 3 if not inside else 2 if framed else int(inside == "main")
                continue
            if part.label.startswith("("):
                walk(part.children, path, inside, framed, hidden)
                continue
            tag, *names = part.label.split(".")
            if tag in BOILERPLATE or tag in HEADERS and not inside:
                continue
            if tag in PAGE:
                names = []
            marks = ARTICLE.intersection([tag, *names]) or ARTICLE_NAMES.intersection(names)
            below = inside if inside == "article" or not marks else "main" if marks == {"main"} else "article"
            named = BOILERPLATE_NAMES.intersection(names) or "header" in names and not inside
            if named and (tag not in ARTICLE or inside == "article"):
                if inside != "article":
                    walk(part.children, (*path, part.label), inside, True, True)
                continue
            walk(part.children, (*path, part.label), below, framed, hidden and not marks)

    walk(wrapper, (), "", False, False)
    return [[path for path, kind in slots.items() if kind == number] for number in range(4)]


def article_text(page: str | None, paths: list[list[str]], template: Iterable[int] = ()) -> str:
    """The text of a page in those of the ``article_paths`` that it uses, without
    the ``template_lines`` of its host.

    Articles in a frame count where the page has no other and they are longer
    than the rest of its main part; unmarked text where there is nothing else,
    or only a frame with less text.
    """
    kind, template = {path: number for number, same in enumerate(paths) for path in same}, set(template)
    found = []
    for labels, line in page_blocks(page):
        path = "/".join(labels) if line is not None else None
        if path in kind:
            found.append((kind[path], line, bool(template) and line_hash(path, line) in template))
    found = [block for block in found if block[0] < 3 or not block[2]] or found
    article, main, framed, other = (sum(len(line) for number, line, _ in found if number == wanted) for wanted in range(4))
    kept = (0, 1) if article or main > framed else (1, 2) if main or framed >= other else (3,)
    lines = [(line, fixed) for number, line, fixed in found if number in kept]
    if sum(len(line) for line, fixed in lines if fixed) <= TEMPLATE_SHARE * sum(len(line) for line, _ in lines):
        lines = [(line, fixed) for line, fixed in lines if not fixed]
    return "\n".join(line for line, _ in lines)


def _dump(wrapper: list[Part]) -> str:
    return json.dumps(wrapper, default=lambda part: list(vars(part).values()))


def _load(stored: str) -> list[Part]:
    read = lambda values: Part(values[0], [read(child) for child in values[1]], *values[2:])
    return [read(values) for values in json.loads(stored)]


def _partial_wrappers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One wrapper per host for the pages of a partition."""
    wrappers: dict[str, list[Part]] = {}
    for batch in batches:
        for host, page in zip(batch["host"], batch["html"]):
            found = page_wrapper(page)
            wrappers[host] = align(wrappers[host], found) if host in wrappers else found
    yield pd.DataFrame({"host": list(wrappers), "wrapper": list(map(_dump, wrappers.values()))}, dtype=object)


def _merged(rows: pd.DataFrame) -> list[Part]:
    first, *others = map(_load, sorted(rows["wrapper"]))
    for other in others:
        first = align(first, other)
    return first


def _partial_host_wrapper(rows: pd.DataFrame) -> pd.DataFrame:
    """One wrapper for some of those that partitions found for a host."""
    return pd.DataFrame({"host": rows["host"].iloc[:1], "wrapper": [_dump(_merged(rows))]})


def _host_wrapper(rows: pd.DataFrame) -> pd.DataFrame:
    """The wrapper of all pages of a host, and what to keep of them."""
    found = _merged(rows)
    return pd.DataFrame({"host": rows["host"].iloc[:1], "expression": [" ".join(part.expression() for part in found)], "paths": [article_paths(found)], "template": [template_lines(found)]})


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [article_text(*page) for page in zip(batch["html"], batch["paths"], batch["template"])]
        yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts})


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(host, expression, paths, template) for ``pages`` (host, html): the wrapper
    of each host as a regular expression, its ``article_paths`` and its
    ``template_lines``.

    A host's partial wrappers are merged in two steps, so that no task gets those
    of all partitions."""
    partial = pages.mapInPandas(_partial_wrappers, "host string, wrapper string").withColumn("part", F.floor(F.sqrt(F.spark_partition_id())))
    partial = partial.groupBy("host", "part").applyInPandas(_partial_host_wrapper, "host string, wrapper string")
    return partial.groupBy("host").applyInPandas(_host_wrapper, "host string, expression string, paths array<array<string>>, template array<long>")


def extract_texts(pages: DataFrame) -> DataFrame:
    """Main text of ``pages`` (page_id, url, html), one row per input row.

    ``text`` has the blocks of the article in page order, one per line, and is
    empty for a null page or one without an article text; ``n_chars`` counts
    its code points. Pages without a host in their URL share one wrapper.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"), host.alias("host"))
    wrappers = staged(infer_wrappers(rows.select("host", "html")), "wrappers")
    joined = rows.join(wrappers.drop("expression"), "host").select("page_id", "url", "html", "paths", "template")
    return joined.mapInPandas(_extract, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all web pages."""
    return extract_texts(read_table(spark, data_dir, "pages"))
