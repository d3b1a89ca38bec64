"""Extract the main text of a web page from the distribution of its text lines.

The markup is cut into lines, one for each block element.  A line weighs as many
characters as it has of running text.  Lines in a container that is named like page
furniture are left out, and lines outside the article weigh less, unless most of the
page's text is there.  The weights are summed over a sliding window of lines.
Where the sum surges from nothing to a passage's worth of text the main text begins,
where it dives back to nothing it ends, and all lines between are kept.  Links end a
text only if no sentence follows them.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.texts import map_texts

WINDOW_LINES = 3
BRIDGED_LINES = 12  # links and other lines without text that a text may hold
SURGE_CHARS = 80  # text in a window that makes a passage; less on pages that have less

MARKUP = re.compile(r"""
    <!--.*?(?:-->|\Z)
  | <(?P<raw>script|style|title|noscript|template|svg|math|iframe|object|textarea|select|button|canvas|audio|video)
      (?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
  | <(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
  | </?[a-z][^>]*+(?:>|\Z)
  | <[!?/][^>]*+(?:>|\Z)
""", re.VERBOSE | re.IGNORECASE | re.DOTALL)
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter output
    q rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
SPACES = frozenset(["br", "td", "th"])  # a gap inside the line
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
FURNITURE_TAGS = frozenset(["nav", "footer", "aside", "menu", "dialog", "head"])
# Elements whose names say what their content is; names of headings and paragraphs follow their own text.
CONTAINERS = frozenset("details div dl fieldset form ol section table ul".split())
# Words in class, id or role that hint at page furniture.
FURNITURE_WORDS = frozenset("""ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies disqus footer login masthead menu menubar modal nav navbar
    navigation newsletter notice pagination pager popup promo promoted promotion related replies respond search share
    sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
# An id made from a heading ("related-work") has other words too, beside these.
ID_WORDS = FURNITURE_WORDS | frozenset("area block bottom box container content left links list posts right section top wrapper".split())
NAMED = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)
WORDS = re.compile(r"[a-z]+")
SENTENCE = re.compile(r"""(?!.*(?:©|copyright|all rights reserved)).*[.!?:…]["'”»)]*\Z""", re.IGNORECASE | re.DOTALL)


@dataclass(eq=False)
class Hint:
    """An open element that is named like page furniture, and the running text in it."""

    level: int  # how many elements of its tag were open with it
    place: int  # in the stack of open hints
    before: int
    chars: int = -1


@dataclass
class Line:
    text: str
    weight: int
    in_article: bool = False
    hint: Hint | None = None


def is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is page furniture by its tag, or hidden.  An article's own header is part of the article."""
    if tag in FURNITURE_TAGS or tag == "header" and not in_article:
        return True
    return tag not in ("html", "body", "article", "main") and HIDDEN.search(attributes or "") is not None


def is_named_furniture(tag: str, attributes: str) -> bool:
    if tag not in CONTAINERS:
        return False
    for attribute, value in NAMED.findall(attributes or ""):
        words = set(WORDS.findall(value.lower()))
        if words & FURNITURE_WORDS and (attribute.lower() != "id" or words <= ID_WORDS):
            return True
    return tag == "form"


def page_lines(page: str) -> list[Line]:
    """The page's text lines in order, with their weights; those in furniture tags are left out.

    The text of links weighs nothing outside an article.
    """
    lines: list[Line] = []
    parts: list[str] = []
    weight = total = at = articles = links = 0
    skipped, depth, next_same = "", 0, -1  # the furniture element that is open, and how many of its name are
    opened: dict[str, int] = {}
    hints: list[Hint] = []
    hints_of: dict[str, list[Hint]] = {}

    def flush() -> None:
        nonlocal weight, total
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            lines.append(Line(text, weight, articles > 0, hints[-1] if hints else None))
            total += weight
        parts.clear()
        weight = 0

    def add(text: str) -> None:
        nonlocal weight
        if text and not skipped:
            parts.append(text)
            if articles or not links:
                weight += len(text.strip())

    def close_hints(place: int) -> None:
        for hint in hints[place:]:
            hint.chars = total - hint.before
        del hints[place:]

    for mark in MARKUP.finditer(page):
        add(page[at:mark.start()])
        at = mark.end()
        tag = (mark["tag"] or "").lower()
        if not tag:
            continue
        closing, attributes = bool(mark["close"]), mark["attributes"]
        if tag == "a":
            links = 0 if closing else 1
        if tag in SPACES:
            parts.append(" ")
        elif tag not in INLINE:
            flush()
        if skipped:
            if tag == skipped:
                depth += -1 if closing else 1
            elif not closing and tag in ("main", "article", "body") and not articles:
                # Furniture that is never closed ends where the main part begins.
                if next_same < at:
                    same = re.compile(rf"<(/?){re.escape(skipped)}[\s>]", re.IGNORECASE).search(page, at)
                    next_same = same.start() if same else len(page)
                if page[next_same:next_same + 2] != "</":
                    depth = 0
            if depth:
                continue
            skipped = ""
            if closing:
                continue
        if closing:
            opened[tag] = max(0, opened.get(tag, 0) - 1)
            of_tag = hints_of.get(tag, [])
            while of_tag and (of_tag[-1].chars >= 0 or of_tag[-1].level > opened[tag]):
                hint = of_tag.pop()
                if hint.chars < 0:
                    flush()
                    close_hints(hint.place)
            if tag in ("article", "main"):
                articles = max(0, articles - 1)
        elif tag not in VOID:
            if is_furniture(tag, attributes, articles > 0):
                flush()
                skipped, depth, next_same = tag, 1, -1
                continue
            opened[tag] = opened.get(tag, 0) + 1
            if is_named_furniture(tag, attributes):
                flush()
                hints.append(Hint(opened[tag], len(hints), total))
                hints_of.setdefault(tag, []).append(hints[-1])
            articles += tag in ("article", "main")
    add(page[at:])
    flush()
    close_hints(0)
    return weigh(lines, total)


def weigh(lines: list[Line], total: int) -> list[Line]:
    """Apply what names and tags say, where most of the page's text does not contradict.

    A few words never contradict a name, as long as there is other text.
    """
    has_article = 2 * sum(line.weight for line in lines if line.in_article) >= total
    out = []
    for line in lines:
        if line.hint is not None and (2 * line.hint.chars < total or line.hint.chars < min(SURGE_CHARS, total)):
            continue
        outside = has_article and not line.in_article
        out.append(Line(line.text, max(0, line.weight - SURGE_CHARS * outside)))
    return out


def main_lines(lines: list[Line]) -> list[str]:
    """The lines between each surge and the dive that follows it."""
    weights = [line.weight for line in lines]
    sums = [sum(weights[max(0, i - WINDOW_LINES + 1):i + 1]) for i in range(len(lines) + WINDOW_LINES)]
    surge = min(SURGE_CHARS, max(sums, default=0))
    kept: list[str] = []
    start = end = None
    for i, total in enumerate(sums):
        if total and start is None:
            start = i
        if not total and start is not None:
            # The window is empty again some lines after the last text.
            last = i - WINDOW_LINES + 1
            goes_on = end is not None and start - end <= BRIDGED_LINES and SENTENCE.match(lines[start].text)
            if goes_on or max(sums[start:i]) >= surge:
                kept += [line.text for line in lines[end if goes_on else start:last]]
                end = last
            start = None
    return kept


def main_text(page: str | None) -> str:
    """The main text, one line for each block; empty for a null page or one without text."""
    return "\n".join(main_lines(page_lines(page or "")))


def extract_pages(pages: DataFrame, keep: list[str], html_col: str = "html") -> DataFrame:
    """``keep`` columns and ``text``, the main text of every whole page."""
    return map_texts(pages, keep, html_col, "text string", lambda texts: [[main_text(t) for t in texts]])


def run_extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all pages, with its length in characters."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return extract_pages(pages, ["page_id", "url"]).withColumn("n_chars", F.char_length("text").cast("long"))
