"""Main text of web pages by the distribution of text over their lines.

The page is read as a tree of elements, and every block becomes a line.
Menus, adverts and other furniture are left out by their element or by the
names they carry, unless the main text stands inside them.  Furniture without
such names shows in the lengths of its lines: where the main text runs, the
text outside links, summed over a window of neighbouring lines, surges above a
level set by the page's own sums.
"""

import re
from collections import Counter
from functools import lru_cache
from html import unescape

import pyarrow as pa

from tillroll.llm.batches import map_texts

# Elements whose tags end a line.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre search section summary table "
    "tbody td tfoot th thead title tr ul".split()
)
# Elements whose content is never shown as text; it ends at the first end tag.
RAW = set("script style title textarea noscript template iframe noframes xmp svg select object annotation".split())
# Elements that hold no main text.
FURNITURE = set("nav header footer aside form menu search button dialog".split())
# Words that name furniture.  A class, id or role counts if it has no others.
FURNITURE_WORDS = set(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter "
    "notice pagination paywall popup promo promoted related replies respond search share sharing sidebar signup "
    "skip social sponsor sponsored subscribe tags toolbar widget".split()
)
# Words that say where a piece of furniture is or what it is made of.
PLACE_WORDS = set(
    "area bar bottom box button buttons container form icons item items left link links list posts right section site "
    "slot top unit wrapper".split()
)
# Before the last ">" of a page every "<" with a letter begins a tag that ends, so none is looked at twice.
TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""", re.S
)
MARKS = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?<![\w-])(?:hidden(?![\w-])|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)
EMPTY_ELEMENTS = set("area base br col embed hr img input link meta source track wbr".split())
ARTICLES = ("article", "main")
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCKS = set("p h1 h2 h3 h4 h5 h6 pre blockquote address figcaption summary".split())
WINDOW_LINES = 3
# A window with this many characters outside links is text on any page.
MAX_LEVEL = 150

# Elements whose end tag may be left out: what ends them, and where the search for an open one stops.
CELLS = {"td", "th", "table", "caption"}
LISTS = {"ul", "ol", "menu", "dl"} | CELLS
IMPLIED_ENDS = {
    "li": ({"li"}, LISTS), "dd": ({"dd", "dt"}, LISTS), "dt": ({"dd", "dt"}, LISTS),
    "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}), "tr": ({"tr"}, {"table"}),
}
OPTIONAL_END = {"p", "li", "dd", "dt", "td", "th", "tr"}


@lru_cache(maxsize=256)
def end_tag(name):
    return re.compile(rf"</{re.escape(name)}(?![A-Za-z0-9-])", re.I)


@lru_cache(maxsize=4096)
def names_furniture(name):
    words = {w for w in re.split(r"[^a-z]+", name.lower()) if w}
    return bool(words & FURNITURE_WORDS) and words <= FURNITURE_WORDS | PLACE_WORDS


def furniture_mark(name, attributes):
    """What marks an element as furniture: ``"header"``, ``"other"``, or
    nothing."""
    if name in FURNITURE:
        return "header" if name == "header" else "other"
    if not attributes or name in ("html", "body", *ARTICLES):
        return ""
    names = [n for m in MARKS.finditer(attributes) for n in (m[1] or m[2] or m[3] or "").split() if names_furniture(n)]
    if HIDDEN.search(attributes) or not all("header" in n.lower() for n in names):
        return "other"
    return "header" if names else ""


class Page:
    """Elements of a page in the order of their start tags, and its pieces of
    text as ``(line, element, text)``.  Element 0 is the page itself."""

    def __init__(self, html):
        self.names, self.parents, self.marked, self.ended, self.pieces = [""], [0], [""], [True], []
        self.open, self.counts, self.line = [0], Counter(), 0
        at, last = 0, html.rfind(">") + 1
        while True:
            tag = TAG.search(html, at, last)
            if text := html[at:tag.start() if tag else len(html)]:
                self.pieces.append((self.line, self.open[-1], text))
            if not tag:
                return
            at = tag.end()
            if tag[0].startswith("<!--") and not tag[0].endswith("-->"):
                return
            closing, name = tag[1], (tag[2] or "").lower()
            if name in RAW and not closing:
                end = end_tag(name).search(html, at)
                at = end.start() if end else len(html)
            elif name == "br":
                self.pieces.append((self.line, self.open[-1], " "))
            elif name:
                self.line += name in BLOCKS
                if closing:
                    self.end(name)
                elif name not in EMPTY_ELEMENTS:
                    self.start(name, tag[3])
                elif name == "hr":
                    self.end_open({"p"}, CELLS)

    def start(self, name, attributes):
        if name in BLOCKS:
            self.end_open({"p"}, CELLS)
        if name in IMPLIED_ENDS:
            self.end_open(*IMPLIED_ENDS[name])
        self.parents.append(self.open[-1])
        self.open.append(len(self.names))
        self.names.append(name)
        self.counts[name] += 1
        self.marked.append(furniture_mark(name, attributes))
        self.ended.append(name in OPTIONAL_END)

    def end_open(self, names, limits):
        """End the innermost open element of ``names`` that is not outside one of ``limits``."""
        if any(self.counts[n] for n in names):
            for place in range(len(self.open) - 1, 0, -1):
                name = self.names[self.open[place]]
                if name in names:
                    return self.cut(place)
                if name in limits:
                    return None

    def end(self, name):
        """An end tag: ends the innermost element of its name.  One of an
        inline element has no effect outside the block it stands in."""
        if self.counts[name]:
            for place in range(len(self.open) - 1, 0, -1):
                found = self.names[self.open[place]]
                if found == name:
                    self.ended[self.open[place]] = True
                    return self.cut(place)
                if found in BLOCKS and name not in BLOCKS:
                    return None

    def cut(self, place):
        self.counts.subtract(self.names[e] for e in self.open[place:])
        del self.open[place:]

    def inside(self, *names):
        """For each element, whether it is or stands in one of ``names``."""
        found = []
        for name, parent in zip(self.names, self.parents):
            found.append(name in names or bool(found) and found[parent])
        return found

    def links(self):
        """For each element, whether it is or stands in a link.  Anchors that
        are never ended only mark a place."""
        found = []
        for name, parent, ended in zip(self.names, self.parents, self.ended):
            found.append(name == "a" and ended or bool(found) and found[parent])
        return found

    def text_holders(self):
        """The elements that hold the main text: those around the longest
        article, or, on a page that has none, around its title and most of
        its text."""
        sizes, holds = [0] * len(self.names), [{n} & {"h1", "p"} for n in self.names]
        for _, element, text in self.pieces:
            sizes[element] += len(text.strip())
        for e in range(len(sizes) - 1, 0, -1):
            sizes[self.parents[e]] += sizes[e]
            holds[self.parents[e]] |= holds[e]
        articles = [e for e, name in enumerate(self.names) if name in ARTICLES and sizes[e]]
        if not articles:
            # A form can be wrapped around a whole page, which need not have a title.
            around = lambda e: "h1" in holds[e] or self.names[e] == "form" and "p" in holds[e]
            return {e for e, size in enumerate(sizes) if 2 * size > sizes[0] and around(e)}
        holders, e = set(), max(articles, key=sizes.__getitem__)
        while e:
            holders.add(e)
            e = self.parents[e]
        return holders

    def furniture(self):
        """For each element, whether it is or stands in furniture.  In an
        article or section, headers hold titles.  An element that is never
        ended could take in the rest of the page, so it doesn't count."""
        if not any(self.marked):
            return [False] * len(self.marked)
        holders, sections, found = self.text_holders(), self.inside("section", *ARTICLES), []
        titled = [name in HEADINGS for name in self.names]
        for e in range(len(titled) - 1, 0, -1):
            titled[self.parents[e]] |= titled[e]
        for e, (name, parent) in enumerate(zip(self.names, self.parents)):
            title = self.marked[e] == "header" and sections[parent] and (name == "header" or titled[e])
            own = bool(self.marked[e]) and self.ended[e] and e not in holders and not title
            found.append(own or bool(found) and found[parent])
        return found


def page_lines(page):
    """``(text, size, element)`` of each line: its text, with character
    references decoded and white space made single, how much of it is outside
    links, and the block it stands in.  Furniture has no lines, so it can't
    part a text."""
    left_out, linked, lines = page.furniture(), page.links(), {}
    for line, element, text in page.pieces:
        if not left_out[element]:
            lines.setdefault(line, []).append((element, text))
    for parts in lines.values():
        text = " ".join(unescape("".join(t for _, t in parts)).split())
        if text:
            block = next(e for e, t in parts if t.strip())
            while block and page.names[block] not in BLOCKS:
                block = page.parents[block]
            yield text, sum(len(t.strip()) for e, t in parts if not linked[e]), block


def main_lines(page, window=WINDOW_LINES):
    """Lines of the main text.

    Lines side by side in one element stand or fall together, so short
    paragraphs stay.  They are main text if one of their windows reaches the
    level: half of the page's largest sum, or less on pages with long
    paragraphs.  Titles and whatever an article holds are main text too, and
    so is what stands between or belongs to the same element, such as lists,
    unless it is mostly links."""
    lines = list(page_lines(page))
    parts = {page.parents[e] for e, name in enumerate(page.names) if name in BLOCKS}

    def group(block):
        name = page.names[block]
        if name in TEXT_BLOCKS:
            return page.parents[block], "p"
        return (block, "p") if block in parts or name in ("td", "th") else (page.parents[block], name)

    groups = [group(block) for _, _, block in lines]
    sums = [
        sum(size for (_, size, _), other in zip(lines[i:i + window], groups[i:i + window]) if other == own)
        for i, own in enumerate(groups)
    ]
    if not any(sums):
        return [text for text, _, _ in lines]
    level = min(max(sums) / 2, MAX_LEVEL)
    surging = {own for own, total in zip(groups, sums) if total >= level}
    in_article, titles = page.inside(*ARTICLES), page.inside("h1")
    main = [own in surging or in_article[b] or titles[b] for own, (_, _, b) in zip(groups, lines)]
    first, last = main.index(True), len(main) - main[::-1].index(True)
    holders, held = {e for e, _ in surging if page.names[e] not in ("", "html", "body")}, []
    for e, parent in enumerate(page.parents):
        held.append(e in holders or bool(held) and held[parent])
    whole, plain = Counter(), Counter()
    for own, (text, size, _) in zip(groups, lines):
        whole[own] += len(text)
        plain[own] += size
    return [
        text for i, (text, _, block) in enumerate(lines)
        if main[i] or i >= first and (i < last or held[block]) and 2 * plain[groups[i]] >= whole[groups[i]]
    ]


def main_text(html, window=WINDOW_LINES):
    """Main text of a page, its blocks joined by an empty line."""
    return "\n\n".join(main_lines(Page(html), window))


def extract_pages(pages, key="page_id", html="html", window=WINDOW_LINES):
    """``key`` and ``text``, the main text of every page; empty where a page
    is null, empty or has no text outside its furniture."""
    compute = lambda texts: [pa.array([main_text(t, window) for t in texts], pa.string())]
    return map_texts(pages, key, html, compute, "text string")
