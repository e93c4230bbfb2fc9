"""Main text of web pages by tag-path ratios.

A page is read into text blocks, each with its path of tags from the root. Text length and punctuation
are added up per path; both are divided by the number of blocks, smoothed over the paths of the same
section, and multiplied. Paths that reach a share of the page's best value are content. They choose the
sections that are kept whole, with their short blocks: each article among them, and the section with
most of the content. Sections that name themselves as something else (menus, forms, adverts, comments)
never are.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlake.llm.schemas import extended, sliced

# Elements without text of their own, or whose text isn't part of an article.
SKIPPED = set("""head title nav header footer aside form script style noscript template svg math canvas
button select textarea datalist iframe object embed audio video dialog menu""".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("""a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small
span strike strong sub sup time tt u var wbr""".split())
ARTICLES = {"article", "main"}
SECTIONS = set("html body main article section div td".split())
# Words in an element's class, id or role that mark it as something other than the article, and words that
# may stand beside them: "share-buttons" is marked, "share-price" isn't, and "with-sidebar" describes a layout.
OTHER = set("""ad ads banner replies reply respond responses disqus cookie cookies consent gdpr notice notices alert alerts popup modal
overlay sidebar aside complementary menu nav navbar navigation masthead footer contentinfo social share sharing newsletter
subscribe signup login search related recommended pagination pager toolbar""".split())
OTHER_STARTS = ("advert", "breadcrumb", "comment", "promo", "sponsor", "widget")
BESIDE = set("""article articles area bar block blog body bottom box buttons button col container entry footer form global group icons inner
item items left links list main outer page panel post posts primary reader readers right row secondary section site thread top
user users wrap wrapper""".split())
SITE_HEADER = BESIDE - set("article articles blog body entry post posts section".split())
PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")
CLOSES = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"}, "th": {"table"}, "option": {"select"}}
LEAST = 0.2  # share of the best value that content reaches


def marked_other(names: str) -> bool:
    """True when one of the names consists of words for something else than the article."""
    for name in names.lower().split():
        words = [w for w in re.split("[-_]+", name) if len(w) > 1 and not w.isdigit()]
        other = [w in OTHER or w.startswith(OTHER_STARTS) for w in words]
        if any(other) and all(o or w in BESIDE for o, w in zip(other, words)):
            return True
        if "header" in words and all(w == "header" or w in SITE_HEADER for w in words):
            return True
    return False


class _Blocks(HTMLParser):
    """Text blocks of a page in page order, with their paths and how many elements around them are
    marked as something else by name. Only an article inside such elements has blocks there.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # Tag, why its text is skipped if it is, marked elements up to it, and its label in paths.
        self.open: list[tuple[str, str, int, str]] = []
        self.text: list[str] = []
        self.blocks: list[tuple[tuple[str, ...], str, int]] = []

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            self.text.append(" " if tag == "br" else "")
            if tag == "hr":
                self.end_block()
            return
        if tag not in INLINE:
            self.end_block()
            self._close_implied(tag)
        inside_article = any(t in ARTICLES for t, *_ in self.open)
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        # Within an article, headers hold its title.
        marked = marked_other(re.sub("header", "", names, flags=re.I) if inside_article else names)
        _, skipped, marks, _ = self.open[-1] if self.open else ("", "", 0, "")
        if tag in ARTICLES:
            skipped = "" if skipped == "name" and not marked else skipped
        elif tag == "header" and not marked and (inside_article or any(t not in ("html", "body") for t, *_ in self.open)):
            pass  # the title of a section; a site's own header stands at the top or outside the content
        elif tag in SKIPPED:
            skipped = "tag"
        elif marked and tag not in ("html", "body"):
            skipped, marks = skipped or "name", marks + 1
        label = f"{tag} {names}".strip() if tag in SECTIONS else tag
        self.open.append((tag, skipped, marks, label))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        if tag not in INLINE:
            self.end_block()
        if at is not None:
            del self.open[at:]

    def handle_data(self, data):
        if not (self.open and self.open[-1][1]):
            self.text.append(data)

    def _close_implied(self, tag):
        """A block ends an open paragraph; a list item, cell or row ends the one before it."""
        stops = CLOSES.get(tag, SECTIONS)
        for i in range(len(self.open) - 1, -1, -1):
            name = self.open[i][0]
            if name == "p" or (tag in CLOSES and name == tag):
                del self.open[i:]
                return
            if name in stops:
                return

    def end_block(self):
        text = " ".join("".join(self.text).split())
        if text:
            around = [(label, marks) for t, _, marks, label in self.open if t not in INLINE]
            self.blocks.append((tuple(label for label, _ in around), text, around[-1][1] if around else 0))
        self.text = []


def _article(path: tuple[str, ...]) -> tuple[str, ...] | None:
    """The path of the outermost article around a block."""
    return next((path[: i + 1] for i, t in enumerate(path) if t.split()[0] in ARTICLES), None)


def _own(blocks: list[tuple[tuple[str, ...], str, int]]) -> list[tuple[tuple[str, ...], str]]:
    """The blocks without articles in more marked elements than the page's own: comments and teasers."""
    chars = defaultdict(int)
    for path, text, marks in blocks:
        if _article(path):
            chars[marks] += len(text)
    least = min((m for m, n in chars.items() if n >= LEAST * max(chars.values())), default=0)
    return [(path, text) for path, text, marks in blocks if marks <= least]


def _centre(content: dict[tuple[str, ...], int]) -> tuple[str, ...]:
    """The innermost section with more than half of the content, given as characters per path.

    A table cell counts as a section only when it has blocks inside, as in pages laid out by tables.
    """
    half, paths, depth, end = sum(content.values()) / 2, list(content), 0, 0
    while True:
        below = defaultdict(int)
        for path in paths:
            if len(path) > depth:
                below[path[depth]] += content[path]
        label = max(below, key=below.get, default=None)
        if label is None or below[label] <= half:
            return paths[0][:end] if paths else ()
        paths, depth = [p for p in paths if p[depth: depth + 1] == (label,)], depth + 1
        tag = label.split()[0]
        if tag in SECTIONS and (tag != "td" or any(len(p) > depth for p in paths)):
            end = depth


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by an empty line; empty when there is none."""
    parser, html = _Blocks(), html or ""
    last = html.rfind("<")
    if last >= 0 and ">" not in html[last:] and html[last + 1: last + 2].strip(" \t\n0123456789="):
        html = html[:last]  # the page was cut inside a tag
    parser.feed(html)
    parser.close()
    parser.end_block()
    blocks = _own(parser.blocks)
    paths: dict[tuple[str, ...], int] = {}
    place = [paths.setdefault(path, len(paths)) for path, _ in blocks]
    chars, marks, count = ([0] * len(paths) for _ in range(3))
    for at, (_, text) in zip(place, blocks):
        chars[at] += len(text)
        marks[at] += len(PUNCTUATION.findall(text))
        count[at] += 1
    article = [_article(p) for p in paths]
    names: dict[tuple[str, ...], int] = {}
    section = [names.setdefault(top or p[: max((i + 1 for i, t in enumerate(p) if t.split()[0] in SECTIONS), default=0)], len(names))
               for p, top in zip(paths, article)]

    def ratios(total: list[int]) -> list[float]:
        """Each path's own ratio, averaged with that of all paths in its section."""
        sums = [[0, 0] for _ in names]
        for at, near in enumerate(section):
            sums[near][0] += total[at]
            sums[near][1] += count[at]
        return [(total[at] / count[at] + sums[near][0] / sums[near][1]) / 2 for at, near in enumerate(section)]

    value = [c * (1 + m) * (4 if top else 1) for c, m, top in zip(ratios(chars), ratios(marks), article)]
    # Lengths multiply with punctuation, so the share is taken of the root.
    best = max(value, default=0) ** 0.5
    content = {at for at, v in enumerate(value) if v ** 0.5 >= LEAST * best}
    whole = {article[at] for at in content} - {None}
    kept = {at for at, top in enumerate(article) if at in content or top in whole}
    if not whole:  # without an article: the section with most content, and whatever has the tags of content
        centre = _centre({p: chars[at] for p, at in paths.items() if at in content})
        tags = {tuple(t.split()[0] for t in p) for p, at in paths.items() if at in content}
        kept |= {at for p, at in paths.items() if p[: len(centre)] == centre or tuple(t.split()[0] for t in p) in tags}
    return "\n\n".join(text for at, (_, text) in zip(place, blocks) if at in kept)


def extract_text(df: DataFrame, id_cols: tuple[str, ...] = ("page_id", "url"), html_col: str = "html") -> DataFrame:
    """The id columns and `text` for every row; null, empty and text-free pages give an empty text.

    Broken markup is read as browsers do: unclosed elements end with their section. Other input columns
    are ignored.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            texts = pa.array([main_text(h.as_py()) for h in batch["__html"]], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], [*id_cols, "text"])

    chosen = df.select(*[F.col(c).alias(c) for c in id_cols], F.col(html_col).alias("__html"))
    return chosen.mapInArrow(extract, extended(chosen.drop("__html").schema, "text string"))
