"""Main text of web pages, by markup and by comparison with the page of the nearest URL.

Pages are sorted by host and path, so the neighbours of a page are those of its
site whose URLs are most like its own.  Copies of the page say nothing about the
frame and are passed over.  The text lines of the two are aligned by their
longest common subsequence, and shared lines are deleted as part of the site's
frame.  Elements that never hold main text (menus, forms, adverts and the
like) are left out first.  Lines inside an ``article`` or ``main`` element stay
even if shared, as copies of an article on one site share their lines rightly.
"""

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.llm.common import table
from placewise.llm.url_filter import url_parts

LEFT_OUT = set("head title script style noscript template svg iframe object nav aside footer form button select textarea input dialog menu".split())
#: Words that mark a block as part of the frame where they make up a whole class, id or role name.
FRAME_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies "
    "consent disqus footer menu modal nav navbar navigation newsletter notice notices popup promo promotion related search share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Words that may stand beside them in such a name, as in ``site-footer`` or ``ad-box``.
PLAIN_WORDS = set("area bar block bottom box container content global header inner left links list main page panel primary right secondary section site slot top wrap wrapper".split())
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main nav ol option p pre section summary table tbody td tfoot th thead tr ul".split())
#: Pages whose lines differ in less than this share of their characters are copies.
COPY_SHARE = 0.1
#: Elements whose lines are text and not labels; elsewhere lines of this many words are.
PROSE = set("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())
TEXT_WORDS = 10
VOID = set("area base br col embed hr img input link meta param source track wbr".split())


def names_frame(attrs: list[tuple[str, str | None]]) -> bool:
    """Whether a class, id or role names a part of the frame: ``cookie-notice`` does, ``related-work`` doesn't."""
    for name in " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower().split():
        parts = {x for x in re.split(r"[-_\d]+", name) if x}
        if parts & FRAME_WORDS and parts <= FRAME_WORDS | PLAIN_WORDS:
            return True
    return False


class _Lines(HTMLParser):
    """Text lines of a page, one per block, each with its place: ``article``, ``text`` for other prose, or empty."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines, self.words, self.open = [], [], [("", False, "")]

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.end_block()
            if any(t == "p" for t, _, _ in self.open):
                self.leave("p")
        if tag == "br":
            self.words.append(" ")
        if tag in VOID:
            return
        _, hidden, place = self.open[-1]
        frame = tag in BLOCKS and tag not in ("article", "main") and names_frame(attrs)
        hidden = hidden or frame or tag in LEFT_OUT or tag == "header" and place != "article"
        if tag in ("article", "main"):
            place = "article"
        self.open.append((tag, hidden, place or ("text" if tag in PROSE else "")))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.end_block()
        self.leave(tag)

    def leave(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        if not self.open[-1][1]:
            self.words.append(data)

    def end_block(self):
        text = " ".join("".join(self.words).split())
        if text:
            self.lines.append((text, self.open[-1][2]))
        self.words = []


def page_lines(html: str) -> list[tuple[str, str]]:
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.lines


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in ``a`` of a longest common subsequence with ``b``."""
    where: dict[str, int] = {}
    for j, line in enumerate(b):
        where[line] = where.get(line, 0) | 1 << j
    full = (1 << len(b)) - 1
    rows = [full]
    for line in a:  # a zero bit: the subsequence grows at that line of b
        same = rows[-1] & where.get(line, 0)
        rows.append(((rows[-1] + same) | (rows[-1] - same)) & full)
    found, i, j = set(), len(a), len(b)
    while i and j:
        if rows[i] >> (j - 1) & 1:
            j -= 1
        elif not rows[i - 1] >> (j - 1) & 1:
            i -= 1
        else:
            i, j = i - 1, j - 1
            found.add(i)
    return found


def are_copies(a: list[tuple[str, str]], b: list[tuple[str, str]]) -> bool:
    """Whether two pages have nearly the same lines; a page without lines counts as a copy of any."""
    if not a or not b or a == b:
        return True
    in_a, in_b = {t for t, _ in a}, {t for t, _ in b}
    apart = sum(len(t) for t, _ in a if t not in in_b) + sum(len(t) for t, _ in b if t not in in_a)
    return apart < COPY_SHARE * sum(len(t) for t, _ in a + b)


def main_text(lines: list[tuple[str, str]], neighbour: list[tuple[str, str]] | None) -> str:
    """Lines in articles, and those beside them that the neighbour doesn't share.

    A page that would lose every line keeps them all.  Without a neighbour all
    lines stay, but beside an article no short ones outside text elements.
    """
    beside = [i for i, (_, place) in enumerate(lines) if place != "article"]
    gone = set()
    if beside and neighbour:
        gone = common_lines([t for t, _ in lines], [t for t, _ in neighbour]).intersection(beside)
    elif len(beside) < len(lines):
        gone = {i for i in beside if not lines[i][1] and len(lines[i][0].split()) < TEXT_WORDS}
    if len(gone) == len(lines):
        gone = set()
    return "\n".join(text for i, (text, _) in enumerate(lines) if i not in gone)


def _shared_start(a: str, b: str) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _extract(batches):
    """Texts of pages sorted by host and path, each compared with the nearer of the two neighbours that are no copies of it."""
    def text(page, before, after):
        near = [x for x in (before, after) if x and x[1] == page[1]]
        near = max(near, key=lambda x: _shared_start(x[2], page[2]), default=None)
        return main_text(page[4], near and near[4])

    def batch(rows):
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string()), pa.array([r[2] for r in rows], pa.string())], ["id", "url", "text"])

    # Copies that follow each other wait for the next different page; `first` is the first of them with lines.
    before, first, copies = None, None, []
    for each in batches:
        rows = []
        for row in zip(*(each.column(i) for i in range(5))):
            page_id, host, path, url, html = (v.as_py() for v in row)
            page = (page_id, host, path, url, page_lines(html))
            if first and (host != first[1] or not are_copies(first[4], page[4])):
                rows += [(x[0], x[3], text(x, before, page)) for x in copies]
                before, first, copies = first, None, []
            if first and page[4] == first[4]:
                page = (*page[:4], first[4])
            copies.append(page)
            first = first if first and first[4] else page
        yield batch(rows)
    yield batch([(x[0], x[3], text(x, before, None)) for x in copies])


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id, url, text, n_chars`` of every page; lines are parted by a line feed.

    Null and empty pages have an empty text.  Pages without a host are compared
    with each other; a page alone on its host, but for copies, loses no line of
    text.  The first and last page of a partition have one neighbour.  Other columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    rows = rows.select("id", host.alias("host"), path.alias("path"), "url", "html")
    rows = rows.repartitionByRange("host", "path", "id").sortWithinPartitions("host", "path", "id")
    return rows.mapInArrow(_extract, "id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of the pages table."""
    return extract_main_text(table(spark, data_dir, "pages")).withColumnRenamed("id", "page_id")
