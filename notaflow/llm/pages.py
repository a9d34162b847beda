"""Extract the main text of web pages by wrapper induction.

Pages of one host are mostly made from one template. Each page's DOM tree is
aligned with that of a reference page of its host by simple tree matching
(the largest mapping between two trees that keeps parents, order and tags).
A node of the reference whose text nearly all of the host's pages repeat is
part of the template; nodes whose text varies are slots with content. Slots
that by their tag, role or class hold navigation, adverts, notices, forms or
comments are left out as well.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Generator, Iterable, Iterator
from html.parser import HTMLParser
from itertools import groupby
from operator import attrgetter, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from notaflow.llm.batches import bounded
from notaflow.operators.skew import hot_key_join
from notaflow.session import materialize, new_work_dir

MANY_PAGES = 5
NEARLY_ALL = 0.8
#: Reference pages of at most this many bytes in all are sent to every executor.
SENT_BYTES = 32 << 20
#: At most this many names of hosts are sent to every executor.
SENT_HOSTS = 200_000
PIECES = ("texts", "blocks", "nodes")
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small span strike strong sub sup time tt u var wbr".split())
SKIPPED = set("script style noscript template head title nav footer aside form button select textarea input iframe object svg canvas dialog menu".split())
SKIPPED_ROLES = set("navigation banner contentinfo complementary search dialog alert alertdialog form menu menubar".split())
#: Words in class names and ids of elements that aren't part of an article.
SKIPPED_NAMES = re.compile(
    # "has-sidebar" and the like say what stands beside an element, not what it is
    r"(?:^|[\s_-])(?<!has[_-])(?<!no[_-])(?<!with[_-])(?<!without[_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo\w*|"
    r"related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])"
)
#: What a ``head`` may hold; anything else begins the body.
IN_HEAD = set("title meta link script style base noscript template".split())
#: An element of these is closed when one of those begins.
CLOSED_BY = {
    "p": set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()),
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
}


class Node:
    """An element, or a piece of text (tag ``#text``)."""

    __slots__ = ("tag", "names", "role", "children", "text", "parts", "count", "shape", "exact")

    def __init__(self, tag: str, names: str = "", role: str = "", text: str = ""):
        self.tag, self.names, self.role, self.text = tag, names, role, text
        self.children: list[Node] = []


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root")
        self.open = [self.root]

    def handle_starttag(self, tag, attrs):
        if len(self.open) > 1 and self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.open.pop()  # its end tag may be left out
        for depth in range(len(self.open) - 1, 0, -1):  # an open paragraph or item ends here, with the inline elements in it
            known = self.open[depth].tag
            if tag in CLOSED_BY.get(known, ()):
                del self.open[depth:]
                break
            if known not in INLINE:
                break
        found = dict(attrs)
        hidden = " hidden-element" if "hidden" in found or "display:none" in (found.get("style") or "").replace(" ", "").lower() else ""
        names = f"{found.get('class') or ''} {found.get('id') or ''}".lower() + hidden
        node = Node(tag, names, (found.get("role") or "").lower())
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.open.pop()

    def handle_endtag(self, tag):
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                return

    def handle_data(self, data):
        if data.strip():
            self.open[-1].children.append(Node("#text", text=data))
        elif self.open[-1].children:
            self.open[-1].children.append(Node("#space"))


def parse(html: str) -> Node:
    """The page as a tree; end tags that are missing or wrong are mended as browsers do for common elements."""
    builder = _Builder()
    builder.feed(html)
    builder.close()
    return builder.root


def _skipped(node: Node, inside: bool) -> bool:
    if node.tag in SKIPPED or node.role in SKIPPED_ROLES or "hidden-element" in node.names:
        return True
    return (node.tag == "header" and not inside) or bool(SKIPPED_NAMES.search(node.names)) and node.tag not in ("body", "html", "article", "main")


def _texts(node: Node) -> int:
    """Characters of text in a part of the page that isn't left out."""
    size, waiting = 0, [node]
    while waiting:
        now = waiting.pop()
        size += len(now.text)
        waiting += [child for child in now.children if not _skipped(child, True)]
    return size


def article(root: Node) -> Node:
    """The element that holds the article: the only ``article``, or the ``main`` that has several, else the fullest of either, else the whole page."""
    found: dict[str, list[Node]] = {"article": [], "main": []}
    waiting = [root]
    while waiting:
        node = waiting.pop()
        if node.tag == "article":
            found["article"].append(node)
            continue
        if node.tag == "main" or node.role == "main":
            found["main"].append(node)
        waiting += [child for child in reversed(node.children) if not _skipped(child, False)]
    if len(found["article"]) > 1 and len(found["main"]) == 1:
        return found["main"][0]
    for nodes in found.values():
        if nodes:
            return max(nodes, key=_texts)
    return root


def pieces(root: Node, places: dict[int, int]) -> tuple[list[str], list[int], list[int]]:
    """The article's text in page order: the pieces, the block each lies in, and its place in the reference page.

    ``places`` has, by ``id``, the text nodes that the reference page repeats;
    neighbouring pieces of one block without such a place (-1) are one piece.
    """
    top = article(root)
    inside = top is not root
    texts: list[str] = []
    blocks: list[int] = []
    nodes: list[int] = []
    block = 0

    def add(text: str, place: int) -> None:
        if place < 0 and nodes and nodes[-1] < 0 and blocks[-1] == block:
            texts[-1] += text
        else:
            texts.append(text)
            blocks.append(block)
            nodes.append(place)

    waiting: list[Node | None] = [top]
    while waiting:
        node = waiting.pop()
        if node is None:
            block += 1
        elif node.tag == "#text":
            add(node.text, places.get(id(node), -1))
        elif node.tag in ("#space", "br"):
            add(" ", -1)
        elif node is top or not _skipped(node, inside):
            if node.tag not in INLINE:
                block += 1
                waiting.append(None)
            waiting += reversed(node.children)
    return texts, blocks, nodes


def joined(texts: list[str], blocks: list[int]) -> str:
    """Blocks of text joined by line feeds, white space in them as one space."""
    found = (" ".join("".join(texts[i] for i, _ in group).split()) for _, group in groupby(enumerate(blocks), itemgetter(1)))
    return "\n".join(filter(None, found))


def measured(root: Node) -> Node:
    """``root``, with what matching needs set in all its nodes; white space between elements takes no part.

    Trees with the same tags have the same ``shape``, and ``exact`` if their text is the same too.
    """
    order, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        order.append(node)
        node.parts = [child for child in node.children if child.tag != "#space"]
        waiting += node.parts
    for node in reversed(order):
        node.count = 1 + sum(child.count for child in node.parts)
        node.shape = hash((node.tag, *(child.shape for child in node.parts)))
        node.exact = hash((node.tag, " ".join(node.text.split()), *(child.exact for child in node.parts)))
    return root


def _ends(xs: list[Node], ys: list[Node]) -> tuple[list[tuple[Node, Node]], list[Node], list[Node]]:
    """Equal trees paired from both ends of two lists, and what is left between them.

    No mapping is larger than the largest one with these pairs; trees that also have the same text go first.
    """
    begin, i, j = 0, len(xs), len(ys)
    for same in (attrgetter("exact"), attrgetter("shape")):
        while begin < min(i, j) and same(xs[begin]) == same(ys[begin]):
            begin += 1
        while begin < min(i, j) and same(xs[i - 1]) == same(ys[j - 1]):
            i, j = i - 1, j - 1
    return [*zip(xs[:begin], ys[:begin]), *zip(xs[i:], ys[j:])], xs[begin:i], ys[begin:j]


def matches(left: Node, right: Node) -> list[tuple[Node, Node]]:
    """Pairs of text nodes that simple tree matching maps onto each other, in trees that are ``measured``."""
    pairs: list[tuple[Node, Node]] = []
    sizes: dict[tuple[int, int], int] = {}

    def known(a: Node, b: Node) -> int | None:
        """The size of the largest mapping of two trees, if no further matching is needed to tell."""
        if a.tag != b.tag:
            return 0
        if a.shape == b.shape:
            return a.count
        return sizes.get((a.shape, b.shape)) if a.parts and b.parts else 1

    def table(xs: list[Node], ys: list[Node]) -> Generator[tuple[Node, Node], int, tuple[int, list[tuple[np.ndarray, np.ndarray]]]]:
        """The size of the largest mapping, and for each of ``xs`` in bits: where it, or where the last of ``ys``, can be left out.

        Asks for the sizes it needs by yielding pairs of trees.
        """
        kinds = {y.shape: y for y in ys}
        places = {shape: place for place, shape in enumerate(kinds)}
        at = np.array([places[y.shape] for y in ys], np.int64)
        weights: dict[int, np.ndarray] = {}
        best, steps = np.zeros(len(ys) + 1, np.int64), []
        for x in xs:
            if x.shape not in weights:
                found = []
                for y in kinds.values():
                    size = known(x, y)
                    found.append((yield x, y) if size is None else size)
                weights[x.shape] = np.array(found, np.int64)
            row = best.copy()
            np.maximum(best[1:], best[:-1] + weights[x.shape][at], out=row[1:])
            np.maximum.accumulate(row, out=row)
            steps.append((np.packbits(row == best), np.packbits(np.diff(row, prepend=-1) == 0)))
            best = row
        return int(best[-1]), steps

    def size(a: Node, b: Node) -> Generator[tuple[Node, Node], int, int]:
        paired, xs, ys = _ends(a.parts, b.parts)
        between = (yield from table(xs, ys))[0] if xs and ys else 0
        sizes[a.shape, b.shape] = 1 + sum(x.count for x, _ in paired) + between
        return sizes[a.shape, b.shape]

    def finished(task: Generator):
        """The result of a task; the trees it asks for are matched first, on a stack of their own, however deep they are."""
        tasks, answer = [task], None
        while tasks:
            try:
                pair = tasks[-1].send(answer)
                tasks.append(size(*pair))
                answer = None
            except StopIteration as end:
                answer = end.value
                tasks.pop()
        return answer

    waiting = [(left, right)]
    while waiting:
        a, b = waiting.pop()
        if a.tag == "#text":
            pairs.append((a, b))
            continue
        paired, xs, ys = _ends(a.parts, b.parts)
        waiting += paired
        i, j = len(xs), len(ys)
        steps = finished(table(xs, ys))[1] if i and j else []
        while i and j:
            above, before = (bits[j >> 3] >> (7 - (j & 7)) & 1 for bits in steps[i - 1])
            if above:
                i -= 1
            elif before:
                j -= 1
            else:
                i, j = i - 1, j - 1
                waiting.append((xs[i], ys[j]))
    return pairs


def _numbered(root: Node) -> dict[int, int]:
    """The place in page order of every text node, by its ``id``."""
    places, waiting = {}, [root]
    while waiting:
        node = waiting.pop()
        if node.tag == "#text":
            places[id(node)] = len(places)
        waiting += reversed(node.children)
    return places


@functools.lru_cache(maxsize=64)
def _reference(html: str) -> tuple[Node, dict[int, int]]:
    """The article of a reference page and the places of the page's text nodes; kept for the next page of its host."""
    root = parse(html)
    return measured(article(root)), _numbered(root)


def split_page(html: str | None, reference: str | None) -> tuple[list[str], list[int], list[int]]:
    """``pieces`` of a page, with the places of text that the reference page has at the matching node."""
    if not html:
        return [], [], []
    root = parse(html)
    same: dict[int, int] = {}
    if reference:
        other, places = _reference(reference)
        same = {id(a): places[id(b)] for a, b in matches(measured(article(root)), other) if a.text.split() == b.text.split()}
    return pieces(root, same)


def main_text(texts: list[str], blocks: list[int], nodes: list[int], constant: list[int] | None) -> str:
    """The page's main text from its pieces, without those at ``constant`` nodes of its host's template."""
    known = set(constant or ())
    kept = [i for i, node in enumerate(nodes) if node not in known]
    return joined([texts[i] for i in kept], [blocks[i] for i in kept])


def _by_host(rows: DataFrame, hosts: DataFrame, how: str, size: int) -> DataFrame:
    """Pages with what is known of their host: without moving the pages if the ``size`` in bytes of that is small."""
    if size <= SENT_BYTES:
        return rows.join(F.broadcast(hosts), "host", how)
    return hot_key_join(rows, hosts, ["host"], how, ["spread"], per_task=10_000)


def with_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with ``main_text`` in place of the HTML.

    A host needs ``MANY_PAGES`` different pages before it has a template, and
    has none if nearly all text of its pages would belong to it: then they are
    copies of one article. Null
    and empty pages have an empty text; pages without a host count as one host.
    Each page is parsed once; its pieces of text are stored, and joined when
    the templates are known.
    """
    spark = pages.sparkSession
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^\w+://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    others = [F.col(f"`{c}`") for c in pages.columns if c != html_col]
    rows = pages.select(host.alias("host"), F.xxhash64(html_col, id_col).alias("spread"), F.col(html_col).alias("html"), F.struct(*others).alias("row"))
    full = rows.filter("html <> ''")
    page = F.xxhash64("html")
    hosts = materialize(full.groupBy("host").agg(F.min("spread").alias("spread"), F.count_distinct(page).alias("pages")).filter(F.col("pages") >= MANY_PAGES))
    firsts = hosts.select("host", "spread")
    if firsts.count() <= SENT_HOSTS:
        firsts = F.broadcast(firsts)
    references = materialize(full.join(firsts, ["host", "spread"]).groupBy("host").agg(F.min("html").alias("reference")))
    size = references.agg(F.sum(F.octet_length("reference"))).first()[0] or 0

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "html"):
            found = list(map(split_page, batch["html"].to_pylist(), batch["reference"].to_pylist()))
            lists = [pa.array([parts[k] for parts in found], pa.list_(kind)) for k, kind in enumerate((pa.string(), pa.int32(), pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch["host"], batch["spread"], batch["page"], batch["row"], *lists], ["host", "spread", "page", "row", *PIECES])

    row = rows.schema["row"].dataType
    keys = T.StructType().add("host", "string").add("spread", "long").add("page", "long").add("row", row)
    schema = T.StructType([*keys, *(T.StructField(c, T.ArrayType(T.StringType() if c == "texts" else T.IntegerType())) for c in PIECES)])
    path = new_work_dir(spark, "pages")
    _by_host(rows, references, "left", size).select("host", "spread", page.alias("page"), "row", "html", "reference").mapInArrow(split, schema).write.parquet(path)
    parts = spark.read.schema(schema).parquet(path)

    chars = F.transform("texts", lambda text: F.char_length(text).cast("long"))
    votes = parts.select("host", "page", F.explode(F.filter(F.arrays_zip(F.col("nodes").alias("node"), chars.alias("chars")), lambda piece: piece["node"] >= 0)).alias("piece"))
    once = votes.groupBy("host", "page", "piece.node").agg(F.max("piece.chars").alias("chars"))
    counted = once.groupBy("host", "node").agg(F.count(F.lit(1)).alias("same"), F.sum("chars").alias("chars")).join(hosts.select("host", "pages"), "host")
    template = counted.filter(F.col("same") >= F.col("pages") * NEARLY_ALL).groupBy("host").agg(F.collect_list("node").alias("constant"), F.sum("chars").alias("chars"))
    whole = parts.groupBy("host", "page").agg(F.max(F.aggregate(chars, F.lit(0).cast("long"), lambda total, n: total + n)).alias("whole")).groupBy("host").agg(F.sum("whole").alias("whole"))
    constant = materialize(template.join(whole, "host").filter(F.col("chars") < F.col("whole") * NEARLY_ALL).select("host", "constant"))

    def join_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = list(map(main_text, *(batch[c].to_pylist() for c in (*PIECES, "constant"))))
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.string())], ["row", "main_text"])

    known = _by_host(parts, constant, "left", size).select("row", *PIECES, "constant")
    return known.mapInArrow(join_pieces, T.StructType().add("row", row).add("main_text", "string")).select("row.*", "main_text")
