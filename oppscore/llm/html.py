"""Extract the main text of web pages by a minimum cut between content and boilerplate.

A page is a row of text blocks. A classifier gives each block a cost for calling it content and one
for calling it boilerplate; neighbours in the page and in the tree of elements pay for being called
differently. The cheapest labelling is a minimum cut, which a maximum flow finds, so a short line
amid an article stays with it and a long advert amid adverts goes with them.

What elements are called adds to the costs. A name that speaks of boilerplate counts less the more
of the page's prose its element holds: one around the whole page tells of the layout, not the text.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most pages that the classifier learns from.
FIT_PAGES = 2_000
INVISIBLE = {"script", "style", "noscript", "template", "head", "svg", "iframe", "object", "textarea", "select", "button"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s",
    "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements whose start ends an open element of the same group.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
BOILERPLATE_TAGS = {"nav", "header", "footer", "aside", "menu", "dialog"}
CONTENT_TAGS = {"article", "main"}
#: Elements that a head can hold; any other ends it.
HEAD_TAGS = {"title", "meta", "link", "base", "style", "script", "noscript", "template"}
#: Words in class, id and role that tell what an element is for.
BOILERPLATE_NAMES = re.compile(
    r"(?i)(^|[\s_-])(ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|menu|nav\w*|breadcrumbs?|sidebar|side|footer|header|masthead"
    r"|comments?|replies|reply|disqus|respond|related|recommend\w*|share|sharing|social|subscribe|newsletter|signup|login|search|widget|toolbar|pagination|pager|copyright)($|[\s_-])"
)
SPACES = re.compile(r"\s+")
#: Price of a different label for neighbours in the page, and for those of the same parent besides.
NEXT_COST, SIBLING_COST = 0.6, 1.2
#: Price of a label against what the block's elements are called, and against the classifier.
ROLE_COST, LOOK_COST = 3.0, 2.0
#: Characters without links from which a block is prose, and prose that a boilerplate name outweighs by itself.
PROSE, LITTLE_PROSE = 60, 100


@dataclass
class Block:
    path: tuple[int, ...]
    claim: int
    role: float = 0.0
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


class _Blocks(HTMLParser):
    """Splits a page into blocks. ``claims`` has the elements that say what they are for, each
    with the claim around it; claim 0 is the page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, int]] = [("", 0, 0)]
        self.claims: list[tuple[str, int]] = [("", 0)]
        self.made, self.hidden, self.links = 0, 0, 0
        self.blocks: list[Block] = []
        self.fresh = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self.open[-1][0] == "head" and tag not in HEAD_TAGS:
            self._close(next((at for at, (name, _, _) in enumerate(self.open) if name == "head"), len(self.open)))
        if tag == "a":
            self.links += 1
        if tag in INLINE:
            return
        self.fresh = True
        if tag in VOID:
            return
        ended = CLOSES.get(tag, set()) | {"p"}
        if self.open[-1][0] in ended:
            self._close(len(self.open) - 1)
        claim = self.open[-1][2]
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        shown = not any(k == "hidden" or k == "style" and "display:none" in (v or "").replace(" ", "") for k, v in attrs)
        if tag in CONTENT_TAGS:
            claim = self._claimed(tag, claim)
        if tag in BOILERPLATE_TAGS and not (tag == "header" and self.claims[claim][0] in CONTENT_TAGS):
            claim = self._claimed("boilerplate", claim)
        elif tag == "form" or names and BOILERPLATE_NAMES.search(names):
            claim = self._claimed("named", claim)
        self.made += 1
        self.open.append((tag if shown else "template", self.made, claim))
        self.hidden += self.open[-1][0] in INVISIBLE

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in INLINE:
            return
        self.fresh = True
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag or self.open[at][0] == "template":
                self._close(at)
                break

    def _claimed(self, kind: str, around: int) -> int:
        self.claims.append((kind, around))
        return len(self.claims) - 1

    def _close(self, at: int) -> None:
        self.hidden -= sum(tag in INVISIBLE for tag, _, _ in self.open[at:])
        del self.open[at:]

    def handle_data(self, data: str) -> None:
        if self.hidden:
            return
        if self.fresh:
            self.blocks.append(Block(tuple(n for _, n, _ in self.open), self.open[-1][2]))
            self.fresh = False
        self.blocks[-1].parts.append(data)
        self.blocks[-1].linked += len(data) if self.links else 0


def claimed_roles(claims: list[tuple[str, int]], blocks: list[Block]) -> list[float]:
    """What each claim makes of its blocks, from -1 for boilerplate to 1 for content."""
    # Prose of each claim and, for boilerplate, of what lies around it but in no other boilerplate.
    own = [0] * len(claims)
    for block in blocks:
        plain = len(block.text) - block.linked
        own[block.claim] += plain if plain >= PROSE else 0
    free, inside = own[:], own[:]
    for at in range(len(claims) - 1, 0, -1):
        kind, around = claims[at]
        inside[around] += inside[at]
        free[around] += free[at] if kind in CONTENT_TAGS else 0
    outside, roles = [0] * len(claims), [0.0] * len(claims)
    for at, (kind, around) in enumerate(claims[1:], 1):
        if kind == "main":
            roles[at] = 1.0
        elif kind == "article":
            roles[at] = 1.0 + min(0.0, roles[around])
        outside[at] = outside[around] + (free[around] - free[at] if kind in CONTENT_TAGS else free[around])
        if kind == "boilerplate":
            roles[at] = -1.0
        elif kind == "named":
            # With a tenth of the prose elsewhere, the page has a main text without this element.
            belief = min(1.0, max(LITTLE_PROSE / max(inside[at], 1), 10 * outside[at] / max(outside[at] + inside[at], 1)))
            roles[at] = (1 - belief) * roles[around] - belief
    return roles


def page_blocks(html: str) -> list[Block]:
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    for block in parser.blocks:
        block.text = SPACES.sub(" ", "".join(block.parts)).strip()
    blocks = [b for b in parser.blocks if b.text]
    roles = claimed_roles(parser.claims, blocks)
    for block in blocks:
        block.role = roles[block.claim]
    return blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """Length, link share, sentence marks and place of each block, without its elements' names."""
    n = len(blocks)
    rows = [
        (
            1.0,
            np.log1p(len(b.text)),
            min(1.0, b.linked / len(b.text)),
            float(b.text[-1] in ".!?:;\"'"),
            min(1.0, 20 * sum(map(b.text.count, ".,;")) / len(b.text)),
            float(any(c in b.text for c in "©|»·")),
            abs(2 * i / n - 1) ** 4,
        )
        for i, b in enumerate(blocks)
    ]
    return np.array(rows).reshape(n, 7)


def learn(pages: DataFrame) -> np.ndarray:
    """Weights of a logistic classifier of blocks, fitted on at most ``FIT_PAGES`` pages, an even
    share of all: blocks in elements that say what they are for teach the look of the others."""
    share = max(1, pages.count() // (FIT_PAGES // 2))
    picked = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(share)) == 0).select("html").limit(FIT_PAGES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # What a linear fit needs of the blocks is summed where they are.
        gram, target = np.zeros((7, 7)), np.zeros(7)
        for batch in batches:
            for html in batch.column("html"):
                blocks = page_blocks(html.as_py() or "")
                x, y = block_features(blocks), np.array([np.sign(b.role) * (abs(b.role) > 0.5) for b in blocks])
                gram, target = gram + x[y != 0].T @ x[y != 0], target + x[y != 0].T @ y[y != 0]
        yield pa.record_batch([pa.array([np.append(gram.ravel(), target)], pa.list_(pa.float64()))], names=["sums"])

    sums = sum((np.array(r.sums) for r in picked.mapInArrow(run, "sums array<double>").collect()), np.zeros(56))
    return np.linalg.solve(sums[:49].reshape(7, 7) + np.eye(7), sums[49:])


def minimum_cut(gains: np.ndarray, edges: dict[tuple[int, int], float]) -> np.ndarray:
    """Labels (true: source side) that minimise the terminal capacities and edges cut.

    ``gains`` is the capacity from the source less that to the sink. From one block after the other,
    flow is pushed along shortest paths until none is left. Blocks from which no sink can be reached
    any more are on the source's side for good, and no later path leads through them: searches stay
    near their start, so long pages take time in proportion to their length.
    """
    n = len(gains)
    rest: list[dict[int, float]] = [{} for _ in range(n)]
    for (a, b), cost in edges.items():
        rest[a][b] = rest[a].get(b, 0.0) + cost
        rest[b][a] = rest[b].get(a, 0.0) + cost
    gains, closed = gains.tolist(), np.zeros(n, bool)
    for start in range(n):
        while gains[start] > 1e-9 and not closed[start]:
            before, queue, end = {start: start}, deque([start]), -1
            while queue and end < 0:
                at = queue.popleft()
                for to, left in rest[at].items():
                    if left > 1e-9 and to not in before and not closed[to]:
                        before[to] = at
                        if gains[to] < -1e-9:
                            end = to
                            break
                        queue.append(to)
            if end < 0:
                closed[list(before)] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(before[path[-1]])
            steps = list(zip(path[1:], path[:-1], strict=True))
            flow = min(-gains[end], gains[start], *(rest[a][b] for a, b in steps))
            for a, b in steps:
                rest[a][b] -= flow
                rest[b][a] += flow
            gains[end] += flow
            gains[start] -= flow
    return closed


def main_text(html: str, weights: np.ndarray) -> str:
    blocks = page_blocks(html)
    if not blocks:
        return ""
    gains = LOOK_COST * np.clip(block_features(blocks) @ weights, -1, 1) + np.array([ROLE_COST * b.role for b in blocks])
    if (gains > 0).all():
        return " ".join(b.text for b in blocks)
    edges: dict[tuple[int, int], float] = {}
    last: dict[tuple[int, ...], int] = {}
    for i, block in enumerate(blocks):
        if i:
            edges[i - 1, i] = NEXT_COST
        parent = block.path[:-1]
        if parent in last:
            edges[last[parent], i] = edges.get((last[parent], i), 0.0) + SIBLING_COST
        last[parent] = i
    return " ".join(b.text for b, kept in zip(blocks, minimum_cut(gains, edges), strict=True) if kept)


def main_texts(pages: DataFrame, weights: np.ndarray) -> DataFrame:
    """``pages`` with ``text``, the main text of its whole ``html``: character references decoded,
    white space within a block made one space, blocks joined in page order by one space.

    Null and empty pages, and pages of boilerplate alone, have an empty text. Repeated rows have
    equal texts, and no rows give no rows. A column already named ``text`` is replaced.
    """
    pages = pages.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py() or "", weights) for h in batch.column("html")]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "text"])

    return pages.mapInArrow(run, pages.withColumn("text", F.lit(None).cast("string")).schema)
