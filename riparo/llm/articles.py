"""Extract the main text of web pages.

A page is a chain of leaf blocks: runs of text between block-level tags.  A
linear-chain conditional random field scores each block by its ancestors and
its text, and each step from block to block; Viterbi finds the best labelling.
The field is trained on pages whose markup names the article.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riparo.llm.words import rows_of
from riparo.session import prepare

SIZE = 1 << 14
#: Pages to learn from, and the longest html among them.
PAGES = 400
LONGEST = 200_000
CHAIN = 64
#: Elements without text, without an end tag, and within a line.
SILENT = {"script", "style", "head", "title", "template", "noscript", "svg", "iframe", "object", "textarea", "select"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = set(
    "a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
#: Elements that are never part of an article, and words that name such parts in classes and ids.
ASIDE = {"nav", "header", "footer", "aside", "form", "button", "dialog", "menu"}
ROLES = (
    "ad ads advert advertisement banner sponsored promo menu nav navigation navbar breadcrumb breadcrumbs header footer"
    " sidebar related share social comment comments reply replies cookie cookies consent notice popup newsletter"
    " subscribe signup login form widget pagination copyright"
).split()
_NAME = re.compile(r"[a-z]+")


class _Blocks(HTMLParser):
    """Collects (ancestor names, text, share of letters in links) per leaf block."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.silent = 0
        self.found: list[tuple[frozenset, str, float]] = []
        self.text: list[str] = []
        self.linked = 0
        self.links = 0

    def cut(self):
        text = " ".join("".join(self.text).split())
        if text:
            names = frozenset(n for tag, all_n in self.open if tag not in INLINE for n in all_n)
            self.found.append((names, text, min(1.0, self.linked / len(text))))
        self.text, self.linked = [], 0

    def leave(self, at: int):
        for tag, _ in self.open[at:]:
            self.silent -= tag in SILENT
            self.links -= tag == "a"
        del self.open[at:]

    def last(self, tag: str) -> int:
        return next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), -1)

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.cut()
            if (at := self.last("p")) >= 0:
                self.leave(at)
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        if tag == "body":
            self.leave(0)
        named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
        self.open.append((tag, (tag, *(f".{n}" for n in _NAME.findall(named)))))
        self.silent += tag in SILENT
        self.links += tag == "a"

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.cut()
        if (at := self.last(tag)) >= 0:
            self.leave(at)

    def handle_data(self, data):
        if not self.silent:
            self.text.append(data)
            self.linked += len(data) if self.links else 0


def leaf_blocks(page: str | None) -> list[tuple[frozenset, str, float]]:
    parser = _Blocks()
    parser.feed(page or "")
    parser.close()
    parser.cut()
    return parser.found


def _features(names: frozenset, text: str, linked: float) -> list[int]:
    said = [f"n{n}" for n in names]
    said += ["bias", f"len{len(text).bit_length()}", f"link{round(4 * linked)}", f"stop{text[-1] in '.!?…。'}"]
    return [crc32(s.encode()) % (SIZE - 1) + 1 for s in said]


def _is_article(names: frozenset) -> bool:
    inside = "article" in names or "main" in names
    return inside and not (names & ASIDE or any(f".{r}" in names for r in ROLES))


def _scores(blocks: list, weights: np.ndarray) -> np.ndarray:
    return np.array([weights[_features(*b)].sum() for b in blocks])


def _chains(pages: list[str]) -> list[tuple[list, list]]:
    """Labelled runs of blocks.

    Each page also comes with one of its own article blocks put under each of
    a few names of side parts, so that names rare in the sample are learnt too.
    """
    out, turn = [], 0
    for page in pages:
        blocks = leaf_blocks(page)
        marks = [_is_article(b[0]) for b in blocks]
        if not any(marks):
            continue
        own = marks.index(True)
        names, text, linked = blocks[own]
        sides = [*(f".{r}" for r in ROLES), *sorted(ASIDE)]
        more = [(names | {"div", sides[(turn + k) % len(sides)]}, text, linked) for k in range(4)]
        turn += 4
        for some, labels in ((blocks, marks), (blocks[: own + 1] + more + blocks[own + 1 :], None)):
            labels = labels or marks[: own + 1] + [False] * len(more) + marks[own + 1 :]
            out += [(some[i : i + CHAIN], labels[i : i + CHAIN]) for i in range(0, len(some), CHAIN)]
    return out


def train(pages: list[str], steps: int = 150, rate: float = 0.2) -> tuple[np.ndarray, np.ndarray]:
    """Block weights and step scores that make the pages' own labels likely.

    Pages without a marked article teach nothing.  Without any other page all
    weights are zero, and every block counts as text.
    """
    weights, moves = np.zeros(SIZE), np.zeros((2, 2))
    chains = _chains(pages)
    if not chains:
        return weights, moves
    lists = [[_features(*b) for b in blocks] for blocks, _ in chains]
    wide = max(len(f) for c in lists for f in c)
    ids = np.zeros((len(chains), CHAIN, wide), np.int64)
    label, real = np.zeros((len(chains), CHAIN), int), np.zeros((len(chains), CHAIN), bool)
    for i, (rows, (_, marks)) in enumerate(zip(lists, chains, strict=True)):
        real[i, : len(rows)], label[i, : len(rows)] = True, marks
        for j, f in enumerate(rows):
            ids[i, j, : len(f)] = f
    pairs = real[:, 1:]
    seen = np.array([[((label[:, :-1] == a) & (label[:, 1:] == b) & pairs).sum() for b in (0, 1)] for a in (0, 1)])
    squares, move_squares = np.full(SIZE, 1e-8), np.full((2, 2), 1e-8)
    for _ in range(steps):
        weights[0] = 0
        score = np.zeros((len(chains), CHAIN, 2))
        score[..., 1] = weights[ids].sum(axis=2)
        ahead, back = score.copy(), np.zeros_like(score)
        for t in range(1, CHAIN):
            ahead[:, t] += np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1)
        for t in range(CHAIN - 2, -1, -1):
            after = np.logaddexp.reduce(moves + (score[:, t + 1] + back[:, t + 1])[:, None, :], axis=2)
            back[:, t] = np.where(real[:, t + 1, None], after, 0)
        both = ahead + back
        chance = np.exp(both[..., 1] - np.logaddexp(both[..., 0], both[..., 1]))
        slope = np.where(real, label - chance, 0)
        grad = np.bincount(ids.ravel(), np.repeat(slope.ravel(), wide), SIZE) - 0.01 * weights
        step = ahead[:, :-1, :, None] + moves + (score + back)[:, 1:, None, :]
        step = np.exp(step - np.logaddexp.reduce(step, axis=(2, 3), keepdims=True))
        move_grad = seen - (step * pairs[..., None, None]).sum(axis=(0, 1)) - 0.01 * moves
        squares += grad**2
        move_squares += move_grad**2
        weights += rate * grad / np.sqrt(squares)
        moves += rate * move_grad / np.sqrt(move_squares)
    weights[0] = 0
    return weights, moves


def main_text(page: str | None, weights: np.ndarray, moves: np.ndarray) -> str:
    """The blocks that the best labelling calls text, two newlines between them."""
    blocks = leaf_blocks(page)
    best, came = (0.0, 0.0), []
    for at, score in enumerate(_scores(blocks, weights).tolist()):
        if not at:
            best = (0.0, score)
            continue
        ways = [[best[a] + moves[a, b] for a in (0, 1)] for b in (0, 1)]
        came.append([int(w[1] >= w[0]) for w in ways])
        best = (max(ways[0]), max(ways[1]) + score)
    state, kept = int(best[1] >= best[0]), []
    for at in range(len(blocks) - 1, -1, -1):
        if state:
            kept.append(blocks[at][1])
        state = came[at - 1][state] if at else state
    return "\n\n".join(reversed(kept))


def extract(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages``.

    The field learns from up to ``PAGES`` different pages of ``labelled`` that
    mark their article and have at most ``LONGEST`` characters.  Null and empty
    pages have empty texts.
    """
    marked = labelled.where((F.length("html") <= LONGEST) & F.col("html").rlike(r"(?i)<(article|main)\b"))
    marked = marked.select("html", F.xxhash64("html").alias("h"))
    lowest = marked.select("h").distinct().orderBy("h").limit(PAGES)
    some = marked.join(F.broadcast(lowest), "h", "left_semi").groupBy("h").agg(F.min("html").alias("html")).orderBy("h")
    shared = pages.sparkSession.sparkContext.broadcast(
        train([r.html for r in some.collect()])
    )

    def texts(batches):
        for rows in rows_of(batches, 100):
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([r["page_id"] for r in rows], pa.int64()),
                    pa.array([r["url"] for r in rows], pa.string()),
                    pa.array([main_text(r["html"], *shared.value) for r in rows], pa.string()),
                ],
                ["page_id", "url", "text"],
            )

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    found = rows.mapInArrow(texts, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    prepare(spark)
    pages = spark.read.parquet(f"{root}/pages.parquet")
    return extract(pages, pages)
