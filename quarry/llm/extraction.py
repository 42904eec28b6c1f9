"""Main text of web pages, chosen by gradient-boosted trees over the features of page elements.

The trees learn from pages with known answers, laid out anew from the text of a few stored pages: the
article among menus, notices, adverts, forms, side columns and comments, in varying markup. Each element
gets the odds of belonging to the article; the best choice without contradictions between an element and
those below it decides what is kept.
"""

from __future__ import annotations

import html
import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.dom import FEATURES, Page
from quarry.llm.tables import checkpointed, read, smallest_hashes
from quarry.llm.warc import plain_text

#: Stored pages whose text is laid out anew for training, and layouts made of each.
TRAINING_PAGES = 300
LAYOUTS = 4
TREES = 12
#: Pages judged at a time.
TOGETHER = 200
DEPTH = 4


def laid_out(lines: list[str], rng: random.Random) -> str:
    """A page around ``lines`` as its article. The article's elements, and those around it, carry ``data-kept``."""
    words = " ".join(lines).split() or ["word"]

    def some(low: int, high: int) -> str:
        at = rng.randrange(len(words))
        return html.escape(" ".join((words[at:] + words)[:rng.randint(low, high)]))

    def named(*names: str) -> str:
        return rng.choice([f' class="{rng.choice(names)}"', f' id="{rng.choice(names)}"', f' class="{rng.choice(names)} box"'])

    def links(low: int, high: int) -> str:
        return "<ul>" + "".join(f'<li><a href="/{i}">{some(1, 3)}</a></li>' for i in range(rng.randint(low, high))) + "</ul>"

    def either(tag: str, *names: str) -> tuple[str, str]:
        return (f"<{tag}{rng.choice(['', named(*names)])}>", f"</{tag}>") if rng.random() < 0.5 else (
            f"<div{named(tag, *names)}>", "</div>")

    def wrapped(tag: str, inside: str, *names: str) -> str:
        start, end = either(tag, *names)
        return start + inside + end

    menu = wrapped("nav", links(3, 9), "menu", "navigation", "navbar")
    head = wrapped("header", rng.choice(["", f"<h1>{some(1, 4)}</h1>"]) + rng.choice([menu, f"<p>{some(2, 8)}</p>"]),
                   "masthead", "top")
    notice = f"<div{named('cookie', 'notice', 'consent', 'banner', 'alert')}><p>{some(5, 30)}</p><button>{some(1, 2)}</button></div>"
    advert = f"<div{named('ad', 'ads', 'advert', 'sponsored', 'promo')}>{some(3, 25)}</div>"
    form = f"<form>{some(2, 8)}<label>{some(1, 2)}</label><input name=q><button>{some(1, 1)}</button></form>"
    side = wrapped("aside", f"<h3>{some(1, 3)}</h3>" + rng.choice([links(3, 8), f"<p>{some(5, 40)}</p>", advert]),
                   "sidebar", "related", "widget")
    comments = wrapped("section", f"<h3>{some(1, 2)}</h3>" + "".join(
        f"<div{named('comment', 'reply')}><p>{some(4, 60)}</p></div>" for _ in range(rng.randint(1, 5))), "comments", "discussion"
    ).replace("<section>", "<section id=comments>")
    foot = wrapped("footer", rng.choice([f"&copy; {some(3, 12)}", links(2, 6), f"<p>{some(4, 20)}</p>"]), "bottom", "copyright")

    body = [f"<h1 data-kept>{html.escape(lines[0]) if lines else some(2, 6)}</h1>"]
    for line in lines[1:]:
        text = html.escape(line)
        if rng.random() < 0.1:
            text = f"<b>{text}</b>"
        body.append(rng.choice([f"<p data-kept>{text}</p>"] * 12 + [
            f"<p data-kept>{text}", f"<div data-kept>{text}</div>", f"<h2 data-kept>{text}</h2>",
            f"<ul data-kept><li data-kept>{text}</li></ul>", f"<blockquote data-kept><p data-kept>{text}</p></blockquote>"]))
        if rng.random() < 0.04:
            body.append(rng.choice([advert, form, side]))
    start, end = either(rng.choice(["article", "main"]), "content", "post", "entry", "story", "text")
    if rng.random() < 0.2:
        start, end = "<div>", "</div>"
    article = start.replace(">", " data-kept>", 1) + "".join(body) + end
    middle = [article, *(x for x in (side, advert, notice, form) if rng.random() < 0.35)]
    rng.shuffle(middle)
    inner = "".join(middle) + (comments if rng.random() < 0.5 else "")
    if rng.random() < 0.5:
        inner = f"<div{rng.choice(['', named('wrapper', 'page', 'container', 'main')])} data-kept>{inner}</div>"
    parts = [*(x for x in (notice, head, menu, advert) if rng.random() < 0.5), inner, *(x for x in (form, foot) if rng.random() < 0.7)]
    return f"<html data-kept><head><title>{some(2, 6)}</title></head><body data-kept>{''.join(parts)}</body></html>"


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features and answers of the elements of new layouts."""
    for batch in batches:
        features, answers = [], []
        for number, page in zip(batch.column("page_id").to_pylist(), batch.column("html").to_pylist()):
            lines = plain_text(page or "").split("\n")
            for i in range(LAYOUTS):
                rng = random.Random(f"{number} {i}")
                at = rng.randrange(len(lines))
                made = Page(laid_out(lines[at:at + rng.choice([1, 2, 3, 5, 10, 20, 40])], rng))
                features += made.features()[1:].tolist()
                answers += map(float, made.marked[1:])
        yield pa.RecordBatch.from_arrays([pa.array(features, pa.list_(pa.float64())), pa.array(answers, pa.float64())],
                                         names=["features", "label"])


class Forest:
    """The boosted trees as arrays, to be applied to all elements of a page at once."""

    def __init__(self, model) -> None:
        self.trees = [(weight, self._nodes(tree._call_java("rootNode"))) for weight, tree in zip(model.treeWeights, model.trees)]

    def _nodes(self, node) -> tuple:
        if node.subtreeDepth() == 0:
            return (node.prediction(),)
        return node.split().featureIndex(), node.split().threshold(), self._nodes(node.leftChild()), self._nodes(node.rightChild())

    def _value(self, node: tuple, features: np.ndarray) -> np.ndarray | float:
        if len(node) == 1:
            return node[0]
        feature, threshold, left, right = node
        return np.where(features[:, feature] <= threshold, self._value(left, features), self._value(right, features))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return 2 * sum(weight * self._value(tree, features) for weight, tree in self.trees) + np.zeros(len(features))


def learned(pages: DataFrame) -> Forest:
    """Fits the trees on layouts of ``TRAINING_PAGES`` pages, those with the smallest hashes of their ids."""
    from pyspark.ml.classification import GBTClassifier  # here, so that tasks don't load it
    from pyspark.ml.functions import array_to_vector

    few = smallest_hashes(pages.select("page_id", "html"), "page_id", TRAINING_PAGES)
    known = checkpointed(few.mapInArrow(_examples, "features array<double>, label double").coalesce(2))
    rows = known.select(array_to_vector("features").alias("features"), "label")
    return Forest(GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1).fit(rows))


def main_texts(pages: list[str | None], forest: Forest) -> list[str]:
    """The article of each page; empty if there is none."""
    found = []
    for at in range(0, len(pages), TOGETHER):
        trees = [Page(page) for page in pages[at:at + TOGETHER]]
        odds = forest.log_odds(np.concatenate([tree.features() for tree in trees]))
        cuts = np.cumsum([len(tree.tag) for tree in trees])[:-1]
        found += [tree.text(tree.consistent(own)) for tree, own in zip(trees, np.split(odds, cuts))]
    return found


def extracted(pages: DataFrame, forest: Forest, keys: list[str], html_col: str = "html") -> DataFrame:
    """``keys``, the main ``text`` of each page and its length ``n_chars`` in code points.

    NULL and empty pages have an empty text; a page without any tags is all text. Broken markup is read
    as browsers do. Repeated rows give the same text; an empty table gives no rows.
    """
    shared = pages.sparkSession.sparkContext.broadcast(forest)

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = main_texts(batch.column("html").to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(found, pa.string()), pa.array([len(t) for t in found], pa.int64())],
                names=[*batch.schema.names[:-1], "text", "n_chars"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.select(*keys).schema)
    return pages.select(*keys, F.col(html_col).alias("html")).mapInArrow(texts, f"{schema}, text string, n_chars long")


def run_extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read(spark, folder, "pages")
    if pages.isEmpty():
        return pages.select("page_id", "url", F.lit("").alias("text"), F.lit(0).cast("long").alias("n_chars"))
    return extracted(pages, learned(pages), ["page_id", "url"])
