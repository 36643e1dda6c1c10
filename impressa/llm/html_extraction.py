"""Main text of web pages by belief propagation on the page's tree of blocks.

Every block element is a node that either is content or is not. What a node
shows (its tag, the words of its class, id and role, the length of its text and
the share of links in it) speaks for one or the other, and so does its parent:
how likely a tag's elements are content is learned for parents of either kind.
Sum-product messages pass up the tree and down again and give the probability
of each node with all evidence of its page; text of likely nodes is kept.

The model counts labelled pages. Some come with this module: layouts in which
every part is marked. Pages of the corpus that mark their own parts by the
elements ``article``, ``main``, ``nav``, ``header``, ``footer``, ``aside`` and
``form`` are counted as well.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import cycle, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import about

#: Elements whose text is never shown as text of the page.
SILENT = frozenset("head title script style template noscript noframes iframe object svg select option textarea button datalist audio video canvas".split())
#: Elements that stand as blocks of their own.
BLOCKS = frozenset(
    "html body main article section nav aside header footer form div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr td th "
    "blockquote pre figure figcaption address details summary fieldset legend center hgroup dialog menu search hr".split()
)
#: All that a head may hold; anything else ends it, with or without its end tag.
_IN_HEAD = frozenset("html head title base basefont bgsound link meta script style template noscript noframes".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Starting one of these closes an open element of the same group up to the nearest list, table or section.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_SCOPES = frozenset("ul ol dl table div section article main aside body".split())

#: Words in class, id or role that name parts beside the content, and such that name content or what wraps it.
BESIDE_NAMES = (
    "menu nav navigation navbar breadcrumb header masthead footer sidebar side widget banner notice cookie consent gdpr alert popup modal overlay ad ads advert "
    "advertisement sponsor sponsored promo promotion share sharing social related recommended more newsletter subscribe signup login register form search comment "
    "comments reply replies discussion disqus respond pagination pager tags toolbar copyright legal disclaimer hidden complementary contentinfo"
).split()
CONTENT_NAMES = "article content main post entry story text body page".split()
_LANDMARKS = {"article": 1, "main": 1, "nav": 0, "header": 0, "footer": 0, "aside": 0, "form": 0}
_LAYOUT_WEIGHT = 4
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _names_beside(features: list[str]) -> bool:
    """Whether an element's tag or names tell of a part beside the content."""
    return any(_LANDMARKS.get(f[4:]) == 0 if f.startswith("tag=") else f[5:] in BESIDE_NAMES for f in features)


class _Tree(HTMLParser):
    """The blocks of a page: parents, features, labels, and runs of text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.features, self.labels = [-1], [["tag=body"]], [0]
        self.length, self.linked = [0], [0]
        self.runs: list[tuple[int, list[str]]] = []
        self.open = [("body", 0)]
        self.silent: list[str] = []
        self.links = 0
        self.fresh = True
        self.feed(html)
        self.close()
        for node, (length, linked) in enumerate(zip(self.length, self.linked)):
            if not node:
                self.features[node].append(f"beside={any(map(_names_beside, self.features))}")
            if length:
                self.features[node] += [f"length={max(1, min(3, length.bit_length() // 3))}", f"links={round(4 * linked / length)}"]

    def parse_marked_section(self, i, report=1):
        """``<![...`` is a comment up to the next ``>``, whatever it says."""
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag, attrs):
        if self.silent[:1] == ["head"] and (tag == "body" or len(self.silent) == 1 and tag not in _IN_HEAD):
            self.silent.clear()
        if self.silent and self.silent != ["head"]:
            if tag == self.silent[-1] and tag not in _VOID:
                self.silent.append(tag)
        elif tag in SILENT and tag not in self.silent:
            self.silent.append(tag)
        elif self.silent:
            return
        elif tag == "a":
            self.links = 1
        elif tag == "br":
            self.handle_data(" ")
        elif tag in BLOCKS:
            self.links, self.fresh = 0, True
            if tag == "hr":
                return
            if self.open[-1][0] == "p":
                self.open.pop()
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at][0] in _SCOPES:
                    break
                if self.open[at][0] in _CLOSES.get(tag, ()):
                    del self.open[at:]
                    break
            given = {k: v or "" for k, v in attrs}
            if tag in ("html", "body"):
                if "data-content" in given:
                    self.labels[0] = int(given["data-content"])
                return
            names = " ".join(given.get(k, "") for k in ("class", "id", "role"))
            if "hidden" in given or "display:none" in given.get("style", "").replace(" ", ""):
                names += " hidden"
            parent = self.open[-1][1]
            label = int(given["data-content"]) if "data-content" in given else _LANDMARKS.get(tag, self.labels[parent])
            if self.labels[parent] and tag == "header" and "data-content" not in given:
                label = 1
            self.open.append((tag, len(self.parents)))
            self.parents.append(parent)
            self.features.append([f"tag={tag}", *{f"name={n.lower()}" for n in _NAME.findall(names)}])
            self.labels.append(label)
            self.length.append(0)
            self.linked.append(0)

    def handle_endtag(self, tag):
        if self.silent:
            if tag == "head" == self.silent[0]:
                self.silent.clear()
            elif tag == self.silent[-1]:
                self.silent.pop()
        elif tag == "a":
            self.links = 0
        elif tag in BLOCKS:
            self.links, self.fresh = 0, True
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at][0] == tag:
                    del self.open[at:]
                    break

    def handle_data(self, data):
        if self.silent == ["head"] and not data.isspace():
            self.silent.clear()
        if self.silent:
            return
        node = self.open[-1][1]
        if self.fresh:
            self.runs.append((node, []))
            self.fresh = False
        self.runs[-1][1].append(data)
        size = len(data) if not data.isspace() else 0
        self.length[node] += size
        self.linked[node] += size * self.links


@dataclass
class BlockModel:
    """Log potentials of features (for either kind of node) and of tags under parents of either kind."""

    evidence: dict[str, tuple[float, float]] = field(default_factory=dict)
    links: dict[str, np.ndarray] = field(default_factory=dict)
    root: np.ndarray = field(default_factory=lambda: np.log([0.5, 0.5]))

    def content(self, trees: list[_Tree]) -> list[np.ndarray]:
        """The probability of every node of every tree that it is content."""
        sizes = [len(t.parents) for t in trees]
        first = np.cumsum([0, *sizes])
        parents = np.concatenate([np.array(t.parents) + (f if f else 0) for t, f in zip(trees, first)])
        roots = first[:-1]
        parents[roots] = -1
        local, links, depth = np.zeros((first[-1], 2)), np.zeros((first[-1], 2, 2)), np.zeros(first[-1], dtype=int)
        unknown = self.links["tag=div"]
        node = 0
        for tree in trees:
            for parent, features in zip(tree.parents, tree.features):
                for feature in features:
                    found = self.evidence.get(feature)
                    if found:
                        local[node, 0] += found[0]
                        local[node, 1] += found[1]
                links[node] = self.links.get(features[0], unknown)
                depth[node] = depth[parents[node]] + 1 if parent >= 0 else 0
                node += 1
        # Siblings are much alike, so what many of them show counts less than as often.
        below = np.flatnonzero(parents >= 0)
        local[below] /= np.sqrt(np.bincount(parents[below], minlength=len(parents))[parents[below], None])
        local[roots] += self.root
        order = np.argsort(depth, kind="stable")
        levels = np.split(order, np.searchsorted(depth[order], np.arange(1, depth.max() + 1)))
        belief, upward = local.copy(), np.zeros_like(local)
        for level in levels[:0:-1]:  # from the leaves up
            upward[level] = np.logaddexp(links[level, :, 0] + belief[level, None, 0], links[level, :, 1] + belief[level, None, 1])
            np.add.at(belief, parents[level], upward[level])
        for level in levels[1:]:  # and down again, without what the node itself had told its parent
            above = belief[parents[level]] - upward[level]
            belief[level] += np.logaddexp(links[level, 0] + above[:, :1], links[level, 1] + above[:, 1:])
        probability = 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -700, 700)))
        return np.split(probability, first[1:-1])

    def extract(self, pages: list[str | None], threshold: float = 0.5) -> list[str]:
        """The main text of each page; empty for null and empty pages."""
        trees = [_Tree(p or "") for p in pages]
        texts = []
        for tree, likely in zip(trees, self.content(trees) if trees else []):
            blocks = (" ".join("".join(run).split()) for node, run in tree.runs if likely[node] > threshold)
            texts.append(" ".join(b for b in blocks if b))
        return texts


def labelled_layouts() -> Iterator[str]:
    """Pages whose parts are marked by ``data-content``: 1 for main text, 0 for the rest."""
    words = cycle("a page has many parts and some of them are the text that readers came for".split())
    say = lambda n: " ".join(next(words) for _ in range(n)) + "."
    others = (  # what else a text may be made of
        lambda n: f"<ul>{f'<li>{say(n)}</li>' * 3}</ul>",
        lambda n: f"<ol><li><p>{say(n)}</p></li><li>{say(2)}</li></ol>",
        lambda n: f"<table><caption>{say(3)}</caption><thead><tr><th>{say(1)}</th><th>{say(1)}</th></tr></thead><tbody>{f'<tr><td>{say(1)}</td><td>{say(n)}</td></tr>' * 3}</tbody></table>",
        lambda n: f"<pre>{say(n)}</pre>",
        lambda n: f"<blockquote>{say(n)}</blockquote><blockquote><p>{say(n)}</p></blockquote>",
        lambda n: f"<figure><img><figcaption>{say(n)}</figcaption></figure>",
        lambda n: f"<details><summary>{say(3)}</summary><p>{say(n)}</p>{say(n)}</details>",
        lambda n: f"<dl><dt>{say(1)}</dt><dd>{say(n)}</dd><dt>{say(2)}</dt><dd>{say(3)}</dd></dl>",
        lambda n: f"<h2>{say(3)}</h2><div>{say(n)}</div><section><h3>{say(2)}</h3><p>{say(n)}</p></section><address>{say(3)}</address>",
        lambda n: f"<ul><li><a>{say(2)}</a> {say(n)}</li><li><a>{say(3)}</a></li></ul><h4>{say(2)}</h4>",
    )
    blocks = lambda k: [f"<p>{say((7 * k + 23 * i) % 60 + 1)}</p>" + others[(k + i) % len(others)](k % 20 + 1) * (i % 3 == 1) for i in range(k % 7 + 1)]
    paragraphs = lambda k: f"<h1>{say(6)}</h1>" + "".join(blocks(k))
    beside = (
        lambda: "<ul>" + f"<li><a>{say(2)}</a></li>" * 5 + "</ul>",
        lambda: f"<p>{say(12)}</p>",
        lambda: say(9),
        lambda: f"<h3>{say(2)}</h3><p>{say(70)}</p><p>{say(20)}</p>",
    )
    holders = ["<article>", "<main>", *(f'<div class="{n}">' for n in CONTENT_NAMES), "<section>", "<div>"]
    for k, (name, (shape, inside)) in enumerate(product(BESIDE_NAMES, enumerate((False, True, False, True)))):
        holder, part = holders[k % len(holders)], beside[shape]()
        tag = ("div", "section", "div", "aside", "ul")[k % 5] if shape else "div"
        aside = f'<{tag} data-content="0" class="{name}">{part}</{tag}>'
        text = holder.replace(">", ' data-content="1">') + paragraphs(k) + aside * inside + f"<p>{say(30)}</p></{re.match('<(.*?)[ >]', holder)[1]}>"
        wrapper = CONTENT_NAMES[k % len(CONTENT_NAMES)] if k % 3 == 0 else "wrapper" * (k % 12 == 1)
        yield (
            f'<body data-content="0"><header>{say(3)}</header><nav>{beside[0]()}</nav><div class="{wrapper}" data-content="0">{aside * (not inside)}{text}</div>'
            f"<form>{say(4)}</form><aside>{part}</aside><footer>{say(9)}</footer></body>"
        )
    for k in range(120):  # pages that hold nothing but their text
        text = paragraphs(k) if k % 4 else say(5 * k + 1)
        yield f'<body data-content="1">{text}</body>'
        yield f'<body data-content="1"><div class="{("wrapper", "container", *CONTENT_NAMES)[k % 10]}"><p>{say(k % 9 + 1)}</p></div></body>'


def _counts(pages: list[str]) -> Counter:
    """How often each feature, and each tag under either kind of parent, goes with either label."""
    counts: Counter = Counter()
    for tree in map(_Tree, pages):
        for parent, features, label in zip(tree.parents, tree.features, tree.labels):
            counts.update((f, -1, label) for f in features)
            counts[features[0], tree.labels[parent] if parent >= 0 else 2, label] += 1
    return counts


def train(pages: DataFrame | None = None, sample_rows: int = 2_000, smoothing: float = 0.5) -> BlockModel:
    """Count the labelled layouts and about ``sample_rows`` of those ``pages`` whose ``html`` has landmarks."""
    # Pages of one corpus use few elements in their texts; the layouts, which use all, weigh as much as several pages.
    counts = Counter({key: _LAYOUT_WEIGHT * n for key, n in _counts(list(labelled_layouts())).items()})
    if pages is not None:
        marked = about(pages.select("html").where(F.lower("html").rlike("<(article|main)[ >]")), sample_rows, "html")

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame([(*k, n) for k, n in _counts(batch["html"].tolist()).items()], columns=["feature", "parent", "label", "n"])

        learned = marked.mapInPandas(count, "feature string, parent int, label int, n long").where("feature not like 'name=%' or n > 1")
        for row in learned.groupBy("feature", "parent", "label").agg(F.sum("n").alias("n")).collect():
            counts[row.feature, row.parent, row.label] += row.n
    model = BlockModel()
    totals: Counter = Counter()
    for (feature, parent, label), n in counts.items():
        totals[feature.partition("=")[0], parent, label] += n
    for feature in {f for f, _, _ in counts}:
        family = feature.partition("=")[0]
        seen = np.array([counts[feature, -1, y] for y in (0, 1)], dtype=np.float64)
        if family == "tag":  # a tag that is rare under one kind of parent is taken as under any
            usual = (seen + smoothing) / (seen + smoothing).sum()
            table = np.array([[counts[feature, p, y] for y in (0, 1)] for p in (0, 1)]) + 2 * usual
            model.links[feature] = np.log(table / table.sum(axis=1, keepdims=True))
        elif family == "name":  # names are given to parts beside the text far more often than to the text
            model.evidence[feature] = tuple(np.log((seen + smoothing / 10) / (seen + smoothing / 10).sum()))
        else:
            model.evidence[feature] = tuple(np.log((seen + smoothing) / ([totals[family, -1, y] + 1 for y in (0, 1)])))
    return model


def extract(pages: DataFrame, model: BlockModel) -> DataFrame:
    """Add ``text``, the main text of ``html``; it replaces a column of that name."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def main_text(html: pd.Series) -> pd.Series:
        values = html.tolist()
        return pd.Series([t for at in range(0, len(values), 500) for t in shared.value.extract(values[at : at + 500])], dtype=object)

    return pages.withColumn("text", main_text("html"))
