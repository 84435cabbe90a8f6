"""Main-text extraction: a linear-chain conditional random field over a page's leaf blocks.

Each block is main text or not, judged by its ancestors' tags, class names and
the shape of its text, together with the labels of its neighbours. The weights
are trained on labelled pages, and the best labels of a page are found by the
Viterbi algorithm.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.html_blocks import block_features, leaf_blocks

#: Class names that templates give to what is not the article, and to what is.
ASIDE_NAMES = {
    "nav": "menu nav navbar navigation breadcrumb breadcrumbs topbar toolbar pagination pager skip tabs",
    "header": "header masthead banner logo brand site top",
    "footer": "footer bottom copyright legal colophon credits imprint",
    "aside": "sidebar aside widget related recommended trending popular rail tags archive categories author bio",
    "div": "ad ads advert advertisement sponsor sponsored promo promotion cookie cookies consent notice gdpr alert popup "
           "modal overlay newsletter subscribe signup paywall share sharing social search login hidden disclaimer",
    "form": "form search contact subscribe login signup",
    "section": "comments comment reply replies responses discussion disqus reviews respond thread feedback",
}
MAIN_NAMES = "content article post entry main story body text page single prose wrapper container blog news".split()


@dataclass(frozen=True)
class BlockModel:
    """Weight of each feature for main text, and of each pair of neighbouring labels."""

    weight: dict[str, float]
    step: np.ndarray

    def labels(self, features: Iterator[list[str]]) -> list[bool]:
        """The best sequence of labels, by Viterbi."""
        (oo, om), (mo, mm) = self.step.tolist()
        other, main, back = 0.0, 0.0, []
        for names in features:
            own = sum(map(self.weight.get, names, [0.0] * len(names)))
            from_main = (other + oo < main + mo, other + om < main + mm)
            other, main = max(other + oo, main + mo), max(other + om, main + mm) + own
            back.append(from_main)
        label, out = main > other, []
        for from_main in reversed(back):
            out.append(label)
            label = from_main[label]
        return out[::-1]


def train_blocks(pages: list[tuple[list[list[str]], list[int]]], epochs: int = 12, rate: float = 0.5,
                 decay: float = 1e-4) -> BlockModel:
    """Maximize the likelihood of labelled pages, (features, label) per block, by stochastic gradient ascent."""
    names = {n: i for i, n in enumerate(sorted({n for rows, _ in pages for row in rows for n in row}))}
    coded = [([np.array([names[n] for n in row]) for row in rows], np.array(label)) for rows, label in pages if rows]
    weight, step, rng = np.zeros(len(names)), np.zeros((2, 2)), np.random.default_rng(2)
    for epoch in range(epochs):
        pace = rate / (1 + epoch / 4)
        for k in rng.permutation(len(coded)):
            rows, label = coded[k]
            n, move = len(rows), np.exp(step)
            own = np.stack([np.ones(n), np.exp(np.clip([weight[r].sum() for r in rows], -30, 30))], 1)
            ahead, behind = np.empty((n, 2)), np.ones((n, 2))
            ahead[0] = own[0] / own[0].sum()
            for i in range(1, n):
                ahead[i] = ahead[i - 1] @ move * own[i]
                ahead[i] /= ahead[i].sum()
            for i in range(n - 2, -1, -1):
                behind[i] = move @ (own[i + 1] * behind[i + 1])
                behind[i] /= behind[i].sum()
            share = ahead * behind
            share = share[:, 1] / share.sum(1)
            weight *= 1 - pace * decay
            for row, gap in zip(rows, label - share, strict=True):
                weight[row] += pace * gap
            for i in range(1, n):
                pair = ahead[i - 1][:, None] * move * (own[i] * behind[i])
                step -= 0.1 * pace * pair / pair.sum()
                step[label[i - 1], label[i]] += 0.1 * pace
    return BlockModel({n: float(weight[i]) for n, i in names.items()}, step)


def labelled_pages(count: int = 600, seed: int = 4) -> Iterator[tuple[str, set[str]]]:
    """Made-up pages in varied templates, with the set of their main-text blocks. Every word is a filler."""
    rng = random.Random(seed)
    serial = iter(range(1 << 30))

    def words(least: int, most: int) -> str:
        return " ".join(f"w{next(serial)}" for _ in range(rng.randint(least, most))) + rng.choice(["", ".", ".", "."])

    def aside(tag: str) -> str:
        name = rng.choice(ASIDE_NAMES[tag].split())
        outer = tag if rng.random() < 0.6 else "div"
        mark = f' {rng.choice(["class", "class", "id"])}="{name}"' if outer == "div" or rng.random() < 0.5 else ""
        heading = rng.choice(["h1", "h2", "h3", "h4"])
        inner = "".join(rng.choice([f'<li><a href="#">{words(1, 3)}</a></li>', f"<p>{words(2, 50)}</p>", words(2, 30),
                                    f"<{heading}>{words(1, 6)}</{heading}>"]) for _ in range(rng.randint(1, 4)))
        return f"<{outer}{mark}>{inner}</{outer}>"

    for _ in range(count):
        main: set[str] = set()

        def text(tag: str, least: int, most: int, main: set[str] = main) -> str:
            said = words(least, most)
            main.add(said)
            return f"<{tag}>{said}</{tag}>"

        body = [text("h1", 2, 12)]
        for _ in range(rng.randint(1, 8)):
            body.append(text(rng.choice(["p"] * 6 + ["h2", "li", "blockquote", "pre", "td", "div"]), 1, 90))
            if rng.random() < 0.15:
                body.append(aside(rng.choice(["div", "aside", "form", "nav", "section"])))
        name = rng.choice(MAIN_NAMES)
        opening = rng.choice(["article", "article", "main", f'div class="{name}"', f'div id="{name}"',
                              f'section class="{name}"', "div"])
        article = f"<{opening}>{''.join(body)}</{opening.split()[0]}>"
        before = [aside(t) for t in ("header", "nav", "div", "aside") if rng.random() < 0.6]
        after = [aside(t) for t in ("section", "aside", "div", "form", "footer") if rng.random() < 0.6]
        yield f"<html><body>{''.join(before)}{article}{''.join(after)}</body></html>", main


def default_model() -> BlockModel:
    """A model trained on `labelled_pages`."""
    pages = []
    for html, main in labelled_pages():
        blocks = leaf_blocks(html)
        pages.append((list(block_features(blocks)), [int(text in main) for text, _, _ in blocks]))
    return train_blocks(pages)


def main_text(html: str | None, model: BlockModel) -> str:
    blocks = leaf_blocks(html)
    return "\n".join(b[0] for b, keep in zip(blocks, model.labels(block_features(blocks)), strict=True) if keep)


def extract_main_text(pages: DataFrame, model: BlockModel, html: str = "html") -> DataFrame:
    """pages with a column `main_text`: the article's blocks, one per line; empty if there are none or html is null.

    Every row comes back once; a column called `main_text` is replaced.
    """
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in batches:
            yield pd.Series([main_text(x, model) for x in part], dtype=object)

    return pages.withColumn("main_text", F.pandas_udf(extract, "string").asNondeterministic()(F.col(html)))
