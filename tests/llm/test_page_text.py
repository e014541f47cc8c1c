"""The block labeller: parsing, gradients, and pages it has not been trained on."""

import os
import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from tally.llm import page_text
from tally.llm.page_text import Labeller, blocks_of, extract, page_texts, train

WORDS = "river stone early light house walked under green table slowly after rain the of and to a in was".split()


def prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n)).capitalize() + "."


def page(rng, plain):
    """A made-up page and its main text."""
    title, parts = prose(rng, 5), [prose(rng, rng.randrange(4, 60)) for _ in range(rng.randrange(1, 8))]
    body = f"<h1>{title}</h1>" + "".join(f"<p>{p}" for p in parts)
    menu = "".join(f"<li><a href='/{w}'>{w}</a>" for w in rng.sample(WORDS, 4))
    if plain:
        html = f"<div class='navbar'><ul>{menu}</ul></div><div class='content'>{body}</div><div class='comments'><p>{prose(rng, 20)}</div><div id='footer' class='footer'>{prose(rng, 6)}</div>"
    else:
        html = f"<nav><ul>{menu}</ul></nav><article>{body}</article><footer>{prose(rng, 6)}</footer>"
    return f"<html><head><title>{title}</title><script>var a='<p>';</script></head><body>{html}</body></html>", "\n".join([title, *parts])


def test_blocks():
    html = "<title>t</title><p>a&nbsp;&amp; <b>b</b>\n c<br>d<div>e<script>x</script>f</div><ul><li>g<li>h</ul>&lt;i&gt;<style>y</style><!-- z -->"
    assert [b.text for b in blocks_of(html)] == ["a & b c d", "ef", "g", "h", "<i>"]
    assert blocks_of(None) == blocks_of("") == blocks_of("<p> </p>") == []


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    model = Labeller()
    model.weights = {k: w.astype(np.float64) for k, w in model.weights.items()}
    x, mask = rng.normal(size=(5, 3, page_text._INPUTS)), np.array([[1, 1, 1], [1, 1, 1], [1, 1, 0], [1, 0, 0], [1, 0, 0]], bool)
    label = rng.integers(0, 2, mask.shape)

    def loss():
        p = model.score(x, mask)
        return -(np.log(np.where(label, p, 1 - p)) * mask).sum() / mask.sum()

    for name, grad in model.gradients(x, mask, label).items():
        flat, at = model.weights[name].reshape(-1), rng.integers(model.weights[name].size)
        old = flat[at]
        flat[at] = old + 1e-3
        up = loss()
        flat[at] = old - 1e-3
        down = loss()
        flat[at] = old
        assert abs((up - down) / 2e-3 - grad.reshape(-1)[at]) < 1e-4, name


def test_pages_of_another_make():
    rng = random.Random(1)
    model = train([page(rng, plain=False)[0] for _ in range(120)])
    for plain in (False, True):
        pages = [page(rng, plain) for _ in range(60)]
        right = sum(a == b for a, (_, b) in zip(extract(model, [h for h, _ in pages]), pages, strict=True))
        assert right >= 54


def test_long_and_deep_pages_stay_small():
    """A table of many cells and deeply nested elements, next to short pages."""
    model = Labeller()
    short = ["<p>some words"] * 127
    cells = "<table><tr>" + "<td>cell" * 50_000
    deep = "<div>text " * 30_000 + "</div></b>" * 30_000
    tracemalloc.start()
    texts = extract(model, [cells, deep, *short])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(texts) == 129 and peak < 300 << 20
    blocks = blocks_of(deep)
    assert len(blocks) == 30_000 and len(blocks[-1].path.labels()) == 30_000
    assert texts[2] == extract(model, short[:1])[0]


def test_table_with_odd_rows(spark, data_root):
    pages = spark.read.parquet(os.path.join(data_root, "sf0.001", "pages.parquet"))
    odd = spark.createDataFrame([(None, None, None), (1, "u", ""), (1, "u", "<article><p>" + "long words " * 50_000)], "page_id bigint, url string, html string")
    everything = pages.select("page_id", "url", "html").unionByName(odd).withColumns({"text": F.lit("clash"), "n_chars": F.lit("clash")})
    got = page_texts(everything).collect()
    assert len(got) == pages.count() + 3
    assert all(r.n_chars == len(r.text) for r in got)
    assert sum(r.text == "" for r in got) <= 3 and sum(r.n_chars > 500_000 for r in got) == 1
    assert page_texts(odd.limit(0)).count() == 0
