"""Blocks of made-up pages, and what the labeller reads of them."""

from __future__ import annotations

import numpy as np
import pytest

from chainsift.llm import html_text
from chainsift.llm.html_text import Block, block_scores, compose_page, leaf_blocks, train_labeller, vectors


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<html><head><title>t</title><meta charset=x><body><p>One<p>Two", ["One", "Two"]),
        ("<head><style>p{}</style><p>One", ["One"]),
        ("<p>One</p><svg class='icon'/><p>Two</p><svg><text>no</text></svg><p>Three", ["One", "Two", "Three"]),
        ("<p>One<svg><path><p>Two</p><svg><title/><foreignObject><p>no</p></foreignObject></svg>Three", ["One", "Two", "Three"]),
        ("<p>One</p><math/><p>Two</p><object data=x><p>Three", ["One", "Two", "Three"]),
        ("<button>Go<p>One</p><button>no</button><p>Two", ["Go", "One", "Two"]),
        ("<p>One<noscript>no</div></noscript><select><option>no</select>Two", ["One", "Two"]),
        ("<p>One<textarea>no<p>no", ["One"]),
        ("<p>One<script>no</script ><p>Two<script>no<p>no", ["One", "Two"]),
    ],
)
def test_only_ended_elements_hide_text(html, texts):
    assert [b.text for b in leaf_blocks(html)] == texts


def test_outer_elements_count_below_many_class_names():
    inner = tuple(f"name{chr(97 + k)}" for k in range(26)) * 2
    article, aside = vectors([Block(("body", outer, *inner), "Some text.") for outer in ("article", "aside")])
    assert (article != aside).any()


def test_windows_do_not_change_labels(monkeypatch):
    monkeypatch.setattr(html_text, "TRAINING_PAGES", 64)
    words, random = np.array(["some", "words", "of", "text"], object), np.random.default_rng(2)
    net = train_labeller(list(words))
    pages = [vectors(leaf_blocks(compose_page(words, random)[0])) for _ in range(70)] + [vectors([])]
    whole = block_scores(net, pages)
    monkeypatch.setattr(html_text, "WINDOW_BLOCKS", 7)
    for one, other in zip(whole, block_scores(net, pages), strict=True):
        np.testing.assert_allclose(one, other, atol=1e-5)


def test_words_tell_blocks_without_telling_names():
    random = np.random.default_rng(3)
    article, around = [f"story{k}" for k in range(3000)], [f"offer{k}" for k in range(60)]
    net = train_labeller(article, around)
    parts = [(article, 40), (article, 60), (around, 30), (article, 50), (around, 14), (article, 30)]
    html = "<body><div>" + "".join(f"<p>{' '.join(random.choice(words, n))}.</p>" for words, n in parts) + "</div>"
    scores = block_scores(net, [vectors(leaf_blocks(html))])[0]
    assert (scores >= 0.5).tolist() == [words is article for words, _ in parts]


def test_all_words_count():
    one, other = vectors([Block(("p",), "word " * 12 + last) for last in ("this", "that")])
    assert (one != other).any()
