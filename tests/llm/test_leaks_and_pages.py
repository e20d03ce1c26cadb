"""Benchmark search against plain edit distances in several scripts, and pages as browsers read them.

All texts and pages are made up for the tests.
"""

import random
import time

import numpy as np
import pytest

from medalstar.llm import leaks
from medalstar.llm.html_text import render

LETTERS = {"latin": "abcdeé", "cyrillic": "абвгде", "chinese": "的一是不了人我在有他这中大来上"}


def fewest_edits(item, text):
    """Edits that turn the item into the piece of the text nearest to it."""
    costs = np.zeros(len(text) + 1, int)
    for i, char in enumerate(item, start=1):
        new = np.r_[i, np.minimum(costs[1:] + 1, costs[:-1] + [char != c for c in text])]
        costs = np.minimum.accumulate(new - np.arange(len(new))) + np.arange(len(new))
    return int(costs.min())


@pytest.mark.parametrize("script", LETTERS)
def test_all_passages_within_the_edits_are_found(script, monkeypatch):
    monkeypatch.setattr(leaks, "MOST_HITS", 50)
    pick = random.Random(script)

    def text(n):
        return "".join(pick.choice(LETTERS[script]) for _ in range(n))

    items = [(k, text(n)) for k, n in enumerate([8, 9, 10, 15, 16, 19, 20, 25, 29, 31, 40, 70, 120] * 2)]
    texts = []
    for _, item in items:
        for edits in range(0, len(item) // 10 + 3):
            chars = list(item)
            for _ in range(edits):
                at = pick.randrange(len(chars))
                chars[at] = pick.choice(["", text(1), chars[at] + text(1)])
            texts.append(text(pick.randrange(60)) + "".join(chars) + text(pick.randrange(60)))
    found = {(t, key): edits for index in leaks.indexes(tuple(items), 0.1) for t, key, edits, _ in index.search(texts)}
    want = {(t, key): fewest_edits(item, body) for t, body in enumerate(texts) for key, item in items}
    want = {pair: edits for pair, edits in want.items() if edits <= leaks.edit_budget(len(items[pair[1]][1]))}
    assert found.keys() == want.keys()
    assert all(want[pair] <= edits <= leaks.edit_budget(len(items[pair[1]][1])) for pair, edits in found.items())


def test_long_texts_that_match_nothing_are_passed_quickly(monkeypatch):
    pick = random.Random(1)
    signs = [chr(c) for c in range(0x4E00, 0x5200)]
    items = tuple((k, "".join(pick.choices(signs, k=500))) for k in range(20))
    start = time.perf_counter()
    assert not [*leaks.indexes(items, 0.1)[0].search(["".join(pick.choices(signs, k=1_000_000))])]
    assert time.perf_counter() - start < 20


@pytest.mark.parametrize(("html", "text"), [
    ("<!-->Hello", "Hello"),
    ("<!--->Hello<!-- no --!>you", "Helloyou"),
    ("a<img alt=\"5\" tall\">b", "a5b"),
    ("<a title='it>s'>x</a> <a href=\"y>z</a>", "x z"),
    ("<ol start=5><li>a<li>b<li value=9>c<li>d</ol>", "5. a\n6. b\n9. c\n10. d"),
    ("<ol start=0><li>a<li>b</ol>", "0. a\n1. b"),
    ("<table><tr><td colspan=2>wide<td>c<tr><td>a<td>b<td>d</table>", "wide  | c\na | b | d"),
    ("<table><tr><td colspan=2>much wider<td>c<tr><td>a<td>b<td>d</table>", "much wider | c\na | b      | d"),
    ("x </> y <? z ?> w", "x y w"),
    ("1 < 2 and 3 > 2", "1 < 2 and 3 > 2"),
    ("seen <a href=unseen", "seen"),
])
def test_pages_are_read_as_browsers_do(html, text):
    assert render(html) == text


@pytest.mark.parametrize("piece", ["<a href=\"x>y</a> ", "<a href='x ", "<a b=\">\" ", "<!-- x ", "<a <b ", "</x "])
def test_unclosed_markup_takes_linear_time(piece):
    def seconds(n):
        start = time.perf_counter()
        render(piece * n)
        return time.perf_counter() - start

    seconds(1000)
    assert seconds(40_000) < 5
