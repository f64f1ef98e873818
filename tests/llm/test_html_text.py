"""Visible text of made-up pages that are broken or unusual."""

from __future__ import annotations

import time

import pytest

from chainlab.llm.html_text import visible_text


@pytest.mark.parametrize("page, text", [
    ('<p title="a hidden gem">Gem text</p>', "Gem text"),
    ("<p hidden>no</p><p HIDDEN=''>no</p><p data-x=1 hidden>no</p>yes", "yes"),
    ("<p style='color:red; display : none'>no</p><p title='display:none'>yes</p>", "yes"),
    ("<dialog>closed</dialog><dialog open>open</dialog>", "open"),
    ('<ol start="²"><li>a<li>b</ol>', "1. a\n2. b"),
    ("<ol start=7><li>a<li>b</ol>", "7. a\n8. b"),
    ('<table><tr><td colspan="²">a<td>b</table>', "a  b"),
    ("a&#" + "9" * 5000 + ";b&#x" + "f" * 5000 + ";c&#" + "0" * 5000 + "65;", "a�b�cA"),
    ("<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>", "a  b\n   c\nd  e"),
    ("one <b two", "one"),
    ("a < b <3 c", "a < b <3 c"),
    ("<a href='x>y'>link</a> <a href=x/>next</a>", "link next"),
])
def test_pages(page, text):
    assert "\n".join(line.strip() if "<ol" in page else line for line in visible_text(page).split("\n")) == text


@pytest.mark.parametrize("piece", ["<a ", "<", "<!", "<a b='", '<a b="', "</", "<a =", "&#", "<p>", "<td>", "<!--", "<li"])
def test_broken_megabyte_takes_seconds(piece):
    start = time.process_time()
    visible_text(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 20
