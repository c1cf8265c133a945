"""What belongs to an article and what doesn't.  All pages are made up."""

from __future__ import annotations

import time

import pytest

from farebox.llm.main_text import main_blocks

PROSE = "This is what they said about the house and the people who were in it, and it was not for them to know. " * 3
FIGURES = "Anna Berg 12, Carl Dahl 14, Erik Falk 9, Greta Holm 31, Ida Jonsson 7, Karl Lind 22, Maja Nord 18, " * 3
NOTICE = "Cookies help deliver services. Using services means accepting cookies. Learn more, manage cookies, privacy settings. " * 3


def page(*parts):
    return f"<body><nav><a href=x>Home</a></nav><article><h1>Title</h1><p>{PROSE}</p>{''.join(parts)}</article><footer>Imprint</footer></body>"


@pytest.mark.parametrize("part, kept", [
    (f"<p>{FIGURES}</p>", [FIGURES]),
    (f"<div class='market-share'>{PROSE}</div>", [PROSE]),
    (f"<div class='share-buttons'>{PROSE}</div>", []),
    (f"<div id='cookieBanner'>{PROSE}</div>", []),
    (f"<p>{NOTICE}</p>", []),
    ("<ul>" + "".join(f"<li><a href=x>Report of the year {n} on houses</a></li>" for n in (1, 2, 3)) + "</ul>",
     [f"Report of the year {n} on houses" for n in (1, 2, 3)]),
    ("<ul>" + "".join(f"<li><a href=x>{n}</a></li>" for n in ("News", "Sport", "About us")) + "</ul>", []),
])
def test_only_what_surrounds_an_article_goes(part, kept):
    expected = ["Title", PROSE.strip(), *(text.strip() for text in kept)]
    assert main_blocks(page(part)) == expected


def test_many_open_elements_take_linear_time():
    begin = time.process_time()
    assert "end" in main_blocks("<div>" * 40_000 + "</p>" * 40_000 + "<article><p>end")
    assert time.process_time() - begin < 10
