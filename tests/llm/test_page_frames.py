"""Long texts that are not the article, and links inside it.  All pages are made up for the test."""

from __future__ import annotations

import pytest

from plaudit.llm import html_text

ARTICLE = [f"The {k} stones of the river were laid by the people of the town, and it took them a year to do so." for k in range(8)]
OTHER = "I was at the river in the spring and it was as nice as you say, " * 8
BODY = "".join(f"<p>{p}</p>" for p in ARTICLE)


@pytest.mark.parametrize("frame", [
    "<div class=comments><p>{0}</p></div>",
    "<div class=comments><article class=comment><p>{0}</p></article><article class=comment><p>{0}{0}</p></article></div>",
    "<div id=sidebar><div>{0}</div></div>",
    "<div class=cookie-notice>{0}</div>",
    "<div class='advert'><p>{0}</p></div>",
    "<form action=x><p>{0}</p><input></form>",
    "<section role=complementary><p>{0}</p></section>",
])
@pytest.mark.parametrize("page", [
    "<article>{0}</article>{1}", "{1}<main>{0}</main>", "<div>{0}</div>{1}", "<div class=has-sidebar><article>{0}</article>{1}</div>",
])
def test_long_texts_beside_an_article_are_left_out(frame, page):
    html = page.format(BODY, frame.format(OTHER))
    assert html_text.main_text(html) == "\n".join(ARTICLE)


def test_hinted_text_is_content_where_there_is_no_other():
    text = " ".join(OTHER.split())
    assert html_text.main_text(f"<nav>Menu</nav><div class=widget><p>{text}</p></div>") == text


def test_a_lone_link_in_an_article_stays_and_a_list_of_links_goes():
    links = "<ul>" + "".join(f"<li><a href=x>Stones of {k}</a></li>" for k in range(4)) + "</ul>"
    html = f"<article>{BODY}<p>See <a href=y>the full report on the stones</a></p>{BODY}{links}</article>"
    assert html_text.main_text(html).split("\n") == [*ARTICLE, "See the full report on the stones", *ARTICLE]
