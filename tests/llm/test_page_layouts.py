"""Articles in the layouts and languages that pages on the web have. All pages are made up."""

import pytest

from encore.llm.html_text import main_text

MENU = '<nav><ul><li><a href="/">Home</a></li><li><a href="/a">About</a></li></ul></nav>'
PLAIN_MENU = '<div><a href="/">Home</a> <a href="/a">About us</a></div>'
FOOT = '<div class="site-footer">All rights reserved by the owners of this page, who are very proud of it.</div>'
TEXTS = {
    "en": "The river had risen in the night, and the people of the village went to see what was left of the old bridge. ",
    "de": "Der Fluss war in der Nacht gestiegen, und die Leute aus dem Dorf gingen zu der alten Brücke, um sie zu sehen. ",
    "ru": "Ночью река поднялась, и жители деревни пошли посмотреть, что осталось от старого моста у мельницы. ",
    "zh": "夜里河水上涨,村里的人都去看那座旧桥还剩下什么,孩子们站在岸边,老人们说起从前的洪水。",
    "ja": "夜のうちに川の水が増え、村の人々は古い橋がどうなったのかを見に行きました。子供たちは岸に立っていました。",
    "el": "Τη νύχτα το ποτάμι φούσκωσε και οι κάτοικοι του χωριού πήγαν να δουν τι απέμεινε από το παλιό γεφύρι. ",
    "ar": "ارتفع النهر في الليل، وذهب أهل القرية ليروا ما بقي من الجسر القديم قرب الطاحونة وكان الأطفال على الضفة. ",
}


def _page(body):
    return f"<html><head><title>x</title></head><body>{body}</body></html>"


@pytest.mark.parametrize("language", TEXTS)
def test_plain_boxes_in_many_languages(language):
    paragraphs = [(TEXTS[language] * n).strip() for n in (3, 4)]
    boxes = "".join(f"<div>{text}</div>" for text in paragraphs)
    assert main_text(_page(f"{PLAIN_MENU}<div>{boxes}</div>{FOOT}")) == "\n".join(paragraphs)


@pytest.mark.parametrize(
    ("before", "after"),
    [
        ('<div class="has-sidebar"><article>', "</article></div>"),
        ('<div class="layout no-sidebar">', "</div>"),
        ('<div class="content sidebar-left"><main>', "</main></div>"),
        ('<article><div class="elementor-widget">', "</div></article>"),
        ('<form method="post" action="./page.aspx">', "</form>"),
        ('<form><div class="widget"><article>', "</article></div></form>"),
    ],
)
def test_wrapped_articles(before, after):
    title, text = "What the river left", TEXTS["en"] * 3
    side = '<div class="sidebar"><p>Subscribe to our letter and get the news of the day.</p></div>'
    page = _page(f"{MENU}{before}<h1>{title}</h1><p>{text}</p><p>{text}</p>{after}{side}{FOOT}")
    assert main_text(page) == "\n".join([title, text.strip(), text.strip()])


def test_article_in_many_widgets():
    boxes = "".join(f'<div class="widget text"><p>{text * 2}</p></div>' for text in (TEXTS["en"], TEXTS["de"]))
    expected = "\n".join(["News", *((TEXTS[c] * 2).strip() for c in ("en", "de"))])
    assert main_text(_page(f"{MENU}<article><h1>News</h1>{boxes}</article>{FOOT}")) == expected


def test_page_within_one_form_keeps_its_parts_apart():
    inner = f'{MENU}<div class="sidebar"><p>{TEXTS["de"]}</p></div><p>{TEXTS["en"] * 8}</p>{FOOT}'
    assert main_text(_page(f"<form>{inner}</form>")) == (TEXTS["en"] * 8).strip()


def test_linked_headline_stays_and_linked_list_goes():
    listed = "".join(f'<li><a href="/{i}">Other story {i}</a></li>' for i in range(5))
    page = f'<article><h2><a href="/self">The bridge</a></h2><p>{TEXTS["en"]}</p></article><ul>{listed}</ul>'
    assert main_text(_page(MENU + page)) == "The bridge\n" + TEXTS["en"].strip()


def test_comments_and_adverts_stay_out_however_long():
    comments = f'<ol class="comment-list"><li><article class="comment">{TEXTS["en"] * 20}</article></li></ol>'
    advert = f'<div class="ad">{TEXTS["de"] * 5}</div>'
    page = _page(f"{advert}<article><h1>Short</h1><p>A short story of the day.</p></article>{comments}")
    assert main_text(page) == "Short\nA short story of the day."
