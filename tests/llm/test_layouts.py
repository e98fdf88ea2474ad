"""Hosts with unlike layouts all give their articles. All pages here are made up for the test."""

import pytest

from modelcensus.llm.templates import extract_main_text
from tests.llm.corpus import generate_text
from tests.support.compare import table, values

PAGES_PER_HOST = 30

LAYOUTS = {
    "semantic": (
        "<header><h1>{site}</h1>{menu}</header><main><article>{title}{body}</article>"
        "<section id=comments>{remarks}</section></main><aside>{teaser}</aside>"
        "<footer>{notice}</footer>"
    ),
    "named": (
        "<div class=top>{menu}</div><div class=cookie>{notice}</div><div id=content>"
        "<div class=post>{title}{body}<div class=ad>{teaser}</div></div>"
        "<div class=comments>{remarks}</div></div><div class=bottom>{site}</div>"
    ),
    "obscure": (
        "<div class=k>{menu}</div><div class=m><p>{notice}</div><div class=n>"
        "<div class=r>{title}{body}</div><div class=s><p>{teaser}</div></div>"
        "<div class=t>{remarks}</div>"
    ),
    "nameless": (
        "<div>{menu}</div><div><p>{notice}</div><div><div>{title}{body}</div>"
        "<div><p>{teaser}</div></div><div>{remarks}</div>"
    ),
    "table": (
        "<table><tr><td colspan=3>{site}<tr><td>{menu}<td>{title}{body}<td>{teaser}"
        "<tr><td colspan=3>{remarks}<tr><td colspan=3>{notice}</table>"
    ),
    "wrapped": (
        "<div class=ticker>{teaser}</div><div class=content-sidebar-wrap>"
        "<div class=entry>{title}{body}</div><div class=sidebar>{menu}{notice}</div></div>"
    ),
    "flagged": (
        "<div class=ticker>{teaser}</div><div class='post comments-open'>{title}{body}</div>"
        "<div class=end>{site}</div>"
    ),
    "form": (
        "<div class=ticker>{teaser}</div><form id=page><div class=top>{menu}</div>"
        "<div class=story>{title}{body}<form><label>Search</label><input></form></div></form>"
    ),
    "threaded": (
        "<nav>{menu}</nav><article>{title}<div class=text>{body}</div>"
        "<section class=talk><h2>What readers say</h2>{remarks}</section></article><p>{notice}"
    ),
    "flat": "{menu}{title}{body}<hr><p class=small>{notice}</p>",
}


def article(page_id: int) -> list[str]:
    lengths = [5] if page_id % 10 == 0 else [45] * (1 + page_id % 4)
    return [
        generate_text(page_id, 4),
        *(generate_text(100 * page_id + i + 1, n) for i, n in enumerate(lengths)),
    ]


def page(layout: str, page_id: int) -> str:
    title, *paragraphs = article(page_id)
    comments = (
        generate_text(50_000 + 10 * page_id + i, 25) for i in range(page_id % 3)
    )
    parts = {
        "site": "The Daily Example",
        "menu": f"<ul>{''.join(f'<li><a href=/{n}>{generate_text(n, 1)}</a>' for n in range(5))}</ul>",
        "notice": generate_text(70_000, 60),
        "teaser": generate_text(80_000 + page_id, 12),
        "title": f"<h1>{title}</h1>",
        "body": "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        "remarks": "".join(f"<div><p>{comment}</p></div>" for comment in comments),
    }
    return f"<html><head><title>{title}</title></head><body>{layout.format(**parts)}</body></html>"


@pytest.fixture(scope="module")
def texts(spark) -> dict[str, str]:
    rows = [
        (page_id, f"https://{host}.example/{page_id}", page(layout, page_id))
        for host, layout in LAYOUTS.items()
        for page_id in range(PAGES_PER_HOST)
    ]
    pages = table(spark, rows, "page_id long, url string, html string")
    return dict(values(extract_main_text(pages), "url", "text"))


@pytest.mark.parametrize("host", LAYOUTS)
def test_extracts_article_from_every_page(texts, host):
    extracted = {n: texts[f"https://{host}.example/{n}"] for n in range(PAGES_PER_HOST)}
    assert {
        n: text for n, text in extracted.items() if text != "\n".join(article(n))
    } == {}
