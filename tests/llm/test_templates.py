"""Articles come out of their templates whole. All pages here are made up for the test."""

import html
import re
from collections import Counter

import pytest

from modelcensus.llm.articles import Template, extract_article_text
from modelcensus.llm.markup import parse_page
from modelcensus.llm.queries import read_table, template_extraction
from modelcensus.llm.templates import deduce_templates, extract_main_text, nest_classes
from tests.llm.corpus import generate_text
from tests.support.compare import collect, table, values

PAGES_SCHEMA = (
    "page_id long, url string, html string, host string, template string, text string"
)


def make_pages_df(spark, rows):
    return table(
        spark, [(*row, "clash", "clash", "clash") for row in rows], PAGES_SCHEMA
    )


def article(page_id: int) -> list[str]:
    lengths = [3] if page_id % 10 == 0 else [40] * (1 + page_id % 3)
    return [
        generate_text(page_id, 4),
        *(generate_text(100 * page_id + i + 1, n) for i, n in enumerate(lengths)),
    ]


def make_non_semantic_page(page_id: int) -> str:
    """Build a page where no tag or class name distinguishes the article from boilerplate."""
    title, *paragraphs = article(page_id)
    comments = "".join(
        f'<div class="q"><div class="w">{generate_text(page_id + i, 2)}</div>'
        f"<p>{generate_text(page_id - i, 70)}</div>"
        for i in range(page_id % 4)
    )
    return (
        f'<html><body><div class="a"><p>{generate_text(-1, 150)}</p></div>'
        f'<div class="b"><a href="/{page_id}">{generate_text(-page_id, 9)}</a></div>'
        f'<div class="c" id="item-{page_id}"><h1>{title}</h1><p>{"<p>".join(paragraphs)}'
        f'<p>Tell a friend about us!</p></div><div class="d">{comments}</div>'
        f'<div class="e">{generate_text(-7 * page_id, 12)}</div></body></html>'
    )


def test_template_identifies_article_without_semantic_markup(spark, as_on_a_cluster):
    rows = [
        (n, f"https://Site.example:8080/{n}", make_non_semantic_page(n))
        for n in range(1, 41)
    ]
    expected = [(n, "\n".join(article(n))) for n in range(1, 41)]
    assert (
        values(extract_main_text(make_pages_df(spark, rows)), "page_id", "text")
        == expected
    )
    assert all(
        extract_article_text(parse_page(make_non_semantic_page(n)), Template()) != text
        for n, text in expected
    )


def make_restyled_page(page_id: int, suffix: str, class_names: str = "abcde") -> str:
    """Build a non-semantic page, suffixing the given CSS classes to simulate another layout."""
    return re.sub(
        f'class="([{class_names}])"',
        rf'class="\1{suffix}"',
        make_non_semantic_page(page_id),
    )


def make_flat_page(page_id: int) -> str:
    title, *paragraphs = article(page_id)
    return f"<html><body><h1>{title}</h1><p>{'<p>'.join(paragraphs)}</body></html>"


MIXED_HOSTS = {
    "six": {n: make_restyled_page(n, "x" * (n // 20)) for n in range(20, 140)},
    "one-frame": {
        n: make_restyled_page(n, "x" * (n // 20), "c") for n in range(20, 140)
    },
    "minority": {n: make_restyled_page(n, "x" * (n > 40)) for n in range(1, 241)},
    "mostly-flat": {
        n: make_flat_page(n) if n > 40 else make_non_semantic_page(n)
        for n in range(1, 241)
    },
    "tiny": {n: make_restyled_page(n, "x" * (n // 4)) for n in range(4, 124) if n % 4},
    "families": {
        n: make_restyled_page(n, "x" * (n // 60), "abde").replace(
            '"c"', f'"c{"x" * (n // 10)}"'
        )
        for n in range(60, 420)
    },
}


@pytest.fixture(scope="module")
def mixed_texts(spark) -> dict[str, str]:
    rows = [
        (page_id, f"//{host}.example/{page_id}", page)
        for host, pages in MIXED_HOSTS.items()
        for page_id, page in pages.items()
    ]
    return dict(values(extract_main_text(make_pages_df(spark, rows)), "url", "text"))


@pytest.mark.parametrize("host", MIXED_HOSTS)
def test_infers_template_for_each_host_layout(mixed_texts, host):
    actual = {n: mixed_texts[f"//{host}.example/{n}"] for n in MIXED_HOSTS[host]}
    mismatched_ids = [n for n, text in actual.items() if text != "\n".join(article(n))]
    assert not mismatched_ids, f"{len(mismatched_ids)} of {len(actual)} pages are wrong"


def test_unseen_pages_match_precomputed_templates(spark, as_on_a_cluster):
    rows = [(n, "//six.example", page) for n, page in MIXED_HOSTS["six"].items()]
    holdout_rows = rows[1::20]
    templates_df = deduce_templates(
        make_pages_df(spark, [row for row in rows if row not in holdout_rows])
    )
    actual = values(
        extract_main_text(make_pages_df(spark, holdout_rows), templates_df),
        "page_id",
        "text",
    )
    assert actual == [(n, "\n".join(article(n))) for n, _, _ in holdout_rows]


def test_token_classes_are_nested_and_labelled(spark):
    rows = [
        (n, f"https://site.example/{n}", make_non_semantic_page(n))
        for n in range(1, 21)
    ]
    tokens = collect(deduce_templates(make_pages_df(spark, rows)))
    parent_by_class = {token["vector"]: token["inside"] for token in tokens}
    (root,) = (vector for vector, parent in parent_by_class.items() if parent is None)
    assert Counter(parent_by_class.values()) == {None: 1, root: 2}
    assert sum(token["printed"] for token in tokens) == 2
    assert sum(token["articles"] for token in tokens) == 1
    assert all(token["records"] == (token["vector"] != root) for token in tokens)


def test_flags_out_of_order_tokens_and_overlapping_classes():
    token_positions = {
        1: (10, 0),
        2: (10, 1),
        3: (10, 2),
        4: (10, 3),
        5: (20, 4),
        6: (20, 5),
    }

    def find_misplaced(*tokens: int) -> list[int]:
        return [
            token
            for token, _, is_misplaced in nest_classes(tokens, token_positions)
            if is_misplaced
        ]

    assert find_misplaced(1, 5, 6, 2, 3, 4) == []
    assert find_misplaced(4, 1, 2, 3) == [4]
    assert find_misplaced(1, 5, 2, 6, 3, 4) == [5, 6]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("just  words &amp; &#233;&copy", "just words & é©"),
        ("<P>one<p>t<b>w</b>o<br>three", "one\ntwo\nthree"),
        (
            '<script>x="</p>"</script><style>p{}</style><!-- <p>no --><p title="a>b">yes',
            "yes",
        ),
        ("<p>1 < 2</i></div> holds<p>cut <a hre", "1 < 2\nholds\ncut"),
        (
            "<nav>a long menu of words</nav><p>hi<footer>and a long footer</footer>",
            "hi",
        ),
        ('<p>seen<div hidden>no</div><div style="display: none">no</div>', "seen"),
        (
            "<form><div><p>a page within a form</div><nav>menu</nav></form>",
            "a page within a form",
        ),
        (
            "<article><header><h1>T</h1><p>by me</header><div><p>body</div></article>",
            "T\nbody",
        ),
        (
            "<main><p>text<ul><li>point<li><a href=x>link</a></ul><div id=comments>no",
            "text\npoint",
        ),
        ("<nav>only a menu</nav><div class='ad'>and an advert</div>", ""),
        (
            "<body><div>aside</div><div><h1>T</h1><p>the text</div><div><p>re</div>",
            "T\nthe text",
        ),
        (
            "<table><tr><td>left<td><p>first part<p>second<td>right</table>",
            "first part\nsecond",
        ),
        (
            "<div id=a><h1>T</h1><p>lead<div id=b><p>the body</div></div>",
            "T\nlead\nthe body",
        ),
        (
            "<div><h1>T</h1><section><p>a<p>long one</section><section>b",
            "T\na\nlong one\nb",
        ),
        (
            "<div class='story has-sidebar'><p>the text</div><div id=x>other</div>",
            "the text",
        ),
        pytest.param(
            f"&#{'9' * 5000};&#{'0' * 5000}65;", "\ufffdA", id="long references"
        ),
        pytest.param("<div>" * 20_000 + "deep", "deep", id="deep"),
    ],
)
def test_extracts_article_with_empty_template(page, text):
    assert extract_article_text(parse_page(page), Template()) == text


def test_extracts_articles_from_sample_pages(spark, samples):
    def get_expected_text(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = values(read_table(spark, samples / "sf0.01", "pages"), "page_id", "html")
    actual = values(
        template_extraction(spark, samples / "sf0.01"), "page_id", "text", "n_chars"
    )
    assert actual == [
        (page_id, get_expected_text(page), len(get_expected_text(page)))
        for page_id, page in pages
    ]


def test_handles_edge_case_pages(spark):
    long_text = generate_text(1, 100_000)
    duplicate_rows = [
        (n, "//same.example", f"<p>same<aside>{n}</aside>", "same") for n in range(5)
    ]
    rows = [
        *duplicate_rows,
        *duplicate_rows,
        (None, None, None, ""),
        (7, "no url", "", ""),
        (8, None, f"<p>{long_text}", long_text),
    ]
    actual = values(extract_main_text(make_pages_df(spark, [row[:3] for row in rows])))
    assert Counter(actual) == Counter(
        (page_id, url, text) for page_id, url, _, text in rows
    )
    assert collect(extract_main_text(make_pages_df(spark, []))) == []
