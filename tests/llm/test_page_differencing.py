"""The web pages and host names in these tests are synthetic."""

import re
from html import unescape
from itertools import product
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from carelake.llm import queries
from carelake.llm.markup import CHROME, parse_page
from carelake.llm.page_differencing import longest_common_subsequence, extract_main_text
from carelake.sources.workspace import create_small_dataframe
from tests.llm.support import random_text
from tests.support import assert_same_rows, read_rows


def extract(spark, pages: list[tuple], **options):
    return extract_main_text(
        create_small_dataframe(spark, pages, "url string, html string").repartition(3),
        **options,
    )


def make_non_semantic_page(lines: list[str], section: str = "News") -> str:
    """Build an HTML page with no semantic markup to distinguish content from boilerplate."""
    blocks = [
        "Home | About",
        f"More in {section}",
        *lines,
        "We use cookies. " * 9,
        "All rights reserved",
    ]
    return f"<title>{lines[0]}</title>" + "".join(
        f"<div>{block}</div>" for block in blocks
    )


def article(article_id: int) -> list[str]:
    rng = Random(article_id)
    return [f"Story {article_id}", random_text(rng, 40), random_text(rng, 25)]


@given(*[st.lists(st.integers(0, 5), max_size=30)] * 2)
def test_alignment_is_longest_common_subsequence(left, right):
    row = [0] * (len(right) + 1)
    for left_value in left:
        prev_row, row = row, [0]
        for j, right_value in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_value == right_value
                else max(prev_row[j + 1], row[-1])
            )
    indices = longest_common_subsequence(left, right)
    remaining = iter(right)
    assert len(indices) == row[-1] and indices == sorted(set(indices))
    assert all(left[i] in remaining for i in indices)


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        (
            "<p>a &amp; <b>b</b>c &#x1F642;\n\t d<br>e<p>&lt;p&gt; 1 < 2",
            ["a & bc 🙂 d", "e", "<p> 1 < 2"],
        ),
        (
            '<script>a="</p><p>x"</script><STYLE>p{}</STYLE><!-- <p>y --><p title="a>b">z',
            ["z"],
        ),
        (
            "<header>h</header><nav>n</nav><p>kept<aside>s</aside><form>f</form><footer>c",
            ["kept"],
        ),
        (
            "<p>a <span class='ad-slot'>buy</span>b<div hidden>c</div><ul id=comments><li>d<li>e</ul>f",
            ["a b", "f"],
        ),
        (
            "<div>out</div><article><header><h1 id=share>T</h1></header><p>in</article>",
            ["T", "in"],
        ),
        (
            "<div class='has-sidebar'></i><ul><li class=ad>x<li>y</ul><a href='cut",
            ["y"],
        ),
        ("<div>" * 50_000 + "deep" + "<" * 50_000, ["deep" + "<" * 50_000]),
    ],
    ids=["text", "scripts", "landmarks", "names", "article", "unclosed", "nested"],
)
def test_parse_page_separates_content_from_boilerplate(html, lines):
    page = parse_page(html)
    assert [
        line for line, kind in zip(page.lines, page.kinds) if kind != CHROME
    ] == lines


@pytest.mark.parametrize("use_markup", [True, False])
def test_removes_per_section_templates_on_large_host(spark, use_markup):
    pages, expected = [], []
    for page_id in range(400):
        section = "rare" if page_id < 2 else ("news", "sport")[page_id % 2]
        url = f"{('http', 'https')[page_id % 3 > 0]}://Site.example/{section}/{page_id}"
        pages.append((url, make_non_semantic_page(article(page_id), section)))
        expected.append((url, "\n".join(article(page_id))))
    assert_same_rows(extract(spark, pages, use_markup=use_markup), expected)


def test_preserves_content_of_duplicate_pages(spark):
    pages = [(f"http://a.example/1?visit={visit}", article(1)) for visit in range(50)]
    pages += [
        ("http://a.example/1/print", [*article(1), "Printed"]),
        *[("http://a.example/2", article(2))] * 2,
    ]
    extracted_df = extract(
        spark, [(url, make_non_semantic_page(lines)) for url, lines in pages]
    )
    assert_same_rows(extracted_df, [(url, "\n".join(lines)) for url, lines in pages])


@pytest.mark.parametrize("copies", [50, 300])
def test_removes_template_throughout_long_run_of_near_duplicates(spark, copies):
    pages = []
    for host, paths in {"first": ["z"], "middle": ["a", "z"], "last": ["a"]}.items():
        pages += [
            (f"http://{host}.example/story?visit={n}", [*article(0), f"Advert {n}"])
            for n in range(copies)
        ]
        pages += [
            (f"http://{host}.example/{path}", article(n))
            for n, path in enumerate(paths, 1)
        ]
    extracted_df = extract(
        spark, [(url, make_non_semantic_page(lines)) for url, lines in pages]
    )
    assert_same_rows(extracted_df, [(url, "\n".join(lines)) for url, lines in pages])


def test_finds_reference_pages_beyond_run_of_near_duplicates(spark):
    articles = {
        f"http://a.example/3?visit={n}": [*article(9), f"Advert {n}"] for n in range(50)
    }
    articles |= {f"http://a.example/{n}": article(n) for n in range(6)}
    pages = [
        (url, f"<article><h1>{'</h1><p>'.join(lines)}<p>Follow us</article>")
        for url, lines in articles.items()
    ]
    assert_same_rows(
        extract(spark, pages),
        [(url, "\n".join(lines)) for url, lines in articles.items()],
    )


def test_uses_distant_reference_page_when_all_neighbours_are_supersets(spark):
    pages = [("http://a.example/a", article(0)), ("http://a.example/z", article(1))]
    pages += [
        (f"http://a.example/a/{n}", [*article(0), random_text(Random(n), 300)])
        for n in range(200)
    ]
    extracted_df = extract(
        spark, [(url, make_non_semantic_page(lines)) for url, lines in pages]
    )
    assert dict(extracted_df.collect())["http://a.example/a"] == "\n".join(article(0))


def test_extracts_short_article_from_large_template_despite_near_duplicates(spark):
    pages, expected = [], []
    sites = product(
        [None, "One title", ""], [150, 4000], [(3, 0), (30, 0), (1, 50), (30, 50)]
    )
    for host, (title, n_template_words, (n_articles, n_copies)) in enumerate(sites):
        articles = {f"{n}": article(n) for n in range(n_articles)}
        articles |= {
            f"2?visit={n}": [*article(99), f"Advert {n}"] for n in range(n_copies)
        }
        for path, lines in articles.items():
            body = "".join(
                f"<div>{line}</div>"
                for line in [
                    "Home",
                    *lines,
                    random_text(Random(-100), n_template_words),
                ]
            )
            url = f"http://site{host}.example/{path}"
            pages.append(
                (url, f"<title>{lines[0] if title is None else title}</title>{body}")
            )
            expected.append((url, "\n".join(lines)))
    assert_same_rows(extract(spark, pages), expected)


def test_preserves_article_when_near_duplicates_dominate_host(spark):
    pages = [
        (f"http://all.example/?visit={n}", [*article(0), f"Advert {n}"])
        for n in range(50)
    ]
    pages += [
        (
            f"http://most.example/?visit={n}",
            [*article(0), random_text(Random(n + 9), 40)],
        )
        for n in range(50)
    ]
    pages += [("http://most.example/other", article(1))]
    texts = dict(
        extract(
            spark, [(url, make_non_semantic_page(lines)) for url, lines in pages]
        ).collect()
    )
    assert all("\n".join(lines) in texts[url] for url, lines in pages)


def test_keeps_shared_quotation_but_removes_boilerplate_inside_article_tag(spark):
    articles = {
        f"http://a.example/{n}": [*article(n), *["A saying"] * (n < 3)]
        for n in range(9)
    }
    pages = [
        (url, f"<article><p>{'<p>'.join(lines)}<p>Follow us</article>")
        for url, lines in articles.items()
    ]
    assert_same_rows(
        extract(spark, pages),
        [(url, "\n".join(lines)) for url, lines in articles.items()],
    )


def test_removes_only_tagged_boilerplate_without_reference_page(spark):
    long_page_lines = [f"line {n}" for n in range(20_000)]
    urls = [None, None, "", "http://one.example/a", "http://other.example/a"]
    pages = [(url, f"<nav>menu</nav><p>shared<p>own {n}") for n, url in enumerate(urls)]
    expected = [(url, f"shared\nown {n}") for n, url in enumerate(urls)]
    pages += [
        ("http://b.example/1", None),
        ("http://b.example/2", ""),
        ("http://b.example/3", "<p>".join(long_page_lines)),
    ]
    expected += [
        ("http://b.example/1", ""),
        ("http://b.example/2", ""),
        ("http://b.example/3", "\n".join(long_page_lines)),
    ]
    assert_same_rows(extract(spark, pages), expected)


def test_extracts_exact_article_text_from_sample_pages(spark, large_data):
    expected = []
    for page in read_rows(large_data, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_main_text(spark, large_data), expected)
