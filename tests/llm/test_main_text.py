"""Test main text extraction on synthetic pages with known content, including malformed HTML."""

import html
import random
import re

import pytest

from tests.builders import frame
from tests.llm.corpus import TABLES, random_text, sample_rows
from tests.support import assert_same_rows
from verandah.llm import main_text, queries
from verandah.llm.containers import Page

BOILERPLATE = """<header><h1>Site</h1></header><nav>Menu</nav><div id="cookieNotice">Cookies</div>
    <aside>Aside</aside><div class="ad-slot">Buy</div><form><p>Sign up<button>Go</button></form>
    <script>s = "</p>"</script><style>p {}</style><!-- <p>old</p> --><p hidden>Hidden</p>
    <ul><li><a href=1>One</a><li><a href=2>Two</a><li><a href=3>Three</a></ul>
    <section class="comments"><article>A comment</article></section><footer>Foot</footer>"""


def extract_single_page(markup):
    page = Page(markup)
    return "" if page.best_path() is None else page.text(page.best_path())


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>a &amp;lt; <b>b</b>c&nbsp;\n&#233;&#x1F600;<p> d<br>e",
            "a &lt; bc é😀\nd\ne",
        ),
        ("""<P title="a > b" x='>'>1 < 2</p><ul><li>x<li>y</UL>z""", "1 < 2\nx\ny\nz"),
        (
            f"{BOILERPLATE}<article><h1>T</h1><p>a</p>{BOILERPLATE[30:]}<p>b</article>",
            "T\na\nb",
        ),
        (
            "<article><header><h1>T</h1>By</header><div>a</div><div>bb</div></article>x",
            "T\na\nbb",
        ),
        ('<form><div class="x has-sidebar"><main><p>a</main><p>b</div></form>', "a"),
        (
            '<div><div class="part">aaaaaaaa</div><div class="part">b</div></div>c',
            "aaaaaaaa\nb",
        ),
        (
            "<div><p>See <a href=x>this</a>.<p><a href=y>Link</a></div>",
            "See this.\nLink",
        ),
        ("<title>T</title>plain</div></p> text<!-- open", "plain\ntext"),
        (BOILERPLATE[30:], ""),
        ("", ""),
    ],
)
def test_extracts_main_text_from_single_page(markup, text):
    assert extract_single_page(markup) == text


@pytest.mark.parametrize(
    "damage", ["<div>", "<b>", "</i>", '<a x="', "<!--", "<script ", "<p><i>"]
)
def test_parser_does_not_hang_on_repeated_malformed_markup(damage):
    assert (
        extract_single_page(f"<p>kept &#{'9' * 5_000};{damage * 50_000}")
        == "kept \N{REPLACEMENT CHARACTER}"
    )


def test_host_consensus_overrides_single_page_extraction(spark, either_plan):
    rng = random.Random(1)

    def build_case(page_id, host, css_class, content_words, noise_words):
        text = random_text(rng, content_words)
        body = f'<div class="{css_class} k{page_id}"><p>{text}</div><div class="zz"><p>{random_text(rng, noise_words)}'
        return (page_id, host and f"http://{host}/{page_id}", body), (
            page_id,
            text,
            host == "a.example",
        )

    cases = [
        build_case(n, "a.example", "xx" if n < 6 else "yy", 80, 5) for n in range(10)
    ]
    cases += [
        build_case(10, "a.example", "xx", 9, 200),
        build_case(11, "a.example", "yy", 9, 200),
    ]
    cases += [
        build_case(12, "a.example", "xx", 0, 20),
        build_case(13, "b.example", "xx", 50, 5),
    ]
    cases += [
        build_case(14, None, "xx", 50, 5),
        ((15, "http://a.example/", None), (15, "", False)),
    ]
    pages, expected = zip(*cases)
    assert extract_single_page(pages[10][2]) != expected[10][1]
    result_df = main_text.extract(frame(spark, pages, TABLES["pages"]))
    assert_same_rows(result_df.select("page_id", "text", "by_consensus"), expected)


def test_removes_unlabelled_boilerplate_shared_by_all_pages(spark):
    rng = random.Random(2)
    texts = [random_text(rng, 60) for _ in range(4)] + [random_text(rng, 60)] * 30
    template = '<div><h1>T</h1><div class="story">{}</div><div class="q">Read our paper</div></div>'
    pages = [
        (n, "http://a.example/", template.format(text)) for n, text in enumerate(texts)
    ]
    result_df = main_text.extract(frame(spark, pages, TABLES["pages"])).select(
        "page_id", "text"
    )
    assert_same_rows(result_df, [(n, f"T\n{text}") for n, text in enumerate(texts)])


def test_extracts_article_element_text_from_sample_pages(spark, samples):
    expected = []
    for page in sample_rows(samples / "sf0.01", "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>.*</article>", page["html"])[0]
        )
        text = "\n".join(
            " ".join(html.unescape(b).split()) for b in blocks if b.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_main_text(spark, str(samples / "sf0.01")), expected)
