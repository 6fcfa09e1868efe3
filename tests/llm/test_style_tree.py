"""Tests for main-text extraction on synthetic sites with known article text."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sheetmart.llm.page_layout import parse_layout
from sheetmart.llm.style_tree import NoiseRule, extract_main_text, build_site_style_tree
from tests.comparing import assert_same_rows
from tests.llm.corpus import prose, table, with_conflicting_columns


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n\t d<p>&lt;e&gt;&nbsp;&amp;amp; &#233;",
            ["a bc d", "<e> &amp; é"],
        ),
        (
            "<title>x</title><script>'</p><p>x'</script><STYLE>x</style >a<!-- <p>x -->b",
            ["ab"],
        ),
        (
            "<p title='1 > 0'>a < b<br>c</div></p><p> </p>d<a href='",
            ["a < b", "c", "d"],
        ),
        ("<p>a<span hidden><span>x</span>x</span><button>x</button>b", ["ab"]),
        (
            "<ul><li>a<li class=ad>x<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e",
            list("abcde"),
        ),
        (
            "<header>x</header><nav>x</nav><div>a</div><aside>x</aside><form>x</form>",
            ["a"],
        ),
        (
            "<div>x</div><article><header><h1>a</h1></header>b<footer>x</footer>",
            ["a", "b"],
        ),
        (
            "<main>a<div id=comments><article>x x x x x x x x</article></div></main>",
            ["a"],
        ),
        ("<form><div class='has-sidebar'><h1>a</h1>b<div class=side-ad>x", ["a", "b"]),
        (
            "<div><a href=/>x</a> <a href=/>x</a></div><div>see <a href=/>a</a>",
            ["see a"],
        ),
        ("<div>" * 20_000 + "a", ["a"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_parse_layout_separates_content_from_boilerplate(html, blocks):
    assert [
        block for element, block in parse_layout(html).blocks if not element.furniture
    ] == blocks


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*"<>/='\" &!-x", "<p>", "</p>", "<div ", "</div>", "<svg>"])
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(fragments):
    blocks = [block for _, block in parse_layout("".join(fragments)).blocks]
    assert all(block and block == " ".join(block.split()) for block in blocks)


def generate_unmarked_site(
    rng: random.Random, host: str, n_pages: int, n_ads: int
) -> list[tuple]:
    """Return (URL, HTML, article) for pages whose boilerplate is detectable only by repetition."""
    header, footer, *ads = (prose(rng, 25) for _ in range(2 + n_ads))
    pages = []
    for page_num in range(n_pages):
        lines = [prose(rng, 30) for _ in range(rng.randint(1, 6))] + ["The end."] * (
            page_num % 2
        )
        article = (
            "".join(f"<p>{line}</p>" for line in lines) + "<div>Tell a friend</div>"
        )
        parts = [header, rng.choice(ads), article, f"{footer} {page_num}"]
        html = "".join(f"<div>{part}</div>" for part in parts)
        pages.append((f"https://{host}/{page_num}", html, "\n".join(lines)))
    return pages


def test_entropy_alone_removes_templates_and_rotating_ads(spark):
    rng = random.Random(18)
    sites = generate_unmarked_site(rng, "big.test", 150, 12) + generate_unmarked_site(
        rng, "small.test", 2, 1
    )
    sites += [sites[0]] * 600
    pages = table(
        spark, "pages", [(n, url, html) for n, (url, html, _) in enumerate(sites)]
    )
    rule = NoiseRule(use_markup=False)

    texts = extract_main_text(pages, rule)

    assert_same_rows(
        texts, [(n, url, article) for n, (url, _, article) in enumerate(sites)]
    )
    nodes = (
        build_site_style_tree(pages, rule)
        .filter("pages = 150 AND content IS NOT NULL")
        .collect()
    )
    *template, ad, article = sorted(node.importance for node in nodes)
    assert (
        template == pytest.approx([0] * 3, abs=1e-9) and 0 < ad < 0.1 and article > 0.95
    )


def test_extracts_text_from_edge_case_long_and_duplicate_pages(spark):
    long_text = prose(random.Random(19), 400_000)
    cases = [
        (1, "http://a.test/", None, ""),
        (2, "http://a.test/", "", ""),
        (3, None, "<p>no host</p>", "no host"),
        (None, "no scheme", "<p>no host</p><p>either</p>", "no host\neither"),
        (4, "http://b.test/", f"<nav>x</nav><p>{long_text}", long_text),
        (5, "http://c.test/", "<nav>x</nav><footer>x</footer>", ""),
        *[(6, "http://d.test/", "<nav>x</nav><div>only copies</div>", "only copies")]
        * 3,
    ]
    pages = with_conflicting_columns(
        table(spark, "pages", cases), "text skeleton noise runs address"
    )
    assert_same_rows(
        extract_main_text(pages), [(n, url, text) for n, url, _, text in cases]
    )
    assert extract_main_text(table(spark, "pages", [])).count() == 0
