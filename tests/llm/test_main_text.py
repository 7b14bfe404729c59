"""Tests for main text extraction. All pages are synthetic."""

from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from bankflow.llm.article_slots import extract_articles
from bankflow.llm.html_tokens import TextToken, tokenize
from bankflow.llm.main_text import extract_main_text
from bankflow.llm.queries import page_texts
from bankflow.llm.wrappers import infer_wrapper
from tests.llm.corpus import prose, with_clashing_columns
from tests.support import (
    assert_rows_equal,
    create_df,
    largest_partition_share,
    sample_extract_path,
    read_extract_rows,
)

SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <h2> <dt>a<dd>b x <br> <a> <".split()
LAYOUTS = {
    "semantic": "<header><h1>{site}</h1><nav>{menu}</nav></header><main><article><header><h1>{title}</h1></header>{top}"
    "<aside>{advert}</aside>{rest}<footer>{notice}</footer></article><section>{posts}</section></main>"
    "<form><label>{notice}</label><button>Go</button></form><footer>{site}</footer>",
    "named": '<div id=cookie-notice>{notice}</div><div class="page has-sidebar"><div class=menu>{menu}</div>'
    '<div class="post post-{number}"><h1>{title}</h1><div class=entry>{top}<div class=ad>{advert}</div>{rest}</div>'
    "<div id=comments>{comments}</div></div><div class=sidebar><p>{teaser}</p></div></div>",
    "opaque": "<div class=k1>{menu}</div><div class=k2>{notice}</div><div class=k3><div class=k4><h1>{title}</h1>{top}"
    "<div class=k5><a href=/x>{advert}</a></div>{rest}</div><div class=k6>{comments}</div></div>"
    "<div class=k7><p>{teaser}</p></div>",
    "nameless": "<div>{menu}</div><div><h1>{title}</h1>{top}{rest}</div><div>{comments}</div><div><p>{notice}</div>",
    "lead": "<div>{menu}</div><div class=k1><h1 class=page-header>{title}</h1><div class=k2>{top}</div>"
    "<div class=k3>{rest}{long}</div><div class=k4>{comments}</div></div><div class=k5><p>{teaser}</p></div>",
    "split": "<div class=top>{menu}</div><div><h1>{title}</h1><div class=text>{top}</div><div class=k>{advert}</div>"
    "<div class=text>{rest}</div></div><p>{notice}</p>",
    "table": "<form><table><tr><td>{menu}<td><h1>{title}</h1>{top}{rest}<td>{advert}<tr><td>{notice}</table></form>",
}


def site(layout, count):
    """Yield (html, expected article blocks) for each generated page of a layout."""
    rng = Random(f"{layout}{count}")
    site_fields = {"site": prose(rng, 3), "notice": prose(rng, 25)}
    adverts = [prose(rng, 12) for _ in range(3)]
    for page_id in range(count):
        title, heading, *items = (prose(rng, 5) for _ in range(rng.choice([2, 4, 5])))
        top, rest = (
            [prose(rng, rng.choice([2, 30, 80])) for _ in range(rng.randint(2, 5))]
            for _ in "ab"
        )
        comments = [(prose(rng, 2), prose(rng, 60)) for _ in range(rng.randrange(9))]
        long_texts = [prose(rng, 400)] if "{long}" in LAYOUTS[layout] else []
        parts = {
            "menu": "".join(
                f"<a href=/{n}>{prose(rng, 1)}</a> " for n in range(rng.randint(3, 7))
            ),
            "top": "".join(f"<p>{text}</p>" for text in top),
            "rest": f"<h2>{heading}</h2><ul>{'<li>'.join(['', *items])}</ul><p>{'<p>'.join(rest)}</p>",
            "long": "".join(f"<p>{text}</p>" for text in long_texts),
            "comments": "".join(
                f"<div class=c><div class=w>{user}</div><p>{text}</p></div>"
                for user, text in comments
            ),
            "posts": "".join(
                f"<article><h4>{user}</h4><p>{text}</p></article>"
                for user, text in comments
            ),
        }
        extras = {
            "title": title,
            "number": page_id,
            "advert": rng.choice(adverts),
            "teaser": prose(rng, 20),
        }
        yield LAYOUTS[layout].format(**site_fields, **parts, **extras), [
            title,
            *top,
            heading,
            *items,
            *rest,
            *long_texts,
        ]


def extracted(*pages):
    return extract_articles(infer_wrapper(map(tokenize, pages)))


def test_infer_wrapper_generalizes_mismatches_to_slots_optional_and_repeated_groups():
    pages = [
        "<h1>a</h1><dl><dt>b<dd>c</dl><ul><li>d</ul>",
        "<h1>e</h1><p>f</p><dl><dt>g<dd>h<dt>i<dd>j</dl><ul><li>k<li>l<li>m</ul>",
        "<h1>n</h1><dl><dt>o<dd>p<dt>q<dd>r<dt>s<dd>t</dl>",
    ]
    assert str(infer_wrapper(map(tokenize, pages))) == (
        "<h1>#text</h1> (<p>#text</p>)? <dl>(<dt>#text</dt> <dd>#text</dd>)+</dl> (<ul>(<li>#text</li>)+</ul>)?"
    )


@given(st.lists(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40)))
def test_assigns_each_text_block_of_malformed_html_to_exactly_one_slot(pages):
    streams = [tokenize("".join(fragments)) for fragments in pages]
    indexed_tokens = (
        (page, pos, token)
        for page, tokens in enumerate(streams)
        for pos, token in enumerate(tokens)
    )
    blocks = [
        (page, pos, token.text)
        for page, pos, token in indexed_tokens
        if isinstance(token, TextToken)
    ]
    wrapper = infer_wrapper(streams)
    assert sorted(wrapper.all_values()) == blocks and len(
        extract_articles(wrapper)
    ) == len(pages)


@pytest.mark.parametrize("count", [1, 2, 5, 40])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_blocks(layout, count):
    pages, expected = zip(*site(layout, count))
    assert extracted(*pages) == list(expected)


def test_removes_unmarked_boilerplate_inside_article_but_keeps_duplicate_articles():
    rng = Random(21)
    articles = [[prose(rng, 40) for _ in range(3)] for _ in range(8)]
    layout = "<div><p>{}</p><div class=k>Buy {product} now</div><p>{}</p><p>{}</p><p>Thanks for reading.</p></div>"
    pages = [
        layout.format(*article, product=i % 2) for i, article in enumerate(articles)
    ]
    assert extracted(*pages, *pages[:1] * 90) == articles + articles[:1] * 90


def test_page_without_article_does_not_fall_back_to_surrounding_text():
    rng = Random(24)
    articles = [[prose(rng, 90)], [prose(rng, 90)], []]
    pages = [
        f"<div class=k1><p>{''.join(blocks)}</div><div class=k2><p>{prose(rng, 9)}</div>"
        for blocks in articles
    ]
    assert extracted(*pages) == articles


@pytest.mark.parametrize("plain_pages", [1, 3, 5, 9])
@pytest.mark.parametrize(
    "holder", ["<article>{}</article>", "<main>{}</main>", "<div class=post>{}</div>"]
)
def test_extracts_articles_from_two_layout_variants_on_one_host(holder, plain_pages):
    rng, pages = Random(25), []
    for i in range(10):
        title, *paragraphs = (prose(rng, words) for words in (5, 60, 60, 60))
        body = "".join(f"<p>{text}</p>" for text in paragraphs)
        article_html = f"<h1>{title}</h1>" + (
            body if i < plain_pages else f"<div class=body>{body}</div>"
        )
        pages.append(
            (
                f"{holder.format(article_html)}<div class=k><p>{prose(rng, 15)}</div>",
                [title, *paragraphs],
            )
        )
    pages.append((f"<div class=k><p>{prose(rng, 15)}</div>", []))
    for _ in range(5):
        rng.shuffle(pages)
        assert extracted(*(page for page, _ in pages)) == [
            blocks for _, blocks in pages
        ]


def test_detects_camel_case_boilerplate_classes_without_dropping_article_body():
    page = "<article><div class=sidebarLayout><h1>Title</h1><p>The story itself.</p><p class=shareBox>Share</div>"
    assert extracted(page) == [["Title", "The story itself."]]


@pytest.mark.parametrize("depth", [0, 59, 61, 5000])
@pytest.mark.parametrize("container", ["<div>", "<main>"])
def test_removes_boilerplate_at_any_nesting_depth(container, depth):
    blocks = [prose(Random(26), words) for words in (4, 50, 60)]
    page = (
        f"{container * depth}<nav>{'<div>' * depth}Home</nav><article><header><h1>{blocks[0]}</h1>Today</header>"
        f"<p>{blocks[1]}<div class=advert><p>Buy now</div><p>{blocks[2]}</article>"
        "<div id=comments><p>Well said</div><footer>Imprint</footer>"
    )
    assert extracted(page) == [blocks] and extracted(page, page) == [blocks, blocks]


def test_decodes_html_entities_and_strips_markup():
    page = (
        '<title>t</title><script>x="</p><p>no"</script><P title="a>b"> Fish &amp;\n<b>ch</b>ips&#33; <!-- <p>no -->'
        "1 < 2<br>&lt;i&gt; <span hidden>no</span><a href=/>and</a> more<br><br>next<p>unclosed <i"
    )
    assert extracted(page) == [["Fish & chips! 1 < 2 <i> and more", "next", "unclosed"]]


def test_handles_edge_case_rows(spark):
    long_text = prose(Random(22), 200_000)
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a/", "<nav>menu</nav>"),
        (None, "no url", "plain text"),
    ]
    rows += [(5, "//b", f"<p>{long_text}")] * 2 + [
        (6, "//c", "<div>" * 5000 + "deep"),
        (7, "//d", "<p>x" * 9000),
    ]
    texts = [
        "",
        "",
        "",
        "plain text",
        long_text,
        long_text,
        "deep",
        "\n\n".join("x" * 9000),
    ]
    result_df = extract_main_text(with_clashing_columns(create_df(spark, rows, SCHEMA)))
    assert_rows_equal(result_df, [(*row[:2], text) for row, text in zip(rows, texts)])
    assert extract_main_text(create_df(spark, [], SCHEMA)).isEmpty()


def test_skewed_host_is_spread_across_partitions(spark, large):
    pages = [
        (page_id, f"https://example.org/{page_id}", *page)
        for page_id, page in enumerate(site("opaque", 400))
    ]
    result_df = extract_main_text(
        create_df(spark, [page[:3] for page in pages], SCHEMA), shard_pages=10
    )
    assert_rows_equal(result_df, [(*page[:2], "\n\n".join(page[3])) for page in pages])
    assert largest_partition_share(result_df) < 0.35


def test_page_texts_returns_text_of_each_article_element(spark):
    extract_path = sample_extract_path("sf0.1")
    expected = []
    for page_id, url, html in read_extract_rows(
        extract_path, "pages", "page_id", "url", "html"
    ):
        article_html = html.partition("<article>")[2].partition("</article>")[0]
        text = "\n\n".join(
            token.text for token in tokenize(article_html) if type(token) is TextToken
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(page_texts(spark, extract_path), expected)
