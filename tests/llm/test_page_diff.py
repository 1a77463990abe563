"""Test main-text extraction. All pages are synthetic."""

import html
import random
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sortdesk.llm.articles import select_article_lines, select_content_lines
from sortdesk.llm.html_lines import Page
from sortdesk.llm.page_diff import longest_common_subsequence, extract_main_text
from sortdesk.llm.queries import page_texts
from tests.llm import plain

PAGE_SCHEMA = "page_id bigint, url string, html string"
HTML_FRAGMENTS = """<p> </p> <b> </b> <div> </div> <li> <td> <tr> </table> <article> </article> <h1> </h1> <main> <nav> <br/>
<div/class=ad> <b/class=has-ad> <h2> <form> <header> <script> </script> <title> <svg>
<!-- --> <![x <![CDATA[ < > &#0; &#x110000; &amp text""".split()
FIRST_PARAGRAPH = "The council voted to rebuild the old bridge."
SECOND_PARAGRAPH = "Work is to start in spring and take two years."


def extract_text_by_markup(markup):
    page = Page(markup)
    return " ".join(
        line.text for line in select_article_lines(page, select_content_lines(page))
    )


def extract_page_texts(table, html_by_url):
    rows = [(page_id, *page) for page_id, page in enumerate(html_by_url.items())]
    return [
        row.text
        for row in sorted(extract_main_text(table(rows, PAGE_SCHEMA)).collect())
    ]


def make_non_semantic_page(body, section="News"):
    """Build a page with no semantic markup to distinguish content from boilerplate."""
    return f"<p>Welcome to {section}</p><p>We use biscuits.</p>{body}<p>All rights reserved.</p>"


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(own=st.text("abcd", max_size=14), other=st.text("abce", max_size=14))
def test_lcs_returns_common_subsequence_of_maximum_length(own, other):
    lengths = [[0] * (len(other) + 1) for _ in range(len(own) + 1)]
    for i, own_char in enumerate(own):
        for j, other_char in enumerate(other):
            lengths[i + 1][j + 1] = (
                lengths[i][j] + 1
                if own_char == other_char
                else max(lengths[i][j + 1], lengths[i + 1][j])
            )
    indices = longest_common_subsequence(own, other)
    remaining = iter(other)
    assert len(indices) == lengths[-1][-1] and indices == sorted(set(indices))
    assert all(own[index] in remaining for index in indices)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(fragments=st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25))
def test_malformed_html_yields_whitespace_normalized_text(fragments):
    text = extract_text_by_markup(" ".join(fragments))
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (
            "<p>a &amp; b&#33;\n\t<b>bo</b>ld<br>next<p>caf&eacute; &lt;p&gt;",
            "a & b! bold next café <p>",
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c --><p>text</p>",
            "text",
        ),
        (
            "<header>h</header><nav>n</nav><p>text</p><aside>a</aside><form>f</form><footer>f</footer>",
            "text",
        ),
        (
            '<div class="cookie-notice">c</div><p>text</p><div id="readerComments"><p>first!</p></div>',
            "text",
        ),
        (
            '<p>text<span hidden>h</span><span class="ad">buy</span></p><p style="display: none">h</p>',
            "text",
        ),
        (
            '<div class="has-sidebar"><form><h1>Title</h1><p>text</p><div class="sidebar">s</div></form>',
            "Title text",
        ),
        (
            "<article><header><h1>Title</h1></header><p>text</p><article>reply</article></article>",
            "Title text",
        ),
        (
            "<article><h1>Title</h1><p>text</p></article><article><p>a much longer teaser</p></article>",
            "Title text",
        ),
        ('<article><p><a href="/x">a link</a></p></article><p>outside</p>', "a link"),
        (
            '<ul><li><a href="/">Home</a><li><a href="/b">More</a></ul><p>see <a href="/">it</a> here',
            "see it here",
        ),
        (
            "<div><div><h1>Title</h1><p>by me</p></div><div><p>the whole long story</div></div><div>tip</div>",
            "Title by me the whole long story",
        ),
        ("<b><div>one</b> two</div><table><tr><td>a<td>b</table>", "one two a b"),
        ("<nav>only furniture</nav>", ""),
        (f"<![odd]>&#{'0' * 5000}65;&#{'9' * 5000};", "A\ufffd"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<h1></h1>text", "text"),
        (
            "<h1><img src=logo></h1><article>teaser</article><article><h1>Title</h1>text</article>",
            "Title text",
        ),
        ("<p>1 < 2 &amp R&D", "1 < 2 & R&D"),
        ('<p>cut off <a href="/ne', "cut off"),
        ("<p>text" + "<a " * 50_000, "text"),
        ("<p>text" + "<!--" * 50_000, "text"),
    ],
    ids=lambda value: value[:30],
)
def test_markup_rules(markup, expected):
    assert extract_text_by_markup(markup) == expected


@pytest.mark.parametrize(
    "markup",
    [
        '<h1>Site</h1><article class="post category-social-media"><h2>Title</h2><p>{}<p>{}</article>',
        '<div class="content has-sidebar"><article><h2>Title</h2><p>{}<p>{}</article></div>',
        '<div class="content has-sidebar"><h2>Title</h2><p>{}<p>{}<div class="sidebar"><h2>Us</h2><p>{aside}',
        '<div class="sidebar-left"><h2>Title</h2><p>{}<p>{}</div><p><a href="/">Home</a>',
        '<div class="sponsored"><article class="ad"><h3>Title</h3><p>{}<p>{}</article></div>',
        '<article><h1>Title</h1><p>{}<section id="side-effects"><p>{}</section></article>',
        '<article><h1>Title</h1><p>{}<section class="related"><p>{}</section></article>',
        '<article><p>Title</p><div id="cookies"><h2>{}</h2><p>{}</div><div class="share"><p>Share</div></article>',
        '<h1>Title</h1><section id="navigation"><h2 id="social">{}</h2><p>{}</section>',
        '<article><header><h2>Title</h2></header><p>{}<div class="ad-leaderboard">Buy now</div><p>{}</article>',
        '<article><h1>Title</h1><p>{}<p>{}<section id="comments"><h2>Comments</h2><p>{aside}</section></article>',
        '<article><h1>Title</h1><p>{}<p>{}<div class="related"><h2>More</h2><p><a href="/">{aside}</a></div></article>',
        '<div><h1>Title</h1><p>{}<p>{}</div><div id="comments"><article><p>{aside}</article></div>',
        '<article><h1>Title</h1><div>{}</div><div class="side-effects">{}</div></article>',
        '<article><h1>Title</h1><p><b class="notice">{}</b> <span class="social">{}</span></article>',
        '<div class="header"><h1>Site</h1></div><div><h2>Title</h2><p>{}<p>{}</div>',
        '<form><div class="sidebar-right"><p>Title<p>{}<p>{}</div></form>',
        '<h1>Title</h1><p>{}<p>{}<div class="cookie-notice"><p>We use biscuits.<p>{aside}</div>',
        '<h1>Title</h1><p>{}<pre><span class="comment">{}</span></pre>',
    ],
)
def test_boilerplate_class_names_do_not_drop_article_text(markup):
    aside = "Something that is not part of the story, and longer. " * 3
    assert (
        extract_text_by_markup(
            markup.format(FIRST_PARAGRAPH, SECOND_PARAGRAPH, aside=aside)
        )
        == f"Title {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize("partitions", [1, 5, 200])
def test_removes_lines_shared_with_nearest_page(table, partitions):
    rows = [
        (
            len(section) * 100 + n,
            f"https://{host}/{section}/{n}",
            make_non_semantic_page(f"<p>{section} {n}</p>", section),
        )
        for host, section in [
            ("big.test", "sport"),
            ("BIG.test", "travel"),
            ("small.test", "art"),
        ]
        for n in range(12)
    ]
    actual = (
        extract_main_text(table(rows, PAGE_SCHEMA).repartition(3), partitions)
        .select("page_id", "url", "text")
        .collect()
    )
    assert sorted(actual) == sorted(
        (page_id, url, " ".join(url.split("/")[3:])) for page_id, url, _ in rows
    )


def test_diff_preserves_duplicate_pages_and_quoted_text(table):
    story_html = make_non_semantic_page("<p>The story.</p>")
    quote_template = "<article><p>Quoted.</p><p>{}</p><div>Pass it on</div></article>"
    rows = [
        (1, "http://a.test/story", story_html),
        (2, "http://a.test/story?print", story_html),
        (3, "http://a.test/aaa", make_non_semantic_page("<p>Before.</p>")),
        (4, "http://a.test/zzz", make_non_semantic_page("<p>After.</p>")),
        (5, "http://b.test/1", quote_template.format("One.")),
        (6, "http://b.test/2", quote_template.format("Two.")),
        (7, "http://b.test/3", "<article><p>Three.</p></article>"),
    ]
    texts = [
        row.text
        for row in sorted(extract_main_text(table(rows, PAGE_SCHEMA)).collect())
    ]
    assert texts == [
        "The story.",
        "The story.",
        "Before.",
        "After.",
        "Quoted. One.",
        "Quoted. Two.",
        "Three.",
    ]


def test_detects_print_version_by_body_text_regardless_of_title(table):
    def make_version(title, day):
        return f"<title>{title}</title><p>Updated {day}<p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}"

    pages = {
        "http://a.test/story": make_version("News", "Monday"),
        "http://a.test/story/print": make_version("Print", "Tuesday"),
    }
    pages |= {
        url.replace("a.test", "b.test"): make_non_semantic_page(html)
        for url, html in pages.items()
    }
    pages["http://b.test/other"] = make_non_semantic_page(
        "<p>Something else has happened, too."
    )
    version_texts = [
        f"Updated {day} {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
        for day in ("Monday", "Tuesday")
    ]
    assert extract_page_texts(table, pages) == [
        *version_texts,
        *version_texts,
        "Something else has happened, too.",
    ]


def test_preserves_text_when_host_has_only_near_duplicates(table):
    pages = {
        f"http://a.test/{day}": f"<h1>Title</h1><p>Day {day}<p>{FIRST_PARAGRAPH}"
        for day in range(5)
    }
    assert extract_page_texts(table, pages) == [
        f"Title Day {day} {FIRST_PARAGRAPH}" for day in range(5)
    ]


def test_removes_repeated_notice_but_keeps_shared_subheading(table):
    template = "<nav>Home</nav><article><h2>Summary</h2><p>Sign up for our weekly letter.<p>{}</article>"
    pages = {
        "http://a.test/1": template.format(FIRST_PARAGRAPH),
        "http://a.test/2": template.format(SECOND_PARAGRAPH),
    }
    assert extract_page_texts(table, pages) == [
        f"Summary {FIRST_PARAGRAPH}",
        f"Summary {SECOND_PARAGRAPH}",
    ]


@pytest.mark.parametrize("partitions", [1, 7, 50])
def test_non_semantic_templates_match_reference_diff(table, fresh_words, partitions):
    rng, pages = random.Random(4), {}
    for page_id in range(120):
        host, section = rng.choice(["a.test", "a.test", "b.test"]), rng.choice(
            ["art", "arts", "tech"]
        )
        article_lines = [" ".join(fresh_words(4)) for _ in range(rng.randrange(1, 4))]
        optional_lines = [
            line
            for line in ("A notice on some of the pages.", "Sale!")
            if rng.random() < 0.5
        ]
        lines = [
            host,
            f"All the news about {section}, every day",
            *article_lines,
            *optional_lines,
            "All rights reserved.",
        ]
        pages[page_id] = host, f"/{section}/{rng.randrange(60)}", lines
    rows = [
        (key, f"http://{host}{path}", "<br>".join(lines))
        for key, (host, path, lines) in pages.items()
    ]
    actual = (
        extract_main_text(table(rows, PAGE_SCHEMA), partitions).drop("url").collect()
    )
    assert sorted(actual) == [
        (
            key,
            " ".join(content_lines),
            paired_page_id,
            len(pages[key][2]) - len(content_lines),
        )
        for key, (paired_page_id, content_lines) in sorted(
            plain.diff_pages(pages).items()
        )
    ]


def test_handles_edge_case_rows(table):
    long_page = "<p>line</p>" * 20_000
    rows = [
        (1, None, "<p>no url</p><p>same</p>", "no url same"),
        (2, "junk", "<p>no host</p><p>same</p>", "no host same"),
        (3, "http://a.test/", None, ""),
        (None, "http://a.test/", "", ""),
        *[(5, "http://b.test/", "<p>twice</p>", "twice")] * 2,
        (6, "http://c.test/1", long_page + "<p>one</p>", "one"),
        (7, "http://c.test/2", long_page + "<p>two</p>", "two"),
        (8, "http://d.test/", long_page, " ".join(["line"] * 20_000)),
    ]
    pages_df = table(rows, PAGE_SCHEMA + ", host string")
    actual = [(row.page_id, row.text) for row in extract_main_text(pages_df).collect()]
    assert sorted(actual, key=str) == sorted(
        ((row[0], row[3]) for row in rows), key=str
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_extracts_article_text_from_sample_pages(spark, samples, size):
    data_dir, expected = f"{samples}/{size}", []
    for page in pq.read_table(f"{data_dir}/pages.parquet").to_pylist():
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(row[:4] for row in page_texts(spark, data_dir).collect()) == sorted(
        expected
    )
