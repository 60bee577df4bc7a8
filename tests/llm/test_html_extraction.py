"""Tests for HTML main-text extraction. The pages defined here are synthetic."""

import html
import itertools
import random
import re

import pytest

from fundloom.llm.corpus import read_table
from fundloom.llm.html_extraction import (
    MARKUP_WEIGHTS,
    SHAPE_WEIGHTS,
    fit_block_classifier,
    extract_page_text,
    min_cut_source_side,
)
from fundloom.llm.queries import page_main_texts
from tests.helpers import assert_rows_equal
from tests.llm.corpora import read_table_rows

FIRST_PARAGRAPH = (
    "The river rose through the night, and by morning the lower road was under water."
)
SECOND_PARAGRAPH = (
    "Engineers expect the bridge to reopen within a week, once the piers are inspected."
)
READER_COMMENT = (
    "I drove there yesterday and cannot believe what the council is telling us about all of this. "
    * 5
)
NAV_LINKS = (
    "<ul><li><a href=/a>Home</a><li><a href=/b>World news and other stories</a></ul>"
)
PAGES = {
    "landmarks": (
        f"<header><h1>Daily</h1></header><nav>{NAV_LINKS}</nav><main><article><header><h1>Flood</h1><p>By A. Writer</p>"
        f"</header><p>{FIRST_PARAGRAPH}<div class='ad-slot'>{READER_COMMENT}</div><h2>Next</h2><p>{SECOND_PARAGRAPH}</p>{NAV_LINKS}<footer>Tags</footer>"
        f"</article><section id=comments><article><h1>Hm</h1><p>{READER_COMMENT}</article></section></main>"
        f"<aside>{READER_COMMENT}</aside>",
        ["Flood", FIRST_PARAGRAPH, "Next", SECOND_PARAGRAPH],
    ),
    "class names": (
        f"<body class=sidebar><div class='page has-sidebar'><div id=cookieNotice>{READER_COMMENT}</div><div class=post>"
        f"<p>{FIRST_PARAGRAPH}</p><ul><li>Boats<li>Sandbags</ul><p>{SECOND_PARAGRAPH}</p></div><div class=sidebar><p>{READER_COMMENT}</div></div>",
        [FIRST_PARAGRAPH, "Boats", "Sandbags", SECOND_PARAGRAPH],
    ),
    "no hints": (
        f"<div>{NAV_LINKS}</div><div><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>Or not</p><p>{SECOND_PARAGRAPH}</p></div>"
        "<div><div>Contact</div><div>© 2020 Example. All rights reserved.</div></div>",
        ["Flood", FIRST_PARAGRAPH, "Or not", SECOND_PARAGRAPH],
    ),
    "a form around everything": (
        f"<form><nav>{NAV_LINKS}</nav><h1>Flood</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<div><button>Send</button></div></form>",
        ["Flood", FIRST_PARAGRAPH, SECOND_PARAGRAPH],
    ),
    "markup and references": (
        "<title>No</title><style>p{}</style><script>x='</p><p>no'</script><article><p>Fish &amp; <b>chi</b>ps\n\t"
        "cost&nbsp;&#8364;5<br>&lt;today&gt; <!-- no --><span hidden>no</span><a href=/x>here</a>.<p><i>Open"
        "<p style='display: none'>no</p><form><label>No</label><input></form></article>",
        ["Fish & chips cost €5 <today> here.", "Open"],
    ),
    "names that only look like markers": (
        f"<article><h2 id=related-work>Related</h2><p>{FIRST_PARAGRAPH}<pre>x = 1 <span class=comment># one</span></pre></article>",
        ["Related", FIRST_PARAGRAPH, "x = 1 # one"],
    ),
    "a wrapper named for its sidebar, beside comments": (
        f"<div class='page sidebar-left'><h1>Flood</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>"
        "<div class=comments><article><p>Nice post.</article></div>",
        ["Flood", FIRST_PARAGRAPH, SECOND_PARAGRAPH],
    ),
    "unseen elements without end tags": (
        f"<article><p hidden>No<p>{FIRST_PARAGRAPH}<span class=ad>No<p>{SECOND_PARAGRAPH}<button><div>No</div></button>"
        "<ul><li hidden>No<ul><li>No</ul><li>Boats</ul></article>",
        [FIRST_PARAGRAPH, SECOND_PARAGRAPH, "Boats"],
    ),
    "oddly closed comments": (
        f"<article><!--><p>{FIRST_PARAGRAPH}<!-- no --!><p>{SECOND_PARAGRAPH}<!-- no --></article>",
        [FIRST_PARAGRAPH, SECOND_PARAGRAPH],
    ),
    "end tags without a start": (
        f"<article>{FIRST_PARAGRAPH}</br>{SECOND_PARAGRAPH}</p>{FIRST_PARAGRAPH}</article>",
        [f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}", FIRST_PARAGRAPH],
    ),
    "only boilerplate": (
        f"<nav>{NAV_LINKS}</nav><footer>{READER_COMMENT}</footer>",
        [],
    ),
}


@pytest.fixture(scope="module")
def learned(spark, sample_corpus):
    return fit_block_classifier(read_table(spark, sample_corpus, "pages"))


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text_from_each_layout(name, learned):
    page, expected_blocks = PAGES[name]
    for weights in (SHAPE_WEIGHTS, learned):
        assert extract_page_text(page, MARKUP_WEIGHTS | weights) == "\n".join(
            expected_blocks
        )


def test_min_cut_finds_minimum_cost_labelling():
    rng = random.Random(0)
    for _ in range(200):
        terminals = [rng.randint(-9, 9) for _ in range(7)]
        edges = [(*rng.sample(range(7), 2), rng.randint(0, 6)) for _ in range(10)]
        costs = {
            labels: sum(capacity for a, b, capacity in edges if labels[a] != labels[b])
            + sum(
                abs(terminal)
                for terminal, label in zip(terminals, labels)
                if label != (terminal > 0)
            )
            for labels in itertools.product([False, True], repeat=7)
        }
        assert tuple(min_cut_source_side(terminals, edges)) == min(
            sorted(costs, key=sum), key=costs.get
        )


def test_extracts_article_text_from_sample_pages(spark, data_root):
    expected = []
    for page_id, url, page in read_table_rows(
        data_root / "sf0.1", "pages", "page_id", "url", "html"
    ):
        parts = re.split(
            "<p>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(page_main_texts(spark, str(data_root / "sf0.1")), expected)


def test_handles_edge_case_pages(spark, odd_corpus):
    rows = page_main_texts(spark, odd_corpus).select("page_id", "text").collect()
    deeply_nested_text = "\n".join(["Deep down there is a sentence."] * 2000)
    expected = [
        (1, ""),
        (2, ""),
        (None, "A page without an id still has its text."),
        *[(3, "Twice.")] * 2,
        (4, deeply_nested_text),
    ]
    assert_rows_equal([tuple(row) for row in rows if row.page_id != 5], expected)
    assert len(rows) == 7
