"""Tests for wrapper induction and article extraction. All sites and pages are synthetic."""

import json
import random
import re
from collections import defaultdict
from html import unescape
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from matchmart.llm import html_text, queries, wrappers
from matchmart.llm.articles import iter_blocks_with_path_hash, extract_article
from matchmart.llm.html_text import infer_wrappers, extract_main_text
from matchmart.llm.markup import TEXT, parse
from tests.llm.support import make_random_text
from tests.support.compare import rows_of
from tests.support.rows import make_df, read_rows

LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}
        </h1></header>{body}<div class="ad-slot">{advert}</div><footer>Tags</footer></article>
        <section id="comments"><article>{comments}</article></section></main><aside>{teaser}</aside>
        <footer>Legal</footer>""",
    "named": """<form><div class="page has-sidebar"><div id="mainMenu">{menu}</div>{notice}
        <div class="post post-{number}"><h1>{title}</h1><div class="text">{body}</div></div>
        <div class="comment-list">{comments}</div><div class="sidebar">{teaser}</div></div>
        </form>""",
    "opaque": """<div class="xa">{menu}</div>{notice}<div class="xb"><div class="xc">
        <h1>{title}</h1>{body}<div class="xd">Enjoyed this? Tell a friend.</div></div>
        <div class="xe">{comments}</div></div><div class="xf">{advert}</div>
        <div class="xg">{legal}</div>""",
    "numbered": """{notice}<div class="c1">{menu}</div><div class="c2"><h1>{title}</h1>{body}</div>
        <div class="c3"><p>{teaser}<p>{advert}</div><div class="c4"><p>{legal}</div>""",
    "interrupted": """<div>{menu}</div><h1>{title}</h1><div class="xa">{start}</div>
        <div class="xb">{advert}</div><div class="xa">{rest}</div><div>{legal}</div>""",
    "bare": """{notice}<div>{menu}</div><div><h1>{title}</h1>{body}</div><div>{comments}</div>
        <div>{legal}</div>""",
    "split": """<div>{menu}</div><main><article><h1>{title}</h1>{start}</article>
        <div class="xb">{advert}</div><article>{rest}</article>
        <article><h2><a href="/next">{advert}</a></h2><p>{teaser}</article></main>""",
    "teased": """<div>{menu}</div><div class="xa"><h1>{title}</h1>{body}</div>
        <article><p>{teaser}</article><div>{legal}</div>""",
    "table": """<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{advert}
        <tr><td>{legal}</table>""",
}
TAGS = "div p li a nav h1 td article /div /p /a".split()
BLOCK_TEMPLATES = [
    "<p>{}</p>",
    "<p>{}</p>",
    "<p><em>{}</em>",
    "<h2>{}</h2>",
    "<ul><li>{}</ul>",
]


def make_page(layout, page_number):
    """Return the HTML of a synthetic page and its expected article text."""
    rng = random.Random(page_number)

    def make_words(count):
        return " ".join(make_random_text(rng.random(), count).split())

    title = make_words(5)
    blocks = [make_words(40) for _ in range(rng.randint(1, 9))]
    comments = (
        f"<div><div>{make_words(2)}</div><p>{make_words(30)}</p></div>"
        for _ in range(page_number % 7)
    )
    html_blocks = [rng.choice(BLOCK_TEMPLATES).format(block) for block in blocks]
    html = layout.format(
        number=page_number,
        title=title,
        body="".join(html_blocks),
        start="".join(html_blocks[:2]),
        rest="".join(html_blocks[2:]),
        menu=" ".join(f"<a href='/{n}'>{make_words(2)}</a>" for n in range(6)),
        notice="<div>We use cookies.</div>" * (page_number % 2),
        comments="".join(comments),
        advert=make_words(12),
        teaser=make_words(30),
        legal=make_random_text("legal", 400),
    )
    return html, " ".join([title, *blocks])


def build_wrapper(pages, parts=1):
    merged = wrappers.empty_wrapper()
    for partition in range(parts):
        partial = wrappers.empty_wrapper()
        for html in pages[partition::parts]:
            wrappers.merge_sample(partial, parse(html))
        wrappers.merge_sample(merged, wrappers.from_bytes(wrappers.to_bytes(partial)))
    return merged


def test_mismatches_generalize_to_slots_optionals_and_repeats():
    pages = [
        "<h1>Shop</h1><dl><dt>a<dd>1</dl><address>x</address>",
        "<h1>Shop</h1><center>Sale</center><dl><dt>b<dd>2<dt>c<dd>3</dl><address>y</address>",
        "<h1>Shop</h1><dl><dt>d<dd>4</dl><address>y</address><address>z</address>",
    ]
    assert wrappers.format_wrapper(build_wrapper(pages)) == (
        "<h1>#fixed</h1>(<center>#fixed</center>)?<dl>(<dt>#slot</dt><dd>#slot</dd>)+</dl>"
        "(<address>#slot</address>)+"
    )


@pytest.mark.parametrize("parts", [1, 4])
@pytest.mark.parametrize("count", [4, 40])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_articles_from_every_layout(layout, count, parts):
    pages, articles = zip(
        *(make_page(LAYOUTS[layout], page_number) for page_number in range(count))
    )
    wrapper = build_wrapper(pages, parts)
    assert tuple(extract_article(wrapper, parse(html)) for html in pages) == articles


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<P title='a>b'>x &amp;&#32;<B>y</b>z<br>w\n\t&lt;p&gt;<p>1 < 2",
            "x & yz w <p> 1 < 2",
        ),
        (
            '<title>t</title><script>"</p><p>no"</script><!-- <p>no --><p>yes<style>p{}',
            "yes",
        ),
        (
            "<article>a<div hidden>b</div>c<span class=ad>d</span></div></article>",
            "a c",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("plain text", "plain text"),
        ("<nav>only a menu</nav>", ""),
    ],
    ids=["inline", "raw", "hidden", "deep", "plain", "furniture"],
)
def test_handles_malformed_html_on_identical_pages(html, text):
    assert extract_article(build_wrapper([html] * 5), parse(html)) == text


@pytest.mark.parametrize(
    ("layout", "article"),
    [
        (
            '<article><h1>{0}</h1><h2 id="market-share">{1}</h2><p>{2}</article>',
            "{0} {1} {2}",
        ),
        (
            '<div><h1>{0}</h1><p>{1}<section id="social-history"><p>{2}</div>',
            "{0} {1} {2}",
        ),
        (
            '<article><p>{0}<pre>{1} <span class="token comment">{2}</span></pre>',
            "{0} {1} {2}",
        ),
        (
            '<h1>{0}</h1><article class="post comments-open"><p>{1}<p>{2}</article>',
            "{0} {1} {2}",
        ),
        (
            "<article><h2>Abstract</h2><p>{0}<table><tr><th>Price<td>{1}",
            "Abstract {0} Price {1}",
        ),
        (
            "<article><p>{0}<ul><li><a href=/x>{1}</a></ul><ul id=x><li><a>Home</a>",
            "{0} {1}",
        ),
        (
            '<article><p>{0}<form action=/s/>{1}</form><p class="share-buttons">{2}',
            "{0}",
        ),
        (
            "<div>" * 3000
            + "<nav>{1}</nav><article><p>{0}</article><aside>{2}</aside>",
            "{0}",
        ),
    ],
    ids=["heading", "section", "code", "state", "fixed", "links", "form", "deep"],
)
def test_keeps_article_content_and_drops_boilerplate(layout, article):
    texts = [
        [" ".join(make_random_text(10 * n + k, 20).split()) for k in range(3)]
        for n in range(10)
    ]
    pages = [layout.format(*parts) for parts in texts]
    wrapper = build_wrapper(pages, parts=2)
    assert [extract_article(wrapper, parse(p)) for p in pages] == [
        article.format(*t) for t in texts
    ]


def test_wrappers_do_not_depend_on_partitioning(spark, settings, monkeypatch):
    monkeypatch.setattr(html_text, "_MERGED_AT_ONCE", 4)
    rng = random.Random(0)
    random_pages = (
        "".join(f"<{tag}> {n}" for tag in rng.choices(TAGS, k=20)) for n in range(200)
    )
    rows = [(n, f"site{min(n % 20, 10)}", html) for n, html in enumerate(random_pages)]
    pages_df = make_df(spark, rows, "page_id BIGINT, url STRING, html STRING")
    results = []
    for num_partitions in (1, 4, 23):
        settings({"spark.sql.shuffle.partitions": str(num_partitions)})
        results.append(rows_of(infer_wrappers(pages_df.repartition(num_partitions))))

    assert results[0] == results[1] == results[2]
    assert sum(wrappers.from_bytes(wrapper).seen for _, wrapper, _ in results[0]) == 200


def count_fixed_paths(pages):
    texts_by_path = defaultdict(list)
    for node, path in (
        entry for html in pages for entry in iter_blocks_with_path_hash(parse(html))
    ):
        texts_by_path[path].append(node.text)
    fixed_counts = {
        path: len(texts)
        for path, texts in texts_by_path.items()
        if len(set(texts)) == 1
    }
    return {
        path: n for path, n in fixed_counts.items() if n > 1 and 4 * n >= len(pages)
    }


def test_fixed_text_counts_are_exact_for_any_site_size(spark, monkeypatch):
    monkeypatch.setattr(html_text, "_MERGED_AT_ONCE", 8)
    sites = {
        f"s{n}": [make_page(LAYOUTS["opaque"], k)[0] for k in range(n)]
        for n in (1, 2, 5, 40)
    }
    sites["copies"] = sites["s1"] * 40
    rows = [
        (n, site, html) for site, pages in sites.items() for n, html in enumerate(pages)
    ]

    wrappers_df = infer_wrappers(
        make_df(spark, rows, "page_id BIGINT, url STRING, html STRING")
    )

    actual = {
        row.host: dict(json.loads(row.fixed or "[]")) for row in wrappers_df.collect()
    }
    assert actual == {site: count_fixed_paths(pages) for site, pages in sites.items()}
    assert sorted(actual["s40"].values()) == [20, 40, 40]


@pytest.mark.parametrize("room", [1, 4, 10, 2000])
@pytest.mark.parametrize("layout", ["semantic", "named", "opaque", "numbered", "split"])
def test_wrapper_node_limit_does_not_affect_extraction(layout, room, monkeypatch):
    monkeypatch.setattr(wrappers, "MAX_NODES", room)
    pages, articles = zip(
        *(make_page(LAYOUTS[layout], page_number) for page_number in range(20))
    )
    wrapper = build_wrapper(pages)
    fixed_counts = count_fixed_paths(pages)
    wrappers.prune(wrapper)
    assert (
        tuple(extract_article(wrapper, parse(html), fixed_counts) for html in pages)
        == articles
    )


def test_min_pages_sets_template_detection_threshold():
    articles = [" ".join(make_random_text(n, 30).split()) for n in range(3)]
    pages = [
        f"<article><p>{article}</p><div class=xa>Tell a friend.</div>"
        for article in articles
    ]
    actual = [
        extract_article(build_wrapper(pages), parse(pages[0]), min_pages=n)
        for n in (3, 4)
    ]
    assert actual == [articles[0], f"{articles[0]} Tell a friend."]


def test_article_ties_resolve_to_first_candidate():
    html = "<div class=xa><p>one two</div><div class=xb><p>six ten</div>"
    assert extract_article(build_wrapper([html]), parse(html)) == "one two"


def test_alignment_is_optimal_among_order_preserving_alignments():
    rng = random.Random(0)

    def make_random_page():
        tags = rng.choices(["p", "h1", "address", "center", "div"], k=rng.randint(1, 4))
        return "".join(f"<{tag}>{'x' * rng.randint(1, 5)}</{tag}>" for tag in tags)

    def score_alignment(terms, samples, alignment):
        pairs = [
            (index, sample)
            for index, sample in zip(alignment, samples)
            if index is not None
        ]
        steps = pairwise(index for index, _ in pairs)
        if all(
            a < b or (a == b and terms[a].label == wrappers.REPEAT) for a, b in steps
        ):
            return sum(
                wrappers._similarity(terms[index], sample) for index, sample in pairs
            )
        return -1

    for _ in range(150):
        terms, samples = (
            build_wrapper([make_random_page(), make_random_page()]).children,
            parse(make_random_page()).children,
        )
        candidates = product([None, *range(len(terms))], repeat=len(samples))
        best_score = max(
            score_alignment(terms, samples, alignment) for alignment in candidates
        )
        assert score_alignment(
            terms, samples, wrappers._align(terms, samples)
        ) == pytest.approx(best_score)


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.lists(st.sampled_from(TAGS)), max_size=6))
def test_extracted_words_are_a_subsequence_of_the_page(tag_lists):
    pages = [
        "".join(f"<{tag}> {n} " for n, tag in enumerate(tags)) for tags in tag_lists
    ]
    wrapper = build_wrapper(pages, parts=2)
    for html in pages:
        positions = [
            int(word) for word in extract_article(wrapper, parse(html)).split()
        ]
        assert positions == sorted(set(positions))


def test_irregular_site_yields_small_wrapper_without_text_loss():
    page_words = [make_random_text(n, 150).split() for n in range(30)]
    pages = [
        "<article>" + "".join(f"<p class=x{w}>{w}" for w in words)
        for words in page_words
    ]
    wrapper = build_wrapper(pages)

    assert len(wrappers.to_bytes(wrapper)) < 10_000
    assert [
        extract_article(wrapper, parse(html)).split() for html in pages
    ] == page_words


def make_boilerplate_page(seed, num_boxes, num_cells):
    """Return a page with unlabelled boilerplate around the article, and the article text."""
    box = "".join(f"<div class=c{n}>cell {n}</div>" for n in range(num_cells))
    grid = "".join(f"<div class=b{n}>{box}</div>" for n in range(num_boxes))
    article = " ".join(make_random_text(seed, 40).split())
    html = f"""{grid}<div class=xa><p>{article}</p><div class=xb>Tell a friend.</div></div>
        <div class=xc><p>{make_random_text("legal", 400)}</div>"""
    return html, article


def is_complete(wrapper):
    return (
        sum(node.chars for node in wrapper.all() if node.label == TEXT) == wrapper.chars
    )


def test_pruning_fills_node_limit_when_frequencies_tie():
    wrapper = build_wrapper(
        [make_boilerplate_page(seed, 40, 30)[0] for seed in range(2)], parts=2
    )
    assert is_complete(wrapper)

    wrappers.prune(wrapper)

    assert not is_complete(wrapper)
    assert (
        len(re.findall("</|#", wrappers.format_wrapper(wrapper)))
        == wrappers.MAX_NODES - 1
    )


def test_detects_template_text_beyond_wrapper_size_limits(spark):
    sites = {"wide": (100, 1), "large": (40, 30), "small": (2, 2)}
    cases = [
        (n, site, *make_boilerplate_page(n, *size))
        for n in range(6)
        for site, size in sites.items()
    ]
    pages_df = make_df(
        spark, [case[:3] for case in cases], "page_id BIGINT, url STRING, html STRING"
    )
    expected = sorted((page_id, url, article) for page_id, url, _, article in cases)

    for partitioned_df in (pages_df.coalesce(1), pages_df.repartition(6)):
        result_df = extract_main_text(partitioned_df, infer_wrappers(partitioned_df))
        assert rows_of(result_df, "page_id", "url", "text") == expected


def test_query_returns_article_element_text(spark, sample_dir):
    def build_expected_row(page_id, url, html):
        article = re.search("<article>(.*)</article>", html, re.S)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        return page_id, url, text, len(text)

    actual = rows_of(queries.page_texts(spark, sample_dir))
    assert actual == sorted(
        build_expected_row(**page) for page in read_rows(sample_dir, "pages")
    )


def test_handles_edge_case_rows(spark, as_if_large):
    generated_pages = [
        make_page(LAYOUTS["opaque"], page_number) for page_number in range(12)
    ]
    words = make_random_text("long", 20_000).split()
    cases = [
        (n, f"https://u@Site.example:8{n}/?{n}", *page)
        for n, page in enumerate(generated_pages)
    ]
    cases += [(20, "http://long.example", "<p>".join(words), " ".join(words))]
    cases += [
        (21, "site.example/", None, ""),
        (22, "", "", ""),
        *[(None, None, "<p>a", "a")] * 2,
    ]
    pages_df = make_df(
        spark, [case[:3] for case in cases], "page_id BIGINT, url STRING, html STRING"
    )
    pages_df = pages_df.repartition(3).withColumns(
        dict.fromkeys(["host", "wrapper", "text"], lit(0))
    )

    result_df = extract_main_text(
        pages_df, infer_wrappers(pages_df.filter("page_id IS NOT NULL"))
    )

    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert sorted(rows_of(result_df), key=str) == sorted(expected, key=str)
