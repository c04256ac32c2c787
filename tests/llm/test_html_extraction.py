"""Main text from pages of several layouts, all made up for the tests, and the cut against trying every labelling."""

import random
import re
from dataclasses import replace
from html import unescape
from itertools import combinations, product

import pytest

from tests.llm import corpus
from tests.support import create_df, collect_dicts, collect_tuples
from tonewatch.llm import jobs
from tonewatch.llm.block_classifier import PRIOR_WEIGHTS, BlockTrainer, BlockFeatures
from tonewatch.llm.html_extraction import BlockModel, extract_main_text, main_text
from tonewatch.llm.min_cut import solve_min_cut

FIRST, SECOND, CHATTER = (
    " ".join(corpus.prose(random.Random(seed), 45).split()) for seed in range(3)
)
BODY = f"<p>{FIRST}</p><h2>Next</h2><p>Yes.</p><ul><li>One<li>Two</ul><p>{SECOND}</p>"
ARTICLE_HTML = f"<h1>Title</h1>{BODY}"
MENU = "<ul>" + "<li><a href='/'>Some section</a></li>" * 5 + "</ul>"
COMMENTS_HTML = f"<div><b>Reader</b><p>{CHATTER}</p></div>" * 4

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><p>{CHATTER}</p></header><nav>{MENU}</nav><main><article>{ARTICLE_HTML}</article>
        <section id=comments>{COMMENTS_HTML}</section></main><aside><p>{CHATTER}</p></aside><footer>{CHATTER}</footer>""",
    "named divs": f"""<div id="header">Site</div><div class="cookieNotice"><p>{CHATTER}</p></div>
        <div class="content-sidebar-wrap"><div class="post has-comments tag-ads">{ARTICLE_HTML}</div>
        <div class="sidebar"><p>{CHATTER}</p></div></div><div class="site-footer">{CHATTER}</div>""",
    "nameless divs": f"""<body><div>{MENU}</div><div><div>{ARTICLE_HTML}</div><div>{COMMENTS_HTML}</div></div>
        <div><p>{CHATTER}</p></div><div>All rights reserved.</div>""",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE_HTML}<td>{CHATTER}<tr><td>Contact us</table>",
    "bare": f"<body>{MENU}{ARTICLE_HTML}<p><a href='/'>Home</a> | <a href='/'>Top</a></p></body>",
    "furniture inside": f"""<article><header><h1><a href="/">Title</a></h1></header><div class="ad">{CHATTER}</div>
        {BODY}<form><p>Sign up.</p><input></form><div>{MENU}</div><p hidden>{CHATTER}</p><footer>Filed.</footer>""",
    "comments as articles": f"""<div>{ARTICLE_HTML}</div><ol class="comment-list">
        {f"<li><article><p>{CHATTER}</p></article></li>" * 6}</ol>""",
    "headline apart": f"<div>{MENU}</div><div><h1>Title</h1></div><div><div>{BODY}</div></div><div>Imprint</div>",
    "in one form": f"<body><form><div>{MENU}</div><div>{ARTICLE_HTML}</div></form></body>",
    "sections": f"""<div><h1>Title</h1><section><p>{FIRST}</p></section><section><h2>Next</h2><p>Yes.</p>
        <ul><li>One<li>Two</ul><p>{SECOND}</p></section></div><div>{MENU}</div>""",
    "line breaks": f"""<div>{MENU}</div><div>Title<br>{FIRST}<br>Next<br>Yes.<br>One<br>Two<br><br>{SECOND}</div>
        <div>Bye</div>""",
    "labelled": f"<article>{ARTICLE_HTML}<div><p>Advertisement<p>{CHATTER}</div><div><h3>4 Comments</h3>{COMMENTS_HTML}</div>",
    "nameless in main": f"<main><article>{ARTICLE_HTML}</article><div>{COMMENTS_HTML}</div></main>",
    "teasers": f"<div>{ARTICLE_HTML}</div><div>{'<article><p>Read about something else.</p></article>' * 3}</div>",
    "site name": f"<div><h1><a href='/'>Site</a></h1></div><div class='story share-buttons'>{ARTICLE_HTML}</div>{COMMENTS_HTML}",
    "flat": f"<body><div>{MENU}</div><div>{CHATTER}</div>{ARTICLE_HTML}<div>{COMMENTS_HTML}</div><div>Imprint</div></body>",
    "unclosed menu": f"<nav>{MENU}<main>{ARTICLE_HTML}</main>",
    "flat comments": f"<article>{ARTICLE_HTML}<h3>Comments</h3>{COMMENTS_HTML}</article>",
    "listed responses": f"<main>{ARTICLE_HTML}<h2>3 Responses</h2><ol><li><p>{CHATTER}</p></li></ol></main>",
    "long responses": f"<main><div class=post>{ARTICLE_HTML}</div><div class=responses>{COMMENTS_HTML * 9}</div></main>",
    "labelled for screen readers": f"<main>{ARTICLE_HTML}<section aria-label='Reader comments'>{COMMENTS_HTML}</section></main>",
    "inline adverts": f"""<article><h1>Title</h1> <span class=advert><p>{CHATTER}</span> <amp-ad/>{BODY}
        <ins class=adsbygoogle>{CHATTER}</ins></article>""",
    "loose labels": f"<article><h1>Title</h1><p>Advertisement</p>{BODY}<h3>Related articles</h3>{MENU}</article>",
    "custom elements": f"""<site-header>Welcome</site-header><cookie-banner><p>{CHATTER}</p></cookie-banner>{ARTICLE_HTML}
        <site-footer>Imprint</site-footer>""",
    "topic in a class": f"<h1>Title</h1><article class='post topic-social-policy'>{BODY}</article>",
    "divided by an advert": f"""<div class=row><div class=text><h1>Title</h1><p>{FIRST}</p></div></div>
        <div class=row><div class=ad>{CHATTER}</div></div><div class=row><div class=text><h2>Next</h2><p>Yes.</p>
        <ul><li>One<li>Two</ul><p>{SECOND}</p></div></div><div class=row><div class=small><p>{CHATTER}</div></div>""",
    "topical furniture": f"""<article>{ARTICLE_HTML}<div class=related><p>{CHATTER}</p></div><div class=share>Share it</div>
        <div id=discussion><h3>Discussion</h3>{COMMENTS_HTML}</div></article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    assert main_text(LAYOUTS[layout]).split("\n") == [
        "Title",
        FIRST,
        "Next",
        "Yes.",
        "One",
        "Two",
        SECOND,
    ]


@pytest.mark.parametrize(
    "html",
    [
        "<div><h1>{}</h1></div><div><p>A<p>B<p>C</div>",
        "<div class='article-header'><h1>{}</h1></div><div><p>A<p>B<p>C</div>",
        "<div><h1>{}</h1><p>A<p>B<div><p>C</div></div>",
    ],
)
def test_keeps_short_or_nested_body(html):
    assert main_text(f"<div>{MENU}</div>{html.format(FIRST)}") == f"{FIRST}\nA\nB\nC"


@pytest.mark.parametrize("text", ["", "Hi there."])
def test_prefers_short_article_over_unlabelled_cookie_notice(text):
    notice = "<div><p>We use cookies to improve your visit. By going on you agree to that, and to our terms.</p></div>"
    assert main_text(f"{notice}<article><p>{text}</p></article>") == text


@pytest.mark.parametrize("length", [400, 401, 1200])
def test_prefers_short_article_over_long_cookie_notice(length):
    notice = f"We use cookies. {CHATTER * 9}"[:length]
    assert (
        main_text(f"<div><p>{notice}</p></div><article><p>Hi there.</p></article>")
        == "Hi there."
    )


def test_keeps_long_text_containing_copyright_phrase():
    text = f"{FIRST} " * 20 + "All rights reserved."
    assert (
        main_text(f"<div>{MENU}</div><div><p>{text}</p></div><div>Imprint</div>")
        == text
    )


@pytest.mark.parametrize("marked", ["article", "main"])
@pytest.mark.parametrize(
    "name",
    ["related-work", "discussion", "binary-search", "side-effects", "social-history"],
)
def test_keeps_section_with_boilerplate_like_id(marked, name):
    for heading in (name.replace("-", " ").capitalize(), "Next"):
        for opening_tags in (f"<section id={name}><h2>", f"<h2 id={name}>"):
            section = f"{opening_tags}{heading}</h2><p>{SECOND}</p>"
            html = f"<{marked}><h1>Title</h1><p>{FIRST}</p>{section}</{marked}><div class=sidebar>{CHATTER}</div>"
            assert main_text(html).split("\n") == ["Title", FIRST, heading, SECOND]


def test_neighbour_smoothing_keeps_block_with_misleading_class():
    html = (
        f"<article><p>{FIRST}</p><p class=legal>{CHATTER}</p><p>{SECOND}</p></article>"
    )
    assert CHATTER in main_text(html) and CHATTER not in main_text(
        html, BlockModel(adjacency=0, siblings=0)
    )


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<h2>Comments</h2><p>They start with a hash.</p>",
            "Comments\nThey start with a hash.",
        ),
        (
            "<div>A <span class=legal>tort</span> is a wrong.</div>",
            "A tort is a wrong.",
        ),
        ("<p><relative-time>Today</relative-time> it rained.</p>", "Today it rained."),
        (
            "<div><p>We use cookies in this cake.</p></div>",
            "We use cookies in this cake.",
        ),
        (f"<p>See <a href='/'>{CHATTER}</a></p>", f"See {CHATTER}"),
    ],
)
def test_keeps_content_resembling_boilerplate(html, text):
    assert (
        main_text(f"<article><p>{FIRST}</p>{html}<p>{SECOND}</p></article>")
        == f"{FIRST}\n{text}\n{SECOND}"
    )


def test_strips_markup_and_decodes_entities_once():
    html = """<title>No</title><style>p{}</style><script>if (a<b) x="</p><p>no"</script><!-- <p>no --><article>
        <P title="a>b">  Fish &amp;amp;\n\t<b>ch</b>ips&nbsp;&#x20AC;3 &lt;b&gt; 1 < 2
        <svg><text>no</text></svg><p>End"""
    assert main_text(html) == "Fish &amp; chips €3 <b> 1 < 2\nEnd"


def test_neighbour_smoothing_keeps_ambiguous_block():
    html = f"<div><p>{FIRST}</p><p>More <a href='/'>here</a> too</p><p>{SECOND}</p></div><div>{MENU}</div>"
    assert "More here too" in main_text(html)
    assert "More here too" not in main_text(
        html, replace(BlockModel(), adjacency=0, siblings=0)
    )


@pytest.mark.parametrize(
    "piece",
    [
        "<div>a",
        "<p>Go on.",
        "<",
        "<a href='",
        "<!--",
        "</b>",
        "<b>",
        "&#9",
        "9",
        "<a href>x<p>",
    ],
)
def test_large_malformed_pages_are_not_truncated(piece):
    text = main_text(f"<article><p>{FIRST}</p>&#1{piece * 30_000}")
    assert text.startswith(FIRST) and text.count("Go on.") == 30_000 * ("Go" in piece)


def test_random_tag_soup_does_not_raise():
    rng = random.Random(10)
    tags = "a article b body br div form h1 li main nav p script section site-nav span svg td tr".split()
    fragments = [
        "text ",
        " class=ad>",
        *(
            template.format(tag)
            for tag in tags
            for template in ("<{}>", "</{}>", "<{}/>", "<{}")
        ),
    ]
    for _ in range(3000):
        assert "\n\n" not in main_text(
            "".join(rng.choices(fragments, [20] + [1] * (len(fragments) - 1), k=30))
        )


def create_pages_df(spark, html_pages):
    return create_df(spark, "html string", [(html,) for html in html_pages])


def get_correctly_extracted_layouts(weights: BlockFeatures) -> set[str]:
    expected = "\n".join(["Title", FIRST, "Next", "Yes.", "One", "Two", SECOND])
    return {
        name
        for name, html in LAYOUTS.items()
        if main_text(html, BlockModel(weights)) == expected
    }


def test_classifier_trained_from_zero_prior_generalizes_to_unlabelled_layouts(spark):
    zero_weights = BlockFeatures(*[0.0] * len(BlockFeatures._fields))
    held_out = {"nameless divs", "table", "in one form", "sections"}
    pages_df = create_pages_df(
        spark, [html for name, html in LAYOUTS.items() if name not in held_out]
    )
    assert not get_correctly_extracted_layouts(zero_weights)
    assert held_out <= get_correctly_extracted_layouts(
        BlockTrainer(penalty=0.001, prior=zero_weights).fit(pages_df)
    )


def test_training_on_one_or_many_templates_does_not_regress_any_layout(
    spark, plain_tables
):
    for pages_df in (
        jobs.read_table(spark, plain_tables.folder, "pages"),
        create_pages_df(spark, LAYOUTS.values()),
    ):
        weights = BlockTrainer().fit(pages_df)
        assert weights != PRIOR_WEIGHTS
        assert get_correctly_extracted_layouts(weights) == set(LAYOUTS)


def test_training_ignores_duplicate_and_unlabelled_pages(spark):
    trainer = BlockTrainer(max_pages=4)
    unlabelled = [None, "", LAYOUTS["table"]]
    noisy_df = corpus.with_conflicting_columns(
        create_pages_df(
            spark, [*unlabelled, *LAYOUTS.values(), *[LAYOUTS["semantic"]] * 9]
        )
    )
    assert trainer.fit(noisy_df.repartition(5)) == trainer.fit(
        create_pages_df(spark, LAYOUTS.values())
    )
    assert (
        trainer.fit(create_pages_df(spark, unlabelled))
        == trainer.fit(create_pages_df(spark, []))
        == PRIOR_WEIGHTS
    )


def test_min_cut_matches_brute_force():
    rng = random.Random(11)
    for _ in range(200):
        scores = [rng.randint(-9, 9) for _ in range(7)]
        edges = [
            (a, b, rng.randint(0, 6))
            for a, b in rng.choices(list(combinations(range(7), 2)), k=9)
        ]

        def cost(labels):
            unary_cost = sum(
                abs(score)
                for score, label in zip(scores, labels)
                if (score > 0) != label
            )
            return unary_cost + sum(
                capacity for a, b, capacity in edges if labels[a] != labels[b]
            ), sum(labels)

        assert tuple(solve_min_cut(scores, edges)) == min(
            product([False, True], repeat=7), key=cost
        )


def test_preserves_other_columns_for_edge_case_rows(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, f"<nav>{MENU}</nav><footer>{CHATTER}</footer>"),
        (3, "Plain."),
        (3, "Plain."),
    ]
    pages_df = corpus.with_conflicting_columns(
        create_df(spark, "page_id int, html string, text string", rows)
    )
    result_df = extract_main_text(pages_df).select("page_id", "text", "content")
    assert collect_tuples(result_df) == [
        (page_id, "Plain." if page_id == 3 else "", "mine") for page_id, _ in rows
    ]


def test_job_extracts_all_sample_articles(spark, plain_tables):
    body_expr = "regexp_extract(html, '(?s)<article>(.*)</article>', 1)"
    articles = plain_tables.rows(f"SELECT page_id, {body_expr} AS body FROM pages")
    actual_by_id = {
        row["page_id"]: row
        for row in collect_dicts(jobs.extract_page_texts(spark, plain_tables.folder))
    }
    assert len(actual_by_id) == len(articles)
    for page in articles:
        blocks = (
            " ".join(unescape(block).split())
            for block in re.split("<[^>]*>", page["body"])
        )
        expected, row = "\n".join(filter(None, blocks)), actual_by_id[page["page_id"]]
        assert (row["text"], row["n_chars"]) == (expected, len(expected))
