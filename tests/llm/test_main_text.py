"""Tests for wrapper inference and article extraction. All pages and comments are synthetic."""

import re
import time
from html import unescape
from itertools import product
from random import Random
from unittest.mock import patch

import pytest

from fleetloom.llm import main_text
from fleetloom.llm.article_slots import extract_article_blocks
from fleetloom.llm.html_tokens import Page
from fleetloom.llm.main_text import extract_main_text, infer_wrappers
from fleetloom.llm.queries import page_main_texts, read_table
from fleetloom.llm.wrappers import Term, generalize, prune_wrapper
from tests.llm.corpus import prose, table, with_colliding_columns
from tests.support.landing import rows

# Layout name -> (page template, paragraph template, comment template).
LAYOUTS = {
    "semantic": (
        """<header><h1>The Site</h1><nav>{menu}</nav></header><main><article>
        <header><h1>{title}</h1><p>By {other}</p></header>{body}<aside>{other}</aside>
        <section id=comments>{comments}</section></article></main>
        <form><label>{notice}</label></form><footer><p>{notice}</p></footer>""",
        "<p>{}</p>",
        "<article><b>{}</b><p>{}</p></article>",
    ),
    "named": (
        """<div class='cookie-bar'><p>{notice}</p></div><div class='page has-sidebar'>
        <div id=menu>{menu}</div><div class='post post-{serial}'><h1>{title}</h1>
        <div class=entryContent>{body}<div class='ad-slot'>{other}</div></div></div>
        <div class=sidebar><p>{other}</p></div>
        <div class='comment-list'>{comments}</div></div><div id=footer>{other}</div>""",
        "<p>{}",
        "<div><span>{}</span><p>{}</p></div>",
    ),
    "obscure": (
        """<div class=q7><p>{notice}</p></div><div class=k2>{menu}</div><div class=zz><div class=m1>
        <h1>{title}</h1>{body}</div><div class=m2><h3>Readers say</h3>{comments}</div>
        <div class=m3><p>{other}</p>{menu}</div></div><div class=q8>{other}</div>""",
        "<div class=t>{}</div>",
        "<div class=u><div class=v>{}</div><p>{}</p></div>",
    ),
    "bare": (
        """<div><p>{notice}</p></div><div>{menu}</div><div><h1>{title}</h1><div>{body}</div>
        <div><h3>Readers say</h3>{comments}</div></div><div><p>{notice}</p><p>Imprint</p></div>""",
        "<p>{}</p>",
        "<div><div>{}</div><p>{}</p></div>",
    ),
    "table": (
        """<table><tr><td colspan=2>{notice}<tr><td>{menu}<td><h2>{title}</h2>{body}
        <tr><td colspan=2>All rights reserved</table>""",
        "{}<br><br>",
        "",
    ),
    "flat": ("{menu}<h1>{title}</h1>{body}<p>{notice}</p><hr>{menu}", "<p>{}</p>", ""),
}
NOTICE_TEXT = prose(Random(0), 45)


def make_synthetic_page(layout: str, rng: Random) -> tuple[str, list[str]]:
    page_template, paragraph_template, comment_template = LAYOUTS[layout]
    blocks = [
        prose(rng, size)
        for size in (6, *rng.choices(range(3, 70), k=rng.randint(1, 7)))
    ]
    comments = [(prose(rng, 2), prose(rng, 60)) for _ in range(rng.randrange(7))]
    html = page_template.format(
        menu=f"<ul>{''.join(f'<li><a href=/{n}>{prose(rng, 2)}</a>' for n in range(5))}</ul>",
        title=blocks[0],
        body="".join(map(paragraph_template.format, blocks[1:])),
        comments="".join(comment_template.format(*comment) for comment in comments),
        other=prose(rng, 12),
        notice=NOTICE_TEXT,
        serial=rng.randrange(999),
    )
    return (
        f"<!DOCTYPE html><html><head><title>The Site</title></head><body>{html}",
        blocks,
    )


def learn_page_wrapper(*htmls: str) -> Term:
    wrapper, *others = (Term.loads(Page(html).wrapper.dumps()) for html in htmls)
    for other in others:
        generalize(wrapper, other)
    return wrapper


def test_mismatches_generalize_to_slots_optionals_and_repeated_groups():
    wrapper = learn_page_wrapper(
        "<h1>Books</h1><ul><li>a novel</li></ul><div>sale</div><dl><dt>b<dd>c</dl>",
        "<h1>Books</h1><ul><li>some poems<li>a play</ul><dl><dt>f<dd>g<dt>h<dd>i</dl>",
    )
    assert wrapper.expression() == (
        "<html> <h1> #literal </h1> <ul> (<li> #slot </li>)+ </ul> (<div> #slot </div>)? "
        "<dl> ((<dt> #slot </dt>)* (<dd> #slot </dd>)*)+ </dl> </html>"
    )


def test_wrapper_matches_all_training_pages():
    def make_random_html(rng: Random, depth: int) -> str:
        tags = rng.choices(
            ["div", "section", "blockquote", "figure"], k=rng.randint(1, 4)
        )
        return "".join(
            f"<{tag}>{make_random_html(rng, depth - 1) if depth else 'x'}</{tag}>"
            for tag in tags
        )

    for seed in range(150):
        rng = Random(seed)
        htmls = [make_random_html(rng, 1) for _ in range(4)]
        wrapper = learn_page_wrapper(*htmls[:2])
        generalize(wrapper, learn_page_wrapper(*htmls[2:]))
        pattern = re.sub("#slot|#literal", "x", wrapper.expression()).replace(" ", "")
        assert "|" not in pattern
        assert all(re.fullmatch(pattern, f"<html>{html}</html>") for html in htmls)


def test_pruning_bounds_wrapper_size():
    names = ["".join(Random(n).choices("abcdefgh", k=9)) for n in range(1000)]
    wrapper = learn_page_wrapper(
        "<p>a</p>", "<p>b</p>" + "".join(f"<div class={name}>x</div>" for name in names)
    )
    prune_wrapper(wrapper)
    assert wrapper.expression() == "<html> <p> #slot </p> </html>"


def test_pruning_preserves_large_shared_template():
    names = map("".join, product("bcdfghjklm", repeat=3))
    divs = "".join(f"<div class=x{name}>{name}</div>" for name in names)
    articles = [
        [prose(Random(10 * seed + n), 30) for n in range(3)] for seed in range(10)
    ]
    template = "<div class=k2>{}</div><div class=m1><h1>{}</h1><p>{}</p><p>{notice}</p><p>{}</p></div>"
    pages = [template.format(divs, *blocks, notice=NOTICE_TEXT) for blocks in articles]
    prune_wrapper(wrapper := learn_page_wrapper(*pages))
    assert sum(1 for _ in wrapper.walk()) > 2000
    assert [extract_article_blocks(Page(html), wrapper) for html in pages] == articles


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_in_every_layout(layout):
    pages = [make_synthetic_page(layout, Random(seed)) for seed in range(60)]
    wrapper = learn_page_wrapper(*(html for html, _ in pages))
    for html, blocks in pages:
        assert extract_article_blocks(Page(html), wrapper) == blocks


@pytest.mark.parametrize("layout", ["semantic", "named"])
def test_extraction_falls_back_to_markup_without_wrapper(layout):
    for html, blocks in (
        make_synthetic_page(layout, Random(seed)) for seed in range(30)
    ):
        assert extract_article_blocks(Page(html), None) == blocks


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a\n b<b>c</b>&amp;lt;&nbsp;&#233;<br>d<p>1 < 2",
            ["a bc&lt; é d", "1 < 2"],
        ),
        (
            "<script>x='</p>'</script><STYLE>p{}</STYLE><!-- <p>no --><p title='>'>yes",
            ["yes"],
        ),
        (
            "<p>a<button>no</button><span hidden>no<span>no</span></span> b<p hidden>no",
            ["a b"],
        ),
        (
            "<article><h2>T</h2><ul><li>a<li>b</ul><table><tr><td>c<td>d</table>e",
            [*"Tabcde"],
        ),
        (
            "<article><h1>T</h1><section><h2>a</h2><p>b</section><section><p>c</section>",
            [*"Tabc"],
        ),
        ("<article></article><div class=ad>buy</div><footer>ours</footer>", []),
        (
            "<form><h1>Title</h1><p>the whole page is one form</form>",
            ["Title", "the whole page is one form"],
        ),
        (
            "<div><h1>T</h1><p>a<table><tr><td>a longer cell<td>b</table>",
            ["T", "a", "a longer cell", "b"],
        ),
        (
            "<article><p>before<div><h3>See</h3><a href=/>this one too</a></div><p>after",
            ["before", "after"],
        ),
        (
            "<div id=sitefooter>a long legal note</div><article class=comments-on><h1>T</h1>a",
            [*"Ta"],
        ),
        ("<div class=fixed-header><h1>T</h1><p>all of it</div>", ["T", "all of it"]),
        ("<div>" * 5000 + "deep" + "</span>" * 5000, ["deep"]),
        ("<p>cut &#" + "9" * 5000 + "; <a href='", ["cut \ufffd"]),
    ],
    ids=range(13),
)
def test_html_parsing_matches_browser_behaviour(html, blocks):
    assert extract_article_blocks(Page(html), None) == blocks


def make_article_page(seed: int, tail_template: str) -> tuple[str, list[str]]:
    """Return a page whose article ends with ``tail_template``, and the generated texts.

    The texts are the title, the first paragraph, then the values for the numbered placeholders.
    """
    rng = Random(seed)
    title, lead, *texts = (prose(rng, 12) for _ in range(8))
    article = f"<article><h1>{title}</h1><p>{lead}</p>{tail_template.format(*texts)}</article>"
    html = f"<nav><a href=/>Home</a></nav>{article}<div id=side>{lead}</div>"
    return html, [title, lead, *texts]


SUBJECTS = [
    "side-effects",
    "discussion",
    "related-work",
    "social-impact",
    "search",
    "rail",
]


@pytest.mark.parametrize("on_every_page", [False, True])
@pytest.mark.parametrize(
    ("inside", "blocks"),
    [
        *[
            (f"<section id={name}><h2>T</h2><p>{{0}}</section>", ["T", "{0}"])
            for name in SUBJECTS
        ],
        ("<h2 id=side-effects>{0}</h2><p>{1}", ["{0}", "{1}"]),
        ("<div id=search><p>{0}</div>", ["{0}"]),
        ("<p>See <a href=/>{0}</a>.</p><p><a href=/>{1}</a></p>", ["See {0}.", "{1}"]),
        ("<section><h2>T</h2><p>See <a href=/>{0}</a></section>", ["T", "See {0}"]),
        ("<header><p>{0}</p><p>By {1}</p><div class=meta>{2}</div></header>", ["{0}"]),
        (
            "".join(
                f"<div class=step><h4>{{{n}}}</h4><p>{{{n + 1}}}</div>"
                for n in (0, 2, 4)
            ),
            [f"{{{n}}}" for n in range(6)],
        ),
        ("<p>{0} <span class=advert>{1}</span> {2}", ["{0} {2}"]),
        (
            "<p>{0} <my-term>{1}</my-term> {2}</p><my-box>{3}</my-box>",
            ["{0} {1} {2}", "{3}"],
        ),
        ("<table><tr><td>{0} {1} {2}<td>{3}</table>", ["{0} {1} {2}", "{3}"]),
        ("<section id=related><h2>T</h2><ul><li><a href=/>{0}</a></ul></section>", []),
        (
            "<section id=discussion>"
            + "<div><b>{0}</b><p>{1}</div>" * 3
            + "</section>",
            [],
        ),
        ("<div class=sponsor>{0}</div><p>{1}", ["{1}"]),
    ],
)
def test_keeps_article_content_and_drops_boilerplate(inside, blocks, on_every_page):
    html, (title, lead, *texts) = make_article_page(0, inside)
    other_pages = [
        make_article_page(seed, inside * on_every_page)[0] for seed in range(1, 20)
    ]
    expected = [title, lead, *(block.format(*texts) for block in blocks)]
    assert (
        extract_article_blocks(Page(html), learn_page_wrapper(html, *other_pages))
        == expected
    )


@pytest.mark.parametrize(
    "inside",
    [
        "<div><p>The same appeal to subscribe.</div><p>{0}",
        "<div class=related><p>{0}</div>",
        "<section id=cookie-recipes><h2>{0}</h2><p>{1}</section>",
    ],
)
def test_ambiguous_element_is_boilerplate_only_if_repeated_across_pages(inside):
    html, _ = make_article_page(0, inside)

    def extract_blocks(other_tail: str) -> set[str]:
        other_pages = [make_article_page(seed, other_tail)[0] for seed in range(1, 20)]
        return set(
            extract_article_blocks(Page(html), learn_page_wrapper(html, *other_pages))
        )

    assert extract_blocks(other_tail=inside) < extract_blocks(other_tail="")


def test_extracts_only_article_from_deeply_nested_page():
    pages = [make_article_page(seed, "") for seed in range(3)]
    htmls = ["<div>" * 5000 + html + "<footer>ours</footer>" for html, _ in pages]
    assert (
        extract_article_blocks(Page(htmls[0]), learn_page_wrapper(*htmls))
        == pages[0][1][:2]
    )


@pytest.mark.parametrize(
    "part",
    [
        "<h2 id={0}>{0}</h2><p>text {0}",
        "<p id={0}>{0}<p>text",
        "<div>text {0}",
        "<li>{0}<div>",
    ],
)
def test_runtime_scales_linearly_with_page_size(part):
    def measure_cpu_seconds(num_parts: int) -> float:
        names = ("".join(Random(n).choices("bcdfgh", k=12)) for n in range(num_parts))
        html = "<article><h1>Title</h1>" + "".join(map(part.format, names))
        start = time.process_time()
        extract_article_blocks(Page(html), learn_page_wrapper(html, html))
        return time.process_time() - start

    assert measure_cpu_seconds(8000) < 24 * measure_cpu_seconds(1000)


def test_extracted_text_is_independent_of_partition_count(spark):
    pages = [
        (f"http://{layout}.test/{seed}", *make_synthetic_page(layout, Random(seed)))
        for layout in LAYOUTS
        for seed in range(40)
    ]
    expected = sorted((url, "\n\n".join(blocks)) for url, _, blocks in pages)
    for num_partitions in (1, 50):
        pages_df = table(
            spark,
            [page[:2] for page in pages],
            "url string, html string",
            num_partitions,
        )
        assert rows(extract_main_text(pages_df), "url", "text") == expected


def test_falls_back_to_join_when_wrappers_exceed_broadcast_limit(spark, capsys):
    rng = Random(5)
    hosts = ["busy"] * 40 + ["quiet"] * 20
    pages = [
        (f"https://{host}.example/", *make_synthetic_page("flat", rng))
        for host in hosts
    ]
    pages_df = table(spark, [page[:2] for page in pages], "url string, html string")
    expected = sorted(("\n\n".join(blocks),) for *_, blocks in pages)
    assert all(
        extract_article_blocks(Page(html), None) != blocks for _, html, blocks in pages
    )

    # The broadcast limits fit both wrappers, one wrapper and neither, respectively.
    for max_bytes, expect_join in [(2**20, False), (1000, True), (0, True)]:
        with patch.object(main_text, "MAX_BROADCAST_BYTES", max_bytes):
            extracted_df = extract_main_text(pages_df)
        assert rows(extracted_df, "text") == expected
        extracted_df.explain()
        assert ("Join" in capsys.readouterr().out) == expect_join


def test_handles_multiple_hosts_edge_case_pages_and_duplicates(spark):
    pages = [
        (f"http://{layout}.test/{seed}", *make_synthetic_page(layout, Random(seed)))
        for layout in LAYOUTS
        for seed in range(12)
    ]
    pages += [
        (
            "http://copies.test/",
            "<h1>Same</h1><p>every time</p>",
            ["Same", "every time"],
        )
    ] * 9
    lines = [f"line {n}" for n in range(20_000)]
    pages += [
        (None, "<p>".join(["", *lines]), lines),
        ("", "", []),
        ("http://bare.test/", None, []),
    ]
    pages_df = table(
        spark,
        [(n, *page[:2]) for n, page in enumerate(pages)],
        "n int, url string, html string",
    )
    assert rows(
        extract_main_text(with_colliding_columns(pages_df)), "n", "text", "wrapper"
    ) == [(n, "\n\n".join(blocks), "mine") for n, (*_, blocks) in enumerate(pages)]
    assert rows(infer_wrappers(pages_df).filter("host = 'bare.test'"), "pages") == [
        (12,)
    ]
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_sample_page_text_matches_article_element(spark, sample_data):
    def extract_article_text(html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", html)[1]
        )
        texts = (
            " ".join(unescape(re.sub("<.*?>", "", block)).split()) for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    corpus_dir = f"{sample_data}/sf0.1"
    pages = rows(read_table(spark, corpus_dir, "pages"))
    expected = [
        (page_id, url, extract_article_text(html), len(extract_article_text(html)))
        for page_id, url, html in pages
    ]
    assert rows(page_main_texts(spark, corpus_dir)) == expected
