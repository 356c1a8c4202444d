"""Tests for article extraction by wrapper induction. All pages, including the malformed ones, are synthetic."""

import random
from itertools import combinations, product

import pytest

from shelfmargin.llm import queries
from shelfmargin.llm.dom import Node, Page, build_child_lists
from shelfmargin.llm.tree_matching import SAME_NAME_WEIGHT, align
from shelfmargin.llm.wrapper_induction import extract_articles
from tests.llm.corpora import bag, generate_text, table

SCHEMA = "page_id long, url string, html string"


def generate_sentence(seed: object, num_words: int = 25) -> str:
    return " ".join(generate_text(seed, num_words).split())


def extract_texts(spark, pages: list[tuple[str, str]]) -> list[str]:
    rows = [
        (page_id, f"https://{host}/{page_id}", html)
        for page_id, (host, html) in enumerate(pages)
    ]
    return [
        row.text
        for row in extract_articles(table(spark, rows, SCHEMA))
        .sort("page_id")
        .collect()
    ]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p> a \n&nbsp;\t b&amp;&#233;&lt;p&gt; </p><P>c<b>d</b> e",
            ["a b&é<p>", "cd e"],
        ),
        ("<p><b>a<br><p>b</p>c", ["a", "b", "c"]),
        (
            '<script>x="</p>"</SCRIPT><style>p{}</style><!-- <p>no --><title>t</title>a',
            ["a"],
        ),
        (
            '<a title="1 > 0" href=x>a</a> 1 < 2 <span class="ad">b</span><i hidden>c</i>d',
            ["a 1 < 2 d"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul></div></b>d<table><tr><td>e<td>f<tr><td>g",
            list("abcdefg"),
        ),
        ('a<p class="cut', ["a"]),
        ("a<!-- never closed <p>b", ["a"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
        ("<div>" * 5000 + "deep" + "<p>a<li>b<li>c", ["deep", "a", "b", "c"]),
        ("<div>a</div>" * 3000, ["a"] * 3000),
    ],
    ids=lambda value: str(value)[:24],
)
def test_parses_text_blocks_from_malformed_html(html, blocks):
    assert [text for _, text, _ in Page(html).blocks] == blocks


def test_tree_matching_skips_inserted_nodes():
    template = Page("<div><ul><li></ul></div><div><h1></h1><p></div>").nodes
    shifted = Page(
        "<div></div><div><ul><li></ul></div><div><h1></h1><h2></h2><p></div>"
    ).nodes
    assert align(shifted, template) == {0: 0, 2: 1, 3: 2, 4: 3, 5: 4, 6: 5, 8: 6}


def test_tree_matching_finds_max_weight_mapping():
    rng = random.Random(0)

    def generate_tree() -> list[Node]:
        descendants = [
            Node(rng.randrange(n), rng.choice("aab"), rng.choice("xy"), 0)
            for n in range(1, 10)
        ]
        return [Node(-1, "", "", 0), *descendants[: rng.randint(1, 9)]]

    for left, right in ((generate_tree(), generate_tree()) for _ in range(300)):

        def pair_weight(i: int, j: int) -> int:
            left_node, right_node = left[i], right[j]
            return (left_node.tag == right_node.tag) * (
                SAME_NAME_WEIGHT if left_node.name == right_node.name else 1
            )

        def max_weight(i: int, j: int) -> int:
            left_children = build_child_lists(left)[i]
            right_children = build_child_lists(right)[j]
            pairings = (
                p
                for k in range(10)
                for p in product(
                    combinations(left_children, k), combinations(right_children, k)
                )
            )
            return pair_weight(i, j) and pair_weight(i, j) + max(
                sum(map(max_weight, *p)) for p in pairings
            )

        mapping = align(left, right)
        assert sum(pair_weight(*pair) for pair in mapping.items()) == max_weight(0, 0)
        assert all(
            mapping[left[i].parent] == right[j].parent for i, j in mapping.items() if i
        )
        assert all(
            mapping[a] < mapping[b]
            for a, b in combinations(sorted(mapping), 2)
            if left[a].parent == left[b].parent
        )


def test_main_texts_requires_alignment_to_detect_shifted_template(
    spark, tmp_path, monkeypatch
):
    def build_html(page: int) -> str:
        boilerplate = (
            f"<div class=skin-{'abc'[page]}><p>{generate_sentence('terms', 60)}</div>"
        )
        return f"<main>{'<div></div>' * page}<h1>Title {page}</h1><p>{generate_sentence(page)}{boilerplate}</main>"

    rows = [(page, "https://shifting.example/", build_html(page)) for page in range(3)]
    table(spark, rows, SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    expected = bag([(f"Title {page}\n{generate_sentence(page)}",) for page in range(3)])
    assert bag(queries.main_texts(spark, str(tmp_path)).select("text")) == expected
    monkeypatch.setattr(
        "shelfmargin.llm.wrapper_induction.align", lambda nodes, template: {0: 0}
    )
    assert all(
        generate_sentence("terms", 60) in row.text
        for row in queries.main_texts(spark, str(tmp_path)).collect()
    )


@pytest.mark.parametrize("num_pages", [1, 30])
def test_extracts_full_article_regardless_of_element_names_or_layout(spark, num_pages):
    layouts = [
        "<div class=content-sidebar-wrap><main><article><h1>{}</h1><p>{}<p>{}<p>{}</article></main></div>",
        "<div class='content sidebar'><h1>{}</h1><p>{}<p>{}<p>{}</div>",
        "<div class=widget><h2>{}</h2><p>{}<p>{}<p>{}</div>",
        "<article class='post topic-social-media'><h1>{}</h1><p>{}<p>{}<p>{}</article>",
        "<article><h1>{}</h1><section id=binary-search><p>{}</section><h2 id=related-work>{}</h2><p>{}</article>",
        "<article><h1>{}</h1><p>{}<ul><li><a href=/a>{}</a><li><a href=/b>{}</a></ul></article>",
        "<div><h1>{}</h1><p>{}<ol><li><a href=/a>{}</a><li><a href=/b>{}</a></ol></div>",
        "<main><article><h1>{}</h1><p>{}</article><article><h2>{}</h2><p>{}</article></main>",
        "<div><h1>{}</h1><p>{}</div><div><div><p>{}</div><div><p>{}</div></div>",
        "<h1>{}</h1><div>{}</div><p>{}<article><p>{}</article>",
        "<article><h1>{}</h1><main><p>{}<p>{}<p>{}</main></article>",
        "<div><h1>{}</h1><div>{}<br>{}<br>{}</div></div>",
        "<div id=masthead><h1><a href=/>Our site</a></h1></div><div><h2>{}</h2><p>{}<p>{}<p>{}</div>",
        "<main><h1>{0}</h1><p>{1}<p>{2}<p>{3}<article><p>Re: {1}</article><article><p>Re: {2}</article></main>",
        "<page-frame class=modal><h1>{}</h1><p>{}<p>{}<p>{}</p></page-frame>",
    ]
    cases = list(product(enumerate(layouts), range(num_pages)))
    texts = [
        [generate_sentence((page, block)) for block in range(4)] for _, page in cases
    ]
    pages = [
        (
            f"host{i}.example",
            f"{layout.format(*text)}<div class=sidebar><p>{generate_sentence((page, 'side'))}</div>",
        )
        for ((i, layout), page), text in zip(cases, texts)
    ]
    assert extract_texts(spark, pages) == list(map("\n".join, texts))


def test_extraction_is_independent_of_dom_depth_width_and_page_count(spark):
    def build_html(page: int, depth: int, width: int) -> str:
        article = f"<article><h1>Title {page}</h1><p>{generate_sentence(page)}<p>Thank you for reading"
        divs = f"{'<div></div>' * width}<div>Printed on recycled pixels</div><div>Note {page}</div>"
        suffix = f"{'<h2></h2>' * page}</article><footer>{page}"
        return f"{'<div>' * depth}<nav>{generate_sentence(-page)}</nav>{article}{divs}{suffix}"

    hosts = [
        (5, 10, 1),
        (4, 10, 1),
        (2, 10, 1),
        (2, 70, 1),
        (2, 3000, 1),
        (2, 10, 3000),
    ]
    pages = [
        (f"{count}-{depth}-{width}", page, depth, width)
        for count, depth, width in hosts
        for page in range(count)
    ]
    actual = extract_texts(spark, [(host, build_html(*args)) for host, *args in pages])
    assert actual == [
        f"Title {page}\n{generate_sentence(page)}\nNote {page}"
        for _, page, _, _ in pages
    ]


def test_induces_template_without_semantic_markup(spark):
    articles = [
        [generate_sentence((page, block)) for block in range(2 + page % 3)]
        for page in range(12)
    ]
    pages = [
        (
            "plain.example",
            f"{'<div>Down for maintenance</div>' * (page % 4 == 0)}<div><div>{generate_sentence('motto', 300)}</div></div>"
            f"<div><div>{generate_sentence(('offer', page % 3))}</div><h1>{title}</h1><p>{'<p>'.join(body)}"
            f"<p>Thank you for reading</div><div><p>{generate_sentence('terms', 300)}</div>",
        )
        for page, (title, *body) in enumerate(articles)
    ]
    # Boilerplate is detected per host, so the same text counts as content on another host.
    pages.append(
        (
            "other.example",
            f"<div><p>{generate_sentence('terms', 300)}<p>Thank you for reading</div>",
        )
    )
    assert extract_texts(spark, pages) == [
        *map("\n".join, articles),
        f"{generate_sentence('terms', 300)}\nThank you for reading",
    ]


@pytest.mark.parametrize(
    "container", ["article", "main", 'div class="post has-comments"']
)
def test_removes_varying_boilerplate_even_on_single_page_host(spark, container):
    def build_html(page: int) -> str:
        def noise(section: str) -> str:
            return generate_sentence((page, section), 90)

        return (
            f"<form><header><h2>{noise('header')}</h2></header><div><a href=/>{noise('links')}</a></div>"
            f"<div id=cookieNotice>{noise('notice')}</div><{container}><h1>Title {page}</h1><p>{generate_sentence(page)}"
            f"<div class='ad-slot'>{noise('advert')}</div><ul><li>Point {page}</ul><p>See <a href=/>{page}</a>."
            f"<section class=comments><article><p>{noise('comment')}</article></section></{container.split()[0]}>"
            f"<aside>{noise('aside')}</aside></form><form><p>{noise('form')}</form><footer>{noise('footer')}"
        )

    pages = [
        ("lone.example" if page else "busy.example", build_html(page))
        for page in range(4)
    ]
    assert extract_texts(spark, pages) == [
        f"Title {n}\n{generate_sentence(n)}\nPoint {n}\nSee {n}." for n in range(4)
    ]


@pytest.mark.parametrize(
    "article",
    [
        "<div><h1>{}</h1><p>{}<p>{}</div>",
        "<div><div><h1>{}</h1></div><div><p>{}<p>{}</div></div>",
        "<table><tr><td><a href=/>Home</a><td><h1>{}</h1>{}<br><br>{}</table>",
    ],
)
def test_removes_unmarked_comments_even_when_longer_than_article(spark, article):
    texts = [
        [generate_sentence((page, block)) for block in range(3)] for page in range(3)
    ]
    comments = (
        "".join(
            f"<div><p>{generate_sentence((page, -n), 40)}</div>"
            for n in range(1, 4 + page)
        )
        for page in range(3)
    )
    pages = [
        ("talk.example", f"{article.format(*text)}<div>{thread}</div>")
        for text, thread in zip(texts, comments)
    ]
    assert extract_texts(spark, pages) == list(map("\n".join, texts))


def test_extracts_full_article_spanning_sibling_containers(spark):
    layouts = [
        "<main><section><h1>{}</h1><p>{}</section><section><p>{}</section><section><p>{}</section>",
        "<div class=lead><h1>{}</h1><p>{}</div><div class=body><p>{}</div><table><tr><td>{}</table>",
        "<div><h1>{}</h1><p>{}</div><div><div><h2>{}</h2></div><div><p>{}</div></div>",
        "<div><p>{}<p>{}</div><div><p>{}<p>{}</div>",
    ]
    blocks = [
        generate_sentence(seed, num_words)
        for seed, num_words in enumerate((3, 30, 80, 90))
    ]
    thread = f"<div><div><p>{generate_sentence('one', 10)}</div><div><p>{generate_sentence('other', 10)}</div></div>"
    pages = [
        (f"host{i}.example", layout.format(*blocks) + thread)
        for i, layout in enumerate(layouts)
    ]
    assert extract_texts(spark, pages) == ["\n".join(blocks)] * len(layouts)


def test_preserves_text_of_edge_case_rows_and_duplicate_pages(spark):
    long_text = [generate_sentence(seed) for seed in range(5000)]
    rows = [
        (None, None, None),
        (1, "", ""),
        (1, "no host", "bare text"),
        (2, "http://a/", "<p>".join(long_text)),
    ]
    rows += [(3, "http://copies/", "<div>same</div>")] * 8
    near_duplicates = [
        ("same", f"copy {i}", generate_sentence(0), generate_sentence(1))
        for i in range(8)
    ]
    rows += [
        (4, "http://near/", "<article><h1>{}</h1><p>{}<p>{}<p>{}".format(*blocks))
        for blocks in near_duplicates
    ]
    texts = [
        "",
        "",
        "bare text",
        "\n".join(long_text),
        *["same"] * 8,
        *map("\n".join, near_duplicates),
    ]
    actual = extract_articles(table(spark, rows, SCHEMA))
    assert bag(actual) == bag([(*row[:2], text) for row, text in zip(rows, texts)])


def test_empty_input_returns_no_rows(spark):
    assert extract_articles(table(spark, [], SCHEMA)).isEmpty()
