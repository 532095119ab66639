"""Main text of pages and rules for their URLs."""

import random

import pytest

from tickerwake.llm import html_text, url_rules


def lines(page: str | None) -> list[str]:
    return [text for _, text in html_text.page_lines(page)]


# Pages made up for this test.
@pytest.mark.parametrize(
    "page, expected",
    [
        (None, []),
        ("", []),
        ("plain &amp; simple", ["plain & simple"]),
        ("<p>one<p>two <b>bold</b>\n\t text<br>goes on</p>tail", ["one", "two bold text goes on", "tail"]),
        ("<div class='main'>a<!-- <p>hidden</p> -->b</div><!-- open", ["ab"]),
        ("<script>if (a<b) '</p>'</script><style>p{}</style><P>kept</P>", ["kept"]),
        ("<nav><ul><li>menu</ul></nav><div id=cookie-notice><p>ok?</div><p>text</p><footer>end", ["text"]),
        ("<article><h1>T</h1><p>x</p><div class='comments'><p>first!</p></div><p>y</p></article>", ["T", "x", "y"]),
        ("<p>3 < 4 and 5 > 2</p><img alt='>'><a title=\"a > b\">link</a>", ["3 < 4 and 5 > 2", "link"]),
        ("<ul><li>one<li>two</ul><table><tr><td>a<td>b</table>", ["one", "two", "a", "b"]),
        ("<p>unclosed <b>bold<p>next</div></p>", ["unclosed bold", "next"]),
        *[
            (f"<article><p>x</p><div class='{name}'><p>y</p></div><p>z</p></article>", expected)
            for name, expected in [
                *[(name, ["x", "z"]) for name in ("reader-comments", "user-comments", "comment-body", "comment-text", "discussion", "ad-300x250")],
                *[(name, ["x", "y", "z"]) for name in ("has-comments", "comments-open", "no-ads", "reader", "adventure")],
            ]
        ],
        ("<main class='has-sidebar'><p>x</p><div class='sidebar left'>y</div></main>", ["x"]),
        ("<div id='page-with-header'><div class='site-header'>menu</div><p>x</p></div>", ["x"]),
        ("<div class=widget>a<div class=ad>b</div><article class=notice>x<div class=comments><article>y</article></div></article></div>", ["a", "x"]),
        ("<main><h1>T</h1><div class=widget><article>x</article></div><div class=ad>y</div></main>", ["T", "x"]),
        ("<article>x</article><div class='related-posts'><article>teaser</article></div><nav><article>y</article></nav>", ["x"]),
        ("<p>" + "word " * 100_000, [("word " * 100_000).strip()]),
    ],
)
def test_text_blocks_of_a_page(page, expected):
    assert lines(page) == expected


def test_common_lines_are_a_longest_common_subsequence():
    def longest(a: list[int], b: list[int]) -> int:
        row = [0] * (len(b) + 1)
        for x in a:
            before = list(row)
            for j, y in enumerate(b):
                row[j + 1] = before[j] + 1 if x == y else max(before[j + 1], row[j])
        return row[-1]

    draw = random.Random(1)
    for _ in range(300):
        a, b = (draw.choices(range(5), k=draw.randrange(14)) for _ in range(2))
        places = html_text.common_lines(a, b)
        rest = iter(b)
        assert places == sorted(set(places)) and len(places) == longest(a, b)
        assert all(a[i] in rest for i in places)


def test_long_pages_are_aligned_as_a_whole():
    menu, footer = [1, 2, 3], [7, 8, 9]
    long, short = [*menu, *range(100, 20_100), 5, *range(30_000, 31_000), *footer], [*menu, 50, 5, 51, *footer]
    assert [long[i] for i in html_text._shared(long, short)] == [1, 2, 3, 5, 7, 8, 9]
    assert [short[i] for i in html_text._shared(short, long)] == [1, 2, 3, 5, 7, 8, 9]
    draw = random.Random(2)
    for _ in range(300):
        a, b = (draw.choices(range(4), k=draw.randrange(12)) for _ in range(2))
        places = html_text._shared(a, b)
        rest = iter(b)
        assert places == sorted(set(places)) and len(places) == len(html_text.common_lines(a, b)) and all(a[i] in rest for i in places)


def test_lines_shared_with_the_nearest_page_are_deleted(spark):
    wrap = lambda text: f"<div>Home</div><div>{text}</div><div>All rights reserved</div>"
    pages = [
        (1, "http://a.org/news/1", wrap("First story")),
        (2, "http://a.org/news/2?x=1", wrap("Second story")),
        (2, "http://a.org/news/2?x=1", wrap("Second story")),
        (3, "http://a.org/news/2#top", wrap("Second story")),
        (4, "http://b.org/news/1", wrap("Alone on its host")),
        (5, "http://c.org/1", "<p>copy</p>"),
        (6, "http://c.org/2", "<p>copy</p>"),
        (7, "http://d.org/1", "<p>Home</p><article>quoted</article>"),
        (8, "http://d.org/2", "<p>Home</p><article>quoted</article>"),
        (9, None, wrap("No address")),
        (None, "http://a.org/news/3", wrap("No key")),
        (10, "http://a.org/news/4", None),
    ]
    frame = spark.createDataFrame([(*page, "x") for page in pages], "key long, url string, html string, text string")
    got = sorted(((row.key or 0, row.text) for row in html_text.main_text(frame).collect()))
    whole = lambda text: f"Home\n\n{text}\n\nAll rights reserved"
    assert got == [
        (0, whole("No key")), (1, "First story"), (2, "Second story"), (2, "Second story"), (3, "Second story"),
        (4, whole("Alone on its host")), (5, "copy"), (6, "copy"), (7, "quoted"), (8, "quoted"), (9, whole("No address")), (10, ""),
    ]


def test_pages_that_differ_only_in_the_query_are_neighbours(spark):
    rows = [(i, f"https://a.org/view?id={i}#top", f"<div>menu</div><div>text {i}</div><div>footer</div>") for i in range(3)]
    got = html_text.main_text(spark.createDataFrame(rows, "key int, url string, html string")).collect()
    assert sorted(row.text for row in got) == ["text 0", "text 1", "text 2"]


def test_no_pages_give_no_texts(spark):
    assert html_text.main_text(spark.createDataFrame([], "key long, url string, html string")).count() == 0


def test_url_verdicts_equal_trying_every_rule(spark):
    draw = random.Random(3)
    names = ["org", "com", "a.org", "b.a.org", "xa.org", "a.com", "c.b.a.org", ""]
    paths = ["/", "/x", "/x/", "/x/y", "/xy", ""]
    rules = {(draw.choice(names[:-1]), draw.choice(paths)): draw.choice(["allow", "block"]) for _ in range(14)}
    urls = [f"http://{draw.choice(names)}{draw.choice(paths)}{draw.choice(['', '?q=/x', '#x'])}" for _ in range(400)]
    urls += [None, "", "no scheme", "HTTP://B.A.ORG/X", "http://a.org:80/x", "x://y://z/1", "http://a.org\n/x"] + ["http://a.org/x"] * 300

    def judged(url: str | None) -> tuple:
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = rest[: min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))]
        path = rest[len(host) :].split("?")[0].split("#")[0]
        host = host.lower()
        fitting = [
            (len(h) + len(p), len(h), h + p, v) for (h, p), v in rules.items() if (host == h or host.endswith("." + h)) and path.startswith(p)
        ]
        return (host, path, *(max(fitting)[2:] if fitting else (None, "allow")))

    frame = spark.createDataFrame([(i, url, "?") for i, url in enumerate(urls)], "key long, url string, verdict string")
    listed = spark.createDataFrame([(*rule, verdict) for rule, verdict in rules.items()], "host string, path string, verdict string")
    got = {row.key: tuple(row)[1:] for row in url_rules.judge_urls(frame, listed).collect()}
    assert got == {i: judged(url) for i, url in enumerate(urls)}
    assert url_rules.judge_urls(frame.limit(0), listed).count() == 0
    without = url_rules.judge_urls(frame, listed.limit(0), "block")
    assert {(row.rule, row.verdict) for row in without.collect()} == {(None, "block")}
