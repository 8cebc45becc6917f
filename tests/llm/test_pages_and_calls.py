"""Page and tool-call operators on small rows made up for these tests."""

import json
import time

import pytest

from cartwise.llm import html_text, tool_calls, url_filter

PAGE = "<html><body><div>Home News Sport Weather Travel Money Shop Login Help</div><p>%s</p></body></html>"


def test_blocks_around_the_article_are_told_apart():
    page = (
        "<nav><ul><li>Menu</ul></nav><article class=post><header><h1>A &amp; B</h1></header><p>one\n two<p>three"
        "<div class='ad box'>buy</div><section id=comments>me too</section></article><script>'<p>x'</script><footer>c</footer>"
    )
    assert [text for place, text in html_text.blocks(page) if place == "main"] == ["A & B", "one two", "three"]


def test_names_of_wrappers_do_not_hide_the_article():
    main = lambda page: [text for place, text in html_text.blocks(page) if place == "main"]
    comments = "<div id=comments><article class=comment>me too, and at some length</article></div>"
    article = "<article class='post no-comments'><p>the story</article>"
    assert main(article + comments) == ["the story"]
    assert main(f"<div class='layout has-sidebar'>{article}{comments}</div>") == ["the story"]
    assert main(f"<main class=no-sidebar><h1>Title</h1><div class='with-menu'>{article}{comments}</div></main>") == ["Title", "the story"]
    assert main("<div class=has-sidebar><div>menu</div><main><p>the story</main></div>") == ["the story"]
    assert main("<main>a long text of its own</main><div class=related><article>teaser</article></div>") == ["a long text of its own"]
    assert html_text.blocks("<p>a long text</p><div class=related><article>teaser</article></div>")[0] == ("loose", "a long text")


def test_headers_of_an_article_keep_its_title():
    main = lambda page: [text for place, text in html_text.blocks(page) if place == "main"]
    assert main("<article><header class='entry-header'><h1>Title</h1></header><p>story</article>") == ["Title", "story"]
    assert main("<article><div class='post-header'><h1>Title</h1></div><p>story</article>") == ["Title", "story"]
    assert main("<header class='site-header'>Site</header><article>story</article>") == ["story"]


@pytest.mark.parametrize("part", ["<a ", "<div></x>", "<div>", "<!-- ", "<script>", "<p><div>", "</p"])
def test_very_long_broken_pages_take_linear_time(part):
    # markup broken on purpose
    page = "<article>story</article>" + part * (1_000_000 // len(part))
    start = time.process_time()
    assert html_text.blocks(page) == [("main", "story")]
    assert time.process_time() - start < 5


def test_text_shared_by_pages_of_a_host_goes_without_an_article(spark):
    rows = [
        (1, "http://a.org/1", PAGE % "first"),
        (1, "http://a.org/1", PAGE % "first"),
        (2, "http://a.org/2", PAGE % "second"),
        (3, "http://b.org/2", PAGE % "third"),
        (4, None, None),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {row["page_id"]: row["text"] for row in html_text.main_texts(pages).collect()}
    assert (texts[1], texts[2], texts[4]) == ("first", "second", "")
    assert texts[3].endswith("Help\n\nthird")


def test_a_text_served_under_two_urls_stays(spark):
    story = "a story of more than eight words that one page of this host tells"
    other = "quite another story which is just as long and stands on its own page"
    rows = [(1, "http://a.org/1", PAGE % story), (2, "http://a.org/1?from=mail", PAGE % story), (3, "http://a.org/2", PAGE % other)]
    rows.append((4, "http://a.org/1?print", "<nav>Back</nav>" + PAGE % story))
    rows.append((5, "http://a.org/1", PAGE % (story + " now longer")))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {row["page_id"]: row["text"] for row in html_text.main_texts(pages).collect()}
    assert texts == {1: story, 2: story, 3: other, 4: story, 5: story + " now longer"}


def test_notices_in_most_articles_of_a_host_go(spark):
    notice, quote = "Get our letter", "a passage that many articles share"
    article = "<article><h1>Story %d</h1><p>%s</p><p>what only story %d tells its readers</p><p>%s</p></article>"
    rows = [(k, f"http://a.org/{k}", article % (k, quote if k < 8 else f"more of {k}", k, notice)) for k in range(12)]
    # few articles cannot tell a notice from a shared passage
    rows += [(k, f"http://b.org/{k}", article % (k, quote, k, notice)) for k in range(12, 20)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {row["page_id"]: row["text"].split("\n\n") for row in html_text.main_texts(pages).collect()}
    own = lambda k: f"what only story {k} tells its readers"
    assert texts == {k: [f"Story {k}", quote if k < 8 or k >= 12 else f"more of {k}", own(k), *([notice] if k >= 12 else [])] for k in range(20)}


def test_no_pages_give_no_texts(spark):
    assert html_text.main_texts(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_copies_of_an_article_do_not_make_its_text_a_notice(spark):
    story = "<article><p>a passage of the story</p><p>%s</p></article>"
    rows = [(k, f"http://a.org/1?from={k}", f"<nav>{k}</nav>" + story % "and how it went on") for k in range(30)]
    rows.append((30, "http://a.org/2", story % "another article that quotes the story, and says much more about it"))
    # nearly the same article many times
    rows += [(k, f"http://b.org/{k}", story % f"and how it went on, part {k}") for k in range(31, 50)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {row["page_id"]: row["text"] for row in html_text.main_texts(pages).collect()}
    assert len(texts) == 50
    assert all(text.startswith("a passage of the story\n\nan") for k, text in texts.items() if k <= 30)


def test_blocks_spread_over_redirects_and_canonical_links(spark):
    rows = [
        (1, "http://x.com/1#top", '<link rel="canonical" href="http://bad.net/x">'),
        (2, "http://y.org/2", "<meta http-equiv=refresh content='0; url=http://x.com/1'>"),
        (3, "HTTP://Ok.example.NET/en/1?q", "<link href=http://x.com/1 rel=canonical>"),
        (4, "http://z.org/fr/", None),
        (5, "no scheme", ""),
        (6, None, ""),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = spark.createDataFrame(url_filter.RULES, "rule string, verdict string")
    got = {row["page_id"]: row for row in url_filter.judge_pages(pages, rules).collect()}
    assert {k: row["verdict"] for k, row in got.items()} == dict(zip(range(1, 7), ("block", "block", "allow", "allow", "allow", "allow")))
    assert (got[3]["host"], got[3]["path"], got[3]["rule"]) == ("ok.example.net", "/en/1", "example.net/en/")
    assert (got[5]["host"], got[6]["path"]) == ("", "")


def test_links_are_followed_from_the_page_that_holds_them(spark):
    link = '<link rel="canonical" href="%s">'
    rows = [
        (1, "http://a.org/b/c/1", link % "../../x/./2"),
        (2, "http://A.org/x/2#part", link % "HTTP://Bad.NET/.."),
        (3, "http://a.org/b/2", link % "/elsewhere"),
        (4, "a#b://evil.net/x", None),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = spark.createDataFrame(url_filter.RULES, "rule string, verdict string")
    got = {row["page_id"]: (row["verdict"], row["aliased"]) for row in url_filter.judge_pages(pages, rules).collect()}
    assert got == {1: ("block", True), 2: ("block", True), 3: ("allow", False), 4: ("block", False)}


def test_arguments_can_have_any_name(spark):
    # calls made up for this test
    calls = [(1, 0, "a", "say", json.dumps({"it's": 1, 'a "b"?': "x"}), None), (1, 1, "b", "say", '{"other": null}', None)]
    calls = spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, 2, "a", ""), (1, 2, "b", "")], "conv_id long, turn long, call_id string, content string")
    schemas = [("say", "it's", "integer", True), ("say", 'a "b"?', "string", True), ("say", "other", "string", False)]
    schemas = spark.createDataFrame(schemas, "name string, argument string, type string, required boolean")
    got = {row["call_id"]: row["problems"] for row in tool_calls.link_tool_calls(calls, results, schemas).collect()}
    assert got == {"a": [], "b": ['missing a "b"?', "missing it's", "wrong type of other"]}


def test_calls_are_linked_in_order_and_validated(spark):
    calls = [
        (1, 4, "c", "add", '{"b": 2, "a": 1}', ["b"]),
        (1, 0, "b", "add", '{"a": "x"}', ["unknown"]),
        (1, 0, "b", "add", '{"a": "x"}', ["unknown"]),
        (1, 6, "d", "fly", "no json", ["e"]),
        (1, 8, "e", "add", '{"a": 1, "b": 1.5}', ["d"]),
    ]
    calls = spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, 5, "c", "3"), (1, 9, "z", None)], "conv_id long, turn long, call_id string, content string")
    schemas = spark.createDataFrame(
        [("add", "a", "integer", True), ("add", "b", "number", True)], "name string, argument string, type string, required boolean"
    )
    got = {row["call_id"]: row for row in tool_calls.link_tool_calls(calls, results, schemas).collect()}
    assert {k: row["step"] for k, row in got.items()} == {"b": 0, "c": 1, "d": None, "e": None, "z": None}
    assert got["c"]["line"] == '{"arguments":{"a":1,"b":2},"content":"3","id":"c","name":"add"}'
    assert set(got["b"]["problems"]) == {"no result", "wrong type of a", "missing b"}
    assert set(got["d"]["problems"]) == {"no result", "circular", "unknown tool", "arguments are no object"}
    assert got["z"]["problems"] == ["no call"] and json.loads(got["z"]["line"]) == {"id": "z"}


def test_an_identifier_used_again_names_a_new_call(spark):
    # calls and results made up for this test
    calls = [(1, turn, "x", "add", '{"a": %d}' % turn, ["x"] if turn else []) for turn in (0, 2, 4, 4)]
    calls.append((1, 4, "x", "add", '{"a": 5}', []))
    calls = spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string, needs array<string>")
    results = [(1, 1, "x", "r0"), (1, 5, "x", "r4"), (1, 6, "x", "r5"), (1, 7, "x", "more")]
    results = spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string")
    schemas = spark.createDataFrame([("add", "a", "integer", True)], "name string, argument string, type string, required boolean")
    rows = [(row, json.loads(row["line"])) for row in tool_calls.link_tool_calls(calls, results, schemas).collect()]
    got = {(line.get("arguments", {}).get("a"), line.get("content"), row["step"], *row["problems"]) for row, line in rows}
    assert len(rows) == 5
    assert got == {(0, "r0", 0), (2, None, 1, "no result"), (4, "r4", 2), (5, "r5", 0), (None, "more", None, "no call")}
