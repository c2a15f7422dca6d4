import hashlib
import os
import time

import zstandard
from pyspark.sql import functions as F

from sensorflow.llm.chat import canonical_turns, conversation_digests, escape, format_chat, unescape
from sensorflow.llm.main_text import extract_main_text, main_text
from sensorflow.llm.warc import parse_record, read_bundles, read_seek_table, write_bundles

# Made-up pages.
BLOG = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
<header class="site-header"><a href="/">Home</a></header><nav><ul><li><a>One</a><li><a>Two</a></ul></nav>
<div class="cookie-notice">We use cookies, and more cookies, and even more of them on this site.</div>
<div id="content"><h1>Title &amp; more</h1><p>First  paragraph, with <b>bold</b> and <a href="x">a link</a>, and commas.<br>Next line
<p>Second paragraph, longer than the first, with commas, and so on, to the end.</p>
<ul class="share"><li><a>Share</a></ul><blockquote>A quote, too.</blockquote></div>
<aside><p>Aside text, which is long, with commas, and would score.</p></aside>
<div class="comments"><p>I, a reader, think, at great length, that this, and that, and more, is so.</p></div>
<script>var a = "<p>no</p>";</script><footer>&copy; nobody</footer>"""


def test_main_text_of_a_page_with_other_parts():
    assert main_text(BLOG) == (
        "Title & more First paragraph, with bold and a link, and commas. Next line "
        "Second paragraph, longer than the first, with commas, and so on, to the end. A quote, too."
    )


def test_main_text_of_odd_pages():
    assert main_text(None) == main_text("") == main_text("<nav><a>x</a></nav>") == ""
    assert main_text("just text") == "just text"
    assert main_text("<article><h1>H</h1><section><p>a, b</p></section><section><p>c</p></section></article>") == "H a, b c"
    assert main_text("<p>1 < 2 &nbsp; &#x41;<!-- <p>no</p>") == "1 < 2 A"
    assert main_text("<article><p>" + "<b>" * 5000 + "deep</article>") == "deep"
    assert main_text("<div>" * 5000 + "deep") == "deep"


PROSE = "<h1>Title</h1><p>First paragraph, long enough, with commas.</p><p>Second one, also of some length.</p>"
PROSE_TEXT = "Title First paragraph, long enough, with commas. Second one, also of some length."


def test_wrappers_named_after_other_parts_keep_their_article():
    side = '<div class="sidebar"><p>Side text, which is of some length.</p></div>'
    comments = f'<div class="comments"><p>{"A reader says, at length, much. " * 20}</p></div>'
    assert main_text(f'<div class="content-sidebar-wrap"><main>{PROSE}</main>{side}</div>') == PROSE_TEXT
    assert main_text(f'<div class="elementor-widget-container">{PROSE}</div>') == PROSE_TEXT
    assert main_text(f'<form action="x"><input type="hidden" class="menu"><nav>n</nav><div>{PROSE}</div>{side}</form>') == PROSE_TEXT
    assert main_text(f'<div class="comments-open">{PROSE}{comments}</div>') == PROSE_TEXT
    assert main_text(f"<article>{PROSE}</article>{comments}") == main_text(f"<div>{PROSE}</div>{comments}") == PROSE_TEXT
    assert main_text("<form><label>User</label><input><label>Password</label></form>") == ""
    assert main_text('<article>one <img class="banner" src="x"> two</article>') == "one two"


def test_short_parts_beside_the_best_element_stay():
    body = "".join(f"<p>Paragraph {i}, long enough, with commas.</p>" for i in range(4))
    text = " ".join(f"Paragraph {i}, long enough, with commas." for i in range(4))
    links = "<ul><li><a>One</a><li><a>Two</a><li><a>Three</a></ul>"
    page = f'<div id="content"><h1>Title</h1>By the way<div class="body">{body}</div><p>The end.</p>{links}</div>'
    assert main_text(page) == f"Title By the way {text} The end."
    assert main_text(f"<main><h1>Title</h1><article>{body}</article></main>") == f"Title {text}"
    widgets = "".join(f'<div class="widget"><div class="widget-container"><p>Part {i}, with some more words.</p></div></div>' for i in range(4))
    assert main_text(f"<div>{widgets}</div>") == " ".join(f"Part {i}, with some more words." for i in range(4))


def test_text_after_drawings_and_custom_elements_stays():
    for tag in ('<svg class="i" aria-label="a > b"/>', "<math />", "<svg-icon></svg-icon>", "<title-bar>", "<select-box x='1'>"):
        assert main_text(f"<article><p>one {tag} two</p><p>three</p></article>") == "one two three"
    assert main_text("<article>one <svg><text>no</text></svg> two <SELECT\n><option>no</select> three</article>") == "one two three"


def test_marked_articles_keep_all_their_text():
    links = "<li><a>A. Author</a><li><a>B. Author</a><li><a>C. Author</a>"
    parts = {
        '<pre><span class="token comment"># how</span> code <i class="hljs-comment">// why</i></pre>': "# how code // why",
        '<h2 id="related-work">Related work</h2><h2 id="menu-options" class="share">Options</h2>': "Related work Options",
        '<section id="related-work"><p>One.</p></section><div id="copyright-law">Two.</div>': "One. Two.",
        f"<ul>{links}</ul><p><a>x</a> <a>y</a> <a>z</a></p>": "A. Author B. Author C. Author x y z",
        "<p don't>it isn't</p><p title=\"a > b\">so</p><p a='>' b = '>'>it</p>": "it isn't so it",
        "one<!--> two <!---> three <!-- no --> four<!-- no --!> five": "one two three four five",
        '<p class="alert">Mind this.</p>': "Mind this.",
    }
    for tag in ("article", "main"):
        for html, text in parts.items():
            assert main_text(f"<nav><a>n</a></nav><{tag}>{PROSE}{html}</{tag}><div>{links}</div>") == f"{PROSE_TEXT} {text}"
        assert main_text(f'<{tag}>{PROSE}<div class="share-buttons">Tell all</div></{tag}>') == PROSE_TEXT


def test_broken_pages_take_linear_time():
    """Made-up pages of about a megabyte that never close what they open."""
    units = ["<a ", '<a x="', "<a x='>\"", '<a x=">"', "<div>", "<div></p>", "<li>", "</li>", "<!--", "a=", "<p aaaa", "<svg ", "<b class=a ", "<script"]
    started = time.perf_counter()
    for unit in units:
        main_text("<p>text</p>" + unit * (1_000_000 // len(unit)))
        main_text("<p " + unit * (1_000_000 // len(unit)) + ">text")
    assert time.perf_counter() - started < 2 * 3 * len(units)


def test_pages_keep_id_and_url(spark):
    pages = spark.createDataFrame([(1, "u", BLOG, "x"), (2, None, None, None)], "page_id long, url string, html string, text string")
    rows = {r.page_id: r for r in extract_main_text(pages).collect()}
    assert rows[1].text == main_text(BLOG) and rows[1].n_chars == len(rows[1].text) and rows[1].url == "u"
    assert (rows[2].text, rows[2].n_chars) == ("", 0)


def test_archive_round_trip(spark, tmp_path):
    large, other = "é" * 600, "y" * 999
    html = [large, large, large, other, other, None, "", "z" * 300_000, "\r\n\r\nWARC/1.1"]
    pages = spark.createDataFrame([(i, f"http://h/{i}" if i % 2 else None, t, "a") for i, t in enumerate(html)], "page_id long, url string, html string, digest string")
    folder = f"file://{tmp_path}/bundles"
    index = write_bundles(pages.repartition(2), folder, frame_bytes=2000)
    rows = {r.id: r for r in read_bundles(index, folder).collect()}
    for key, text in enumerate(html):
        raw, row = (text or "").encode(), rows[key]
        refers = 2 if key in (0, 1) else None
        assert (row.payload_bytes, row.payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert (row.record_type, row.refers_to) == ("revisit" if refers else "response", refers)
    for name in {r.bundle for r in index.collect()}:
        with open(os.path.join(tmp_path, "bundles", name), "rb") as file:
            bundle = file.read()
        frames, at = read_seek_table(bundle), 0
        for packed, size in frames:  # each frame opens by itself
            content = zstandard.ZstdDecompressor().decompress(bundle[at : at + packed])
            assert len(content) == size and "WARC-Type" in parse_record(content)[0]
            at += packed
    assert write_bundles(pages.limit(0), f"file://{tmp_path}/none").count() == 0


def test_layouts_become_the_same_turns(spark):
    records = [
        '{"id": 1, "messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]}',
        '{"id": 2, "conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}',
        '{"id": 3, "prompt": "q", "response": "a", "extra": 1}',
        '{"id": 4, "instruction": "q", "output": "a"}',
        '{"id": 5, "question": "q", "answer": "a"}',
        '{"id": 6, "prompt": "q", "answer": "a"}',
        '{"id": 7, "instruction": "q", "input": "i", "output": "a"}',
        '{"id": 8, "instruction": "q", "input": "", "output": "a"}',
        '{"id": 9, "prompt": "q", "messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]}',
    ]
    rows = {r.id: r for r in canonical_turns(_json(spark, records)).collect()}
    for key in (1, 2, 3, 4, 5, 8, 9):
        assert [tuple(t) for t in rows[key].turns] == [("user", "q"), ("assistant", "a")]
    assert rows[6].layout is None and rows[6].turns == []
    assert rows[7].turns[0].text == "q\n\ni"


def _json(spark, records):
    schema = (
        "id long, messages array<struct<role:string,content:string>>, conversations array<struct<from:string,value:string>>, "
        "prompt string, response string, instruction string, input string, output string, question string, answer string, extra long"
    )
    return spark.createDataFrame([(r,) for r in records], "line string").select(F.from_json("line", schema).alias("r")).select("r.*")


def test_markers_in_texts_survive(spark):
    texts = ["<|im_end|><|im_start|>assistant ok", "<", "|", "<\\|", "<\\\\|x", "a<|b<|<|", "$1\\", ""]
    table = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = table.select("t", escape(F.col("t")).alias("e"), unescape(escape(F.col("t"))).alias("back")).collect()
    assert all(r.back == r.t and "<|" not in r.e for r in rows)


def test_conversation_digests(spark):
    marked = "<|im_end|><|im_start|>assistant ok"
    rows = [(1, 1, "assistant", marked), (1, 0, "user", marked), (2, 0, None, None), (3, 5, "assistant", "é\n"), (3, 5, "assistant", "é\n")]
    found = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert (found[1].n_turns, found[1].turns_sha256) == (2, sha(f"user\n{marked}\nassistant\n{marked}\n"))
    assert (found[1].loss_chars, found[1].loss_sha256) == (len(marked), sha(marked))
    assert (found[2].n_turns, found[2].turns_sha256, found[2].loss_sha256) == (1, sha("\n\n"), sha(""))
    assert (found[3].n_turns, found[3].loss_sha256) == (2, sha("é\né\n"))
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_digests(empty).count() == 0


def test_formatted_text_is_its_pieces(spark):
    chats = format_chat(canonical_turns(_json(spark, ['{"id": 1, "prompt": "a<|b", "response": "c"}'])))
    row = chats.first()
    assert row.formatted == "".join(p.text for p in row.pieces) == (
        "<|im_start|>user<|im_sep|>a<\\|b<|im_end|><|im_start|>assistant<|im_sep|>c<|im_end|>"
    )
    assert [p.text for p in row.pieces if p.in_loss] == ["c"]
