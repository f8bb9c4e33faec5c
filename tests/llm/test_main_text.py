"""The main text of pages: what stays, what goes, and odd input."""

from __future__ import annotations

import pytest

from equisample.llm.main_text import extract_text, main_text

PROSE = "A long sentence that a person wrote about the weather, which has been mild for most of the week."

# Made-up pages.
PAGES = {
    "menus, notices, forms, scripts, styles and comments go": (
        f"""<html><head><title>T</title><style>p {{}}</style><script>var x = "</p>";</script></head><body>
        <header><a href=/>Home</a></header><nav><ul><li><a href=/a>A</a></ul></nav><div class="cookie-notice">We use cookies.</div>
        <article><header><h1>Mild&nbsp;days &amp; nights</h1></header><p>{PROSE}<br>More.<p>Short.</p>
        <div id="adTop">Buy <b>now</b></div><form><input>Your mail</form><blockquote>Quoted.</blockquote>
        <section class="comments"><article><p>{PROSE} I agree.</p></article></section></article>
        <aside>See also</aside><footer>&copy; us</footer></body></html>""",
        ["Mild days & nights", f"{PROSE} More.", "Short.", "Quoted."]),
    "a page without an article element": (
        f"<body><div>Home</div><div>About us</div><h1>Title</h1><div><p>{PROSE}</p><p>Short.</p><p>{PROSE}</p></div><div>Contact</div>",
        ["Title", PROSE, "Short.", PROSE]),
    "a page that is one large form, and a menu without an end tag": (
        f"<form><nav><ul><li>Menu<main><p>{PROSE}</p></main><input>z</form>", [PROSE]),
    "class names that tell what is beside an element": (f"<div class='has-sidebar'><p>{PROSE}</p></div>", [PROSE]),
    "table rows and list items are blocks": (
        "<article><table><tr><td>a<td>b<tr><td>c</table><ul><li>d<li>e</ul></article>", ["a b", "c", "d", "e"]),
    "one short block": ("<p>a", ["a"]),
    "broken markup": ("<![foo[ x ]]> <b><p>a</i></p></div>b &#xD800; &am", ["a", "b � &am"]),
    "no text": ("<script>", []),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, blocks = PAGES[name]
    assert main_text(html) == "\n\n".join(blocks)


def test_long_page_stays_whole():
    blocks = [f"{PROSE} {i}" if i % 3 else str(i) for i in range(20_000)]
    assert main_text("<article>" + "".join(f"<p>{b}</p>" for b in blocks) + "</article>") == "\n\n".join(blocks)


def test_table(spark):
    rows = [(1, "u", "<article><p>\U0001f600 a</p></article>", 9), (2, None, None, 9), (None, "u", "", 9), (2, None, None, 9)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text int"))
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(found.collect(), key=str) == sorted(
        [(1, "u", "\U0001f600 a", 3), (2, None, "", 0), (None, "u", "", 0), (2, None, "", 0)], key=str)
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
