"""Tags, hidden elements and tables as browsers read them, on invented pages."""

import time

import pytest

from claimscope.llm.html_text import parse, render


@pytest.mark.parametrize("page, text", [
    ('<p class="a"">Hello', "Hello"), ("<p class='a''>Hello</p>", "Hello"), ('<p " title="a > b">Hello', "Hello"), ('<a href=x"y>z</a>', "z"),
    ('<p title = \'it"s > so\'>Hello', "Hello"), ("<p title=>Hello", "Hello"), ("1 < 2 <b>3</b>", "1 < 2 3"), ('<div "hidden">a</div>', "a"),
    ('<p class="never closed>Hello', "Hello"), ("<br/>a<br / >b", "a\nb"),
])
def test_quotes_enclose_only_values(page, text):
    assert render(parse(page)) == text


def test_hidden_elements_stay_hidden_at_any_depth():
    for depth in (1, 198, 199, 200, 250):
        inner = "<div hidden>no<div>no</div><script>'</div>'</script>no</div>yes<p hidden>no<p>and<br><span style='display:none'>no</span> more"
        assert render(parse("<div>" * depth + inner + "</div>" * depth + "end")).split() == ["yes", "and", "more", "end"], depth


def test_cells_line_up_under_those_that_span_columns_and_rows():
    page = """<table><tr><th colspan=2>Both of them<th>Last</tr><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e
              <tr><td>f<td>g<td>h<tr><td colspan=999999999>all</table>"""
    assert render(parse(page)) == "Both of them\n".replace("\n", "  Last") + "\na  b  c\n   d  e\nf  g  h\nall"


def test_damaged_pages_take_no_longer():
    start = time.perf_counter()
    for page in ("<a " + "b='" * 50_000, "<a" + " =" * 50_000, '<p x="' * 20_000, "<" * 100_000, "<div hidden>" * 20_000):
        render(parse(page))
    assert time.perf_counter() - start < 20
