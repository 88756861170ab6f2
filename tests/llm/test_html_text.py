import pytest

from cohortlab.llm.html_text import extract_text, parse, render

CASES = [
    ("<p>One<p>two <b>three</b>", "One\n\ntwo three"),
    ("<div>a</div><div>b<br>c</div>", "a\nb\nc"),
    ("<ul><li>x<li>y<ol start=3><li>m<li>n</ol><li>z</ul>end", "- x\n- y\n  3. m\n  4. n\n- z\n\nend"),
    ("<table><tr><th>Name<th>N<tr><td>pear<td>12<tr><td>fig</table>", "Name  N\npear  12\nfig"),
    ("<head><title>t</title></head><body>a <span style='display: none'>b</span><i hidden>c</i> d", "a d"),
    ("<script>var t='</p>';</script>x<!-- <p>no --> y &amp;&nbsp;z", "x y & z"),
    ("<pre>a  b\n  c</pre>d", "a  b\n  c\n\nd"),
    ("a < b <p title='1 > 0'>c", "a < b\n\nc"),
    ("<table><tr><td>a<table><tr><td>1<td>2</table><td>b</table>", "a     b\n1  2"),
    ("<table><caption>Prices <b>2020</b></caption><tr><td>a</table>", "Prices 2020\na"),
    ("<table>x<tr><td>a</td>y<td>b</td></tr>z<tr><td>c</table>", "x\ny\nz\na  b\nc"),
    ("<table><td>a<tr><td>b</table>", "a\nb"),
    ("<table><li><td>a</td>b</table>", "- b\na"),
    ("<pre><table>\n<tr>\n<td>a</td>\n<td>b</td></tr>\n</table></pre>", "a  b"),
    ("<table><tr><td colspan=2>ab<td>c<tr><td>1<td>2<td>3</table>", "ab    c\n1  2  3"),
    ("<table><tr><td colspan=2>a long head<td>c<tr><td>1<td>2<td>3<tr><td colspan=x>4</table>", "a long head  c\n1  2         3\n4"),
    ("<style>.ad, #top {display:none} p.x{visibility: hidden} /* i{display:none} */ @media print { b {display:none} }</style>"
     "<div class='big ad'>no</div><div id=top>no</div><p class=x>no</p><i class=x>yes</i> <b>yes</b>", "yes yes"),
    ("<i class=a>late</i>x<style>.a{display:none}</style><style>.b{display:none} .b{display:block}</style><i class=b>y</i>", "xy"),
    ("</div></p>x</table>", "x"),
    ("", ""), ("<p>", ""), ("<!--", ""), ("<a href='", "<a href='"),
]


@pytest.mark.parametrize("html, text", CASES)
def test_layout(html, text):
    assert render(parse(html)) == text


def test_deep_nesting():
    assert render(parse("<div>" * 20_000 + "x")) == "x"


def test_pages(spark):
    pages = spark.createDataFrame([(1, "<p>a", "u"), (2, None, "u"), (1, "<p>a", "u"), (None, "", None)],
                                  "page_id long, html string, text string")
    got = sorted(map(tuple, extract_text(pages).collect()), key=repr)
    assert got == [(1, "a"), (1, "a"), (2, None), (None, "")]
    assert extract_text(pages.limit(0)).collect() == []
