"""Tests for parsing index and form pages. The malformed HTML is synthetic test data."""

from pyspark.sql import functions as F

from gasboard.functions.markup import links
from gasboard.functions.pages import find_posting, read_form_state
from gasboard.sources.opening_pages import OpeningPage
from tests.builders import CYCLE_LABELS, DAY, evaluate, form_page

INDEX_HTML = """
<a href="post?seq=900">\nCapacity 08/05/2022 Timely</a>
<a href="post?seq=901">Timely 08/05/2022</a>
<a href="post?seq=0042">Capacity <b>08/05/2022</b> Timely</a>
<a href="post?seq=999">Capacity 08/05/2022 Timely (revised)</a>
<a href="/v2/post?seq=77">Capacity 08&#47;05/2022 Evening</a>
<a href="post">Capacity 08/05/2022 Intraday 1</a>
<a href="post?seq=55">Capacity 08/05/2022 Intraday 1</a>
<a href="post?seq=56">Capacity 08/05/2022 INTRADAY 2</a>
<a href="post?seq=57">Capacity 08/05/2022\nIntraday 3</a>
"""


def extract_links(spark, pages):
    return evaluate(spark, "page string", zip(pages), links(F.col("page")))


def test_link_extraction_handles_html_edge_cases(spark):
    cases = {
        "<A HREF=/a/b>x &amp; y&nbsp;</A><a name=top></a>": [
            ("/a/b", "x & y\xa0"),
            (None, ""),
        ],
        """<a title='href="no" >' data-href=no href = 'it"s'>x</a>""": [('it"s', "x")],
        '<a href="1" href="2"> <b>a</b><!-- <a> -->\n1 < 2 </a >': [
            ("1", " a\n1 < 2 ")
        ],
        "<a href='?a=1&region=2&amp;b&copy=3&#38;'></a>": [
            ("?a=1&region=2&b&copy=3&", "")
        ],
        "<a>&lt;b&gt;</a>": [(None, "<b>")],
        '<a href="">one<a\nhref=2>two': [("", "one"), ("2", "two")],
        "<script>'<a href=1>'</script><STYLE><a></style><!-- <a> --><abbr>x</abbr>": [],
        '<img alt="<a href=1>"><p>don\'t <a href=2>x</a>': [("2", "x")],
        "<a href=1>x</a><!-- never closed <a href=2>": [("1", "x")],
        "<td><a>x<td>y</td><a><table><td>1<td>2</table></a>": [
            (None, "x"),
            (None, "12"),
        ],
        f"<a href='&#{'0' * 5000}65'>&#{'7' * 5000};</a>": [
            ("A", "\N{REPLACEMENT CHARACTER}")
        ],
        "<a href=cut-off": [],
        "": [],
    }
    assert extract_links(spark, cases) == list(cases.values())
    assert [OpeningPage(page).links for page in cases] == list(cases.values())


def test_long_pages_are_not_truncated(spark):
    filler = "<p class='x'>1 < 2<!-- - --></p>" * 50_000
    (actual,) = extract_links(
        spark, [f"{filler}<a href=1>{filler}</a>{'<b ' * 50_000}"]
    )
    assert actual == [("1", "1 < 2" * 50_000)]


def test_find_posting_uses_first_link_matching_date_then_cycle(spark):
    schema = (
        "page string, post_date date, cycle_label string, url_templates array<string>,"
        "host string, endpoint_code string"
    )
    templates = ["list", "{host}/{code}/{seq}?n={seq}"]
    requests = [(INDEX_HTML, DAY, label, templates, "h", "c") for label in CYCLE_LABELS]
    assert evaluate(spark, schema, requests, find_posting(F.col("page"))) == [
        (2, "0042", "h/c/0042?n=0042", None),
        (4, "2", "h/c/2?n=2", None),
        (5, None, None, "bad_href"),
        (None, None, None, "no_posting"),
        (None, None, None, "no_posting"),
    ]


def test_form_state_uses_first_input_per_id(spark):
    base_page = form_page(VIEWSTATE=None)
    cases = {
        '<input id="__VIEWSTATE" value=" a&amp;b "><input id="__VIEWSTATE" value="2">': " a&b ",
        "<INPUT VALUE=/x+y= TYPE=hidden\nID=__VIEWSTATE>": "/x+y=",
        "<input id='__VIEWSTATE' />": None,
        f'<input id="__VIEWSTATE" value="{"x" * 2_000_000}">': "x" * 2_000_000,
        '<input name="__VIEWSTATE" value="1">': "missing_form_field",
        '<input id="__viewstate" value="1">': "missing_form_field",
        '<!-- <input id="__VIEWSTATE" value="1"> -->': "missing_form_field",
    }
    pages = [(snippet + base_page,) for snippet in cases]
    actual = evaluate(spark, "page string", pages, read_form_state(F.col("page")))
    assert [error or state["__VIEWSTATE"] for state, error in actual] == list(
        cases.values()
    )
