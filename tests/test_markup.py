"""Anchor extraction and visible text of HTML documents."""

from trawl.functions import markup


def test_anchor_spellings_and_entities():
    html = """<A HREF=/x>a</A><a href='/x'>b</a><a href="/x">c</a><a href="?a=1&amp;b=2">d</a>"""
    assert markup.anchor_hrefs(html) == ["/x", "/x", "/x", "?a=1&b=2"]


def test_non_links_give_no_rows():
    html = """<a name=x>n</a><link href="/l"><img src="/i"><!-- <a href="/c">c</a> -->
    <script>document.write('<a href="/s">s</a>')</script><style>a[href]{}</style>
    <textarea><a href="/t">t</a></textarea><title><a href="/ti"></title>"""
    assert markup.anchor_hrefs(html) == []


def test_empty_and_valueless_href_are_rows():
    assert markup.anchor_hrefs('<a href="">e</a><a href>v</a><a href="  /p ">p</a>') == [
        "", "", "  /p "]


def test_base_element_is_just_markup():
    assert markup.anchor_hrefs('<base href="https://b.test/"><a href="/x">x</a>') == ["/x"]


def test_unclosed_markup_keeps_links():
    html = "<html><body><p>one<b>two<p><a href=/a>a<a href=/b>b"
    assert markup.anchor_hrefs(html) == ["/a", "/b"]


def test_title_and_text():
    html = ("<html><head><title> Caf&eacute;  &amp; bar </title><style>p{}</style>"
            "<script>x = '</p>'</script></head><body><nav>Home</nav><!-- hidden -->"
            "<p>One&nbsp;&nbsp;two<b>three</b></p><template>tpl</template></body></html>")
    title, text = markup.title_and_text(html)
    assert title == "Café & bar"
    assert text == "Home One two three"


def test_no_title_is_none():
    assert markup.title_and_text("<p>x</p>") == (None, "x")
    assert markup.title_and_text("<title></title><p>x</p>") == ("", "x")


def test_unclosed_comment_hides_the_rest():
    assert markup.anchor_hrefs('<a href="/a">a</a><!-- <a href="/b">b</a> <a href="/c">') == ["/a"]
    assert markup.title_and_text("<p>shown<!-- hidden <p>also hidden")[1] == "shown"
