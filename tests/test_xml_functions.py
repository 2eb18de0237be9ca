"""Parse helpers on hand-written documents, and a property test against a DOM walk."""

from hypothesis import given, settings
from hypothesis import strategies as st

import brute
from msgshred.functions import xml as X
from msgshred.functions import xml_fields as XF

SCREENING = (
    '<?xml version="1.0"?>\n<ScreeningResult><InputData id="1"><ns2:FilterRequest xmlns:ns2="urn:r">'
    '<Header xmlns="urn:h"><Version>3</Version></Header>'
    "<Payment><ValueDate>20260305</ValueDate><Amount> 12.50 </Amount></Payment>"
    "</ns2:FilterRequest></InputData><Hit id=\"7\"><CheckName>A &amp; B</CheckName><Score>n/a</Score></Hit>"
    "<Hit><CheckName><![CDATA[<raw>]]></CheckName><Empty/></Hit><!-- end --></ScreeningResult>"
)


def test_well_formed_accepts_and_rejects():
    assert X.well_formed(SCREENING)
    assert X.well_formed("﻿<a/>")
    for bad in [None, "", "   ", "<a>", "<a/><b/>", "<a/>junk", '{"a": 1}', "<!DOCTYPE a><a/>",
                '<!DOCTYPE a [<!ENTITY e "x">]><a>&e;</a>', "<a>&nbsp;</a>", "<a>AT&T</a>", " <?xml version='1.0'?><a/>",
                '<a x="1" x="2"/>', "<a><b></a></b>"]:
        assert not X.well_formed(bad), bad


def test_text_paths_use_local_names_and_skip_blank_text():
    assert X.text_paths(SCREENING) == [
        "ScreeningResult/Hit/CheckName",
        "ScreeningResult/Hit/Score",
        "ScreeningResult/InputData/FilterRequest/Header/Version",
        "ScreeningResult/InputData/FilterRequest/Payment/Amount",
        "ScreeningResult/InputData/FilterRequest/Payment/ValueDate",
    ]
    # A blank text after real text does not hide the path; attributes and comments are never paths.
    assert X.text_paths("<a><b>x</b><b> \n</b><c k='v'/><!-- t --></a>") == ["a/b"]
    assert X.text_paths("<a><b/></a>") == []
    assert X.text_paths("<a>x<b>y</b>z</a>") == ["a", "a/b"]


def test_path_texts_keep_order_space_entities_and_cdata():
    texts = dict(X.path_texts(SCREENING))
    assert texts["ScreeningResult/Hit/CheckName"] == ["A & B", "<raw>"]
    assert texts["ScreeningResult/InputData/FilterRequest/Payment/Amount"] == [" 12.50 "]
    assert "ScreeningResult/Hit/Empty" not in texts
    # A comment splits text into two nodes; CDATA joins the text around it.
    assert dict(X.path_texts("<a>x<!--c-->y<![CDATA[z]]>w</a>"))["a"] == ["x", "yzw"]


def test_fields_take_the_first_element_even_when_empty():
    shape = {p: XF.text(p) for p in ("", "b", "c", "c/d", "d")} | {"all": XF.texts("b"), "k": XF.attribute("b", "k"), "ks": XF.attributes("b", "k")}
    document = "<p:a><b/><b k='1'>x</b><c>1<d>2</d>3</c></p:a>"
    assert XF.document_fields(document, shape, "a") == ("", "", "13", "2", None, ["", "x"], None, ["1"])
    assert XF.document_fields(document, shape, "b") is None is XF.document_fields("<a>", shape)


def test_tree_records_positions_and_root_child_nodes():
    tree = X.parse_tree("<r>t<![CDATA[c]]>u<!--x--><?pi d?><e k='1'><f/></e><e/> </r>", with_content=True)
    # text, CDATA section, text, comment, PI, element, element, white space
    assert tree["root_nodes"] == 8
    assert tree["root_elements"] == 2
    names = [(e["name"], e["pos"], e["parent"], e["last"], e["nth"]) for e in tree["elements"]]
    assert names == [("r", 0, -1, 3, 1), ("e", 1, 0, 2, 1), ("f", 2, 1, 2, 1), ("e", 3, 0, 3, 2)]
    assert tree["elements"][0]["content"] == "tcu "
    assert dict(tree["elements"][1]["attrs"]) == {"k": "1"}
    assert X.parse_tree("<a><b></a>") is None


def test_child_fragments_cut_from_the_source():
    doc = '<r><Hit a="&gt;">x<y/></Hit><Hit/><o><Hit>deep</Hit></o><n:Hit xmlns:n="u">z</n:Hit></r>'
    assert X.child_fragments(doc, "Hit") == ['<Hit a="&gt;">x<y/></Hit>', "<Hit/>", '<n:Hit xmlns:n="u">z</n:Hit>']
    assert X.child_fragments("<r><Hit></r>", "Hit") is None
    # An empty-element tag right before the parent's end tag, and an empty pair.
    assert X.child_fragments('<r><Hit a="/"></Hit><Hit><x/></Hit><Hit/></r>', "Hit") == [
        '<Hit a="/"></Hit>', "<Hit><x/></Hit>", "<Hit/>"]
    assert X.child_fragments("<r><k>A<z/>B</k><k>C</k><Hit/></r>", "Hit", "r/k") == (["<Hit/>"], "AB")


def test_root_name():
    assert X.root_name('<?xml version="1.0"?><p:Hit xmlns:p="u"/>') == "Hit"
    assert X.root_name("<Hit>") is None


names = st.sampled_from(["a", "b", "c", "p:a", "Hit"])
texts = st.sampled_from(["", " ", "x", " y ", "\n", "1", "&amp;", "<![CDATA[c]]>", "<!--k-->", "<?pi v?>"])


@st.composite
def elements(draw, depth=0):
    name = draw(names)
    parts = []
    for _ in range(draw(st.integers(0, 3 if depth < 3 else 0))):
        parts.append(draw(texts))
        parts.append(draw(elements(depth=depth + 1)))
    parts.append(draw(texts))
    return f"<{name}>{''.join(parts)}</{name}>"


@settings(max_examples=150, deadline=None)
@given(elements())
def test_paths_and_texts_match_a_dom_walk(body):
    doc = f'<root xmlns:p="urn:p">{body}</root>'
    assert X.text_paths(doc) == brute.text_paths(doc)
    got = dict(X.path_texts(doc))
    for path in {p for p, _ in brute.walk(brute.parse(doc).documentElement)}:
        assert got.get(path, []) == brute.texts_at(doc, path), path


@st.composite
def attributed(draw, depth=0):
    name = draw(names)
    attrs = draw(st.sampled_from(["", ' k="1"', ' k="" j="&lt;"', ' xmlns="urn:d"']))
    parts = []
    for _ in range(draw(st.integers(0, 3 if depth < 3 else 0))):
        parts.append(draw(texts))
        parts.append(draw(attributed(depth=depth + 1)))
    parts.append(draw(texts))
    return f"<{name}{attrs}>{''.join(parts)}</{name}>"


@settings(max_examples=200, deadline=None)
@given(attributed())
def test_fast_and_exact_walks_agree(body):
    doc = f'<root xmlns:p="urn:p">{body}</root>'
    exact = X._exact_tree(doc, with_content=True)
    assert X.parse_tree(doc, with_content=True) == exact
    assert X.text_paths(doc) == sorted({e["path"] for e in exact["elements"] if any(t.strip(X.XML_SPACE) for t in e["texts"])})
    grouped = {}
    first = {}
    for e in exact["elements"]:
        grouped.setdefault(e["path"], []).extend(e["texts"])
        first.setdefault(e["path"], "".join(e["texts"]))
    assert X.path_texts(doc) == [(p, t) for p, t in grouped.items() if t]
    paths = {p: XF.text(p.partition("/")[2]) for p in first}
    assert XF.document_fields(doc, paths) == tuple(first.values())


@settings(max_examples=150, deadline=None)
@given(attributed())
def test_root_counts_match_the_tree(body):
    doc = f'<root xmlns:p="urn:p">{body}<![CDATA[x]]>t<!--c--></root>'
    tree = X._exact_tree(doc)
    assert X.root_child_counts(doc) == (tree["root_nodes"], tree["root_elements"])


@settings(max_examples=150, deadline=None)
@given(attributed())
def test_child_records_match_the_tree(body):
    doc = f'<root xmlns:p="urn:p">{body}</root>'
    tree = X._exact_tree(doc)
    elements = tree["elements"]
    expected = []
    for kid in [e for e in elements if e["parent"] == 0 and e["name"] == "a"]:
        texts, attrs = {}, {".": kid["attrs"]}
        for grand in [e for e in elements if e["parent"] == kid["pos"] and e["name"] in ("b", "Hit")]:
            if grand["name"] not in texts:
                texts[grand["name"]] = "".join(grand["texts"])
                attrs[grand["name"]] = grand["attrs"]
        expected.append((len(expected) + 1, list(texts.items()), list(attrs.items())))
    got = [(p, sorted(t), sorted(a)) for p, t, a in X.child_records(doc, "a", ("b", "Hit"))]
    assert got == [(p, sorted(t), sorted(a)) for p, t, a in expected]


def test_records_collect_their_own_fields():
    doc = (
        '<S><I><F><U>u1<b>x</b>2</U></F></I><D><E id="1" xmlns="z"><F id="7">a<!--c-->b</F><G/><F/>'
        "<E><F>inner</F></E></E><E/></D><I><F><U>u2</U></F></I></S>"
    )
    own = {"id": XF.attribute("", "id"), "texts": XF.texts("F"), "fields": XF.records("F", {"id": XF.attribute("", "id"), "text": XF.text("")})}
    shape = {"key": XF.text("I/F/U"), "entities": XF.records("D/E", own), "texts": XF.texts("D/E/F")}
    entities = [("1", ["ab", ""], [("7", "ab"), (None, "")]), (None, [], [])]
    assert XF.document_fields(doc, shape) == ("u12", entities, ["ab", ""])
