"""Path discovery and shredding on small topic tables, against a DOM walk."""


import brute
from helpers import topic_frame
from msgshred.functions import xml as X
from msgshred.operators import xml_paths
from msgshred.sources.messages import decoded

# Made-up screening messages for the test, including damaged ones.
DOCS = [
    b"<ScreeningResult><Hit><CheckName>A</CheckName></Hit><Hit><CheckName> B </CheckName><CheckName/></Hit></ScreeningResult>",
    b'<ScreeningResult xmlns:q="u"><q:Hit><CheckName>C</CheckName></q:Hit><FilterData><Entity id="4"><Field id="4">x</Field><Field id="5">y</Field></Entity></FilterData></ScreeningResult>',
    b"<ScreeningResult><Hit><CheckName>A</CheckName></Hit></ScreeningResult>",
    b"<ScreeningResult><Hit><CheckName>A</CheckName></Hit>",
    b"<!DOCTYPE x><ScreeningResult><Hit><CheckName>D</CheckName></Hit></ScreeningResult>",
    b"<Other><CheckName>\xff</CheckName></Other>",
    b"",
    None,
]


def frame(spark):
    rows = [(i, "screening/eu/instant" if i % 2 else "alerts/eu", d, None) for i, d in enumerate(DOCS)]
    rows.append((0, "screening/eu/instant", DOCS[0], None))  # a repeated row counts again
    return decoded(topic_frame(spark, rows))


def texts_of(payload):
    return None if payload is None else payload.decode("utf-8", "replace")


def test_leaf_paths_count_documents(spark):
    got = {r["path"]: r["documents"] for r in xml_paths.leaf_paths(frame(spark)).collect()}
    expected = {}
    for payload in DOCS + [DOCS[0]]:
        for path in brute.text_paths(texts_of(payload)) or []:
            expected[path] = expected.get(path, 0) + 1
    assert got == expected
    assert got["Other/CheckName"] == 1  # U+FFFD is text


def test_leaf_paths_by_topic(spark):
    got = {(r["topic"], r["path"]): r["documents"] for r in xml_paths.leaf_paths(frame(spark), by=["topic"]).collect()}
    # alerts/eu: rows 0 and 2 (row 4 has a DOCTYPE, row 6 is empty); screening: row 1 and the repeat of row 0.
    assert got[("alerts/eu", "ScreeningResult/Hit/CheckName")] == 2
    assert got[("screening/eu/instant", "ScreeningResult/Hit/CheckName")] == 2


def test_shred_by_paths_gives_every_path_and_null_for_bad_rows(spark):
    paths = ["ScreeningResult/Hit/CheckName", "ScreeningResult/Missing"]
    rows = xml_paths.shred_by_paths(frame(spark), paths, ["id"]).collect()
    assert len(rows) == 2 * (len(DOCS) + 1)
    for r in rows:
        payload = DOCS[r["id"]]
        expected = brute.texts_at(texts_of(payload), r["path"])
        assert r["matches"] == expected, (r["id"], r["path"])


def test_extract_path_and_dotted_select(spark):
    df = frame(spark)
    got = {r["id"]: r["matches"] for r in xml_paths.extract_path(df, "ScreeningResult/Hit/CheckName", ["id"]).collect()}
    assert got[0] == ["A", " B "] and got[1] == ["C"] and got[3] is None and got[5] == [] and got[7] is None
    sel = {r["id"]: r["matches"] for r in xml_paths.dotted_path_select(df, "ScreeningResult.FilterData.Entity.Field.@id=[4]", ["id"]).collect()}
    assert sel[1] == ["x"] and sel[0] == [] and sel[4] is None


def test_dotted_select_over_more_documents_than_are_held_at_once(spark):
    rows = [(i, None if i % 7 == 0 else "<a>" if i % 7 == 1 else f"<a><b k='4'>{i}<!--c--> </b><b k='5'/></a>") for i in range(2 * X.TREES_HELD + 1)]
    docs = spark.createDataFrame(rows, "id int, text string").coalesce(1)
    found = xml_paths.dotted_path_select(docs, "a.b.@k=[4]", ["id"]).collect()
    assert [(r["id"], r["matches"]) for r in found] == [(i, None if i % 7 < 2 else [str(i), " "]) for i, _ in rows]


def test_discovered_shred_keeps_only_pairs_with_matches(spark):
    rows = xml_paths.shred_by_discovered_paths(frame(spark), ["id"]).collect()
    pairs = {(r["id"], r["path"]) for r in rows}
    assert (0, "ScreeningResult/Hit/CheckName") in pairs
    assert all(r["matches"] for r in rows)
    assert not any(r["id"] in (3, 4, 6, 7) for r in rows)
