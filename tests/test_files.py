"""Folder scans: whole documents, lines, row-tag records and the reloadable Hit table."""

import os

from msgshred.plans import files as FJ
from msgshred.sinks import store
from msgshred.sources.files import read_documents, read_lines

# Made-up export files for the test: CRLF, a bare CR, no final line end, an empty
# file, a byte-order mark, and one file cut off inside its third Hit.
HIT = '<Hit entityId="{e}" id="{i}"><ListId type="t">L{i}</ListId><CheckName>C &amp; D</CheckName><Threshold> 0.8 </Threshold><Score>x</Score><State state="OPEN"/></Hit>'
FILES = {
    "exports/eu/2026-03-02/a.xml": '<?xml version="1.0"?>\r\n<HitExport>\r\n  ' + HIT.format(e=1, i=10) + "\r\n</HitExport>\r\n",
    "exports/eu/2026-03-02/b.xml": "﻿<HitExport>\r" + HIT.format(e=2, i=20) + "\n" + HIT.format(e=3, i="030") + "</HitExport>",
    "exports/us/2026-03-03/c.xml": "<HitExport>\n" + HIT.format(e=4, i=40) + "\n" + HIT.format(e=5, i=50) + "\n" + HIT.format(e=6, i=60)[:60],
    "exports/us/2026-03-03/empty.xml": "",
    "exports/us/2026-03-04/d.xml": '<HitExport><Hit id="70"><ListId type="t"></ListId><CheckName/></Hit><Hit id="80"/></HitExport>',
}


def write_folder(root):
    for rel, text in FILES.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write(text)
    return root


def test_documents_keep_text_exactly(spark, scratch):
    docs = {r["file_path"]: r["text"] for r in read_documents(spark, write_folder(scratch)).collect()}
    assert set(docs) == set(FILES)
    for rel, text in FILES.items():
        assert docs[rel].lstrip("﻿") == text.lstrip("﻿")


def test_lines_split_at_any_line_end(spark, scratch):
    rows = read_lines(spark, write_folder(scratch)).collect()
    got = {}
    for r in rows:
        got.setdefault(r["file_path"], {})[r["line_no"]] = r["line"]
    a = got["exports/eu/2026-03-02/a.xml"]
    assert sorted(a) == [1, 2, 3, 4] and a[2] == "<HitExport>" and a[3].startswith("  <Hit")
    assert len(got["exports/eu/2026-03-02/b.xml"]) == 3
    assert got["exports/us/2026-03-03/c.xml"][4] == HIT.format(e=6, i=60)[:60]
    assert "exports/us/2026-03-03/empty.xml" not in got


def test_rowtag_scan_counts_complete_hits(spark, scratch):
    rows = FJ.xml_rowtag_scan(spark, write_folder(scratch)).collect()
    ids = sorted(r["hit_id"] for r in rows)
    assert ids == [10, 20, 30, 40, 50, 70, 80]
    empty = {x["hit_id"]: (x["list_id"], x["check_name"]) for x in rows if x["hit_id"] in (70, 80)}
    assert empty == {70: ("", ""), 80: (None, None)}
    r = [x for x in rows if x["hit_id"] == 10][0]
    assert (r["entity_id"], r["list_id"], r["check_name"], r["threshold"], r["score"], r["state"]) == (1, "L10", "C & D", 0.8, None, "OPEN")


def test_rowtag_scan_reads_names_and_texts_exactly(spark, scratch):
    # Made up: names in other case, text around a comment, blank text, a Hit inside a Hit, a cut after it, odd file names.
    text = (
        '<x:HitExport xmlns:x="u"><Hit ID="9" id="1"><checkname>no</checkname><ListId>L<!--c-->M</ListId>'
        '<Hit id="2"><ListId>  </ListId><CheckName><![CDATA[<a>]]></CheckName></Hit><CheckName>yes</CheckName></Hit><Hit id="3"><Li'
    )
    os.makedirs(os.path.join(scratch, "sub dir"))
    with open(os.path.join(scratch, "sub dir", "b%20+c.xml"), "w", encoding="utf-8") as out:
        out.write(text)
    rows = FJ.xml_rowtag_scan(spark, scratch).orderBy("hit_id").collect()
    assert [(r["hit_id"], r["list_id"], r["check_name"]) for r in rows] == [(1, "LM", "yes"), (2, "  ", "<a>")]
    assert {r["file_path"] for r in rows} == {"sub dir/b%20+c.xml"}


def test_export_load_quarantines_broken_files_and_replaces_on_reload(spark, scratch):
    folder = write_folder(os.path.join(scratch, "in"))
    table, quarantine = os.path.join(scratch, "hits"), os.path.join(scratch, "quarantine")
    first = FJ.load_export_hits(spark, folder, table, quarantine).collect()
    again = FJ.load_export_hits(spark, folder, table, quarantine).collect()
    assert sorted(tuple(r) for r in first) == sorted(tuple(r) for r in again)
    assert sorted((r["file_path"][-5:], r["position"], r["hit_id"]) for r in again) == [
        ("a.xml", 1, 10), ("b.xml", 1, 20), ("b.xml", 2, 30), ("d.xml", 1, 70), ("d.xml", 2, 80)]
    loaded = {r["hit_id"]: (r["list_id"], r["check_name"]) for r in again if r["hit_id"] in (70, 80)}
    assert loaded == {70: ("", ""), 80: (None, None)}
    broken = store.read_store(spark, quarantine, "file_path string").collect()
    assert sorted(r[0] for r in broken) == ["exports/us/2026-03-03/c.xml", "exports/us/2026-03-03/empty.xml"]
