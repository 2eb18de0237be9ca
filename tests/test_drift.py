"""Field types per day, and where they drift."""

from msgshred.operators import record_types
from msgshred.operators.drift import field_types_by_day

# made-up payloads of three days
DAYS = [
    (1, "<r><a>1</a><b x='2026-03-02'/><c/></r>"),
    (1, "<r><a>2</a></r>"),
    (1, "<r><a>"),
    (2, "<r><a>1.5</a><a>2</a><b x='2026-03-02T10:00:00Z'>t</b></r>"),
    (2, "<r><b x='2026-03-03'/></r>"),
    (3, "<r><a>x</a><a>2</a><c> </c></r>"),
    (3, None),
]


def test_types_and_drift(spark):
    rows = field_types_by_day(spark.createDataFrame(DAYS, "day int, text string")).collect()
    assert {(r.day, r.path): (r.type, r.repeated, r.documents, r.drift) for r in rows} == {
        (1, "a"): ("bigint", False, 2, True), (1, "b"): ("struct", False, 1, True), (1, "b/@x"): ("date", False, 1, True), (1, "c"): ("string", False, 1, True),
        (2, "a"): ("double", True, 1, True), (2, "b"): ("struct", False, 2, False), (2, "b/@x"): ("timestamp", False, 2, True), (2, "b/#text"): ("string", False, 1, True),
        (3, "a"): ("string", True, 1, True), (3, "c"): ("string", False, 1, False),
    }


def test_equal_rows_of_documents_are_counted_in_their_task(spark):
    docs = spark.createDataFrame([("d", f"<a><b>{i}</b></a>") for i in range(50)] + [("d", "<a>")], "day string, text string").coalesce(1)
    rows = [tuple(r) for r in record_types.found_places(docs, "text", "day").collect()]
    assert sorted(rows) == [("d", "", ["struct"], False, 50), ("d", "/b", ["bigint"], False, 50)]
