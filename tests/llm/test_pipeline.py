"""The corpus pipeline's stages on small made-up documents."""

import random

import corpus_pipeline


def test_stages_drop_what_they_should_and_keep_the_columns(spark, tmp_path):
    rng = random.Random(8)
    lines = [" ".join(rng.choices([f"word{i}" for i in range(400)], k=12)) + "." for _ in range(200)]
    clean = ["\n".join(lines[8 * i : 8 * i + 8]) for i in range(20)]
    texts = [*clean, clean[0], clean[1] + " end.", "spam " * 80, None, clean[2] + "\n" + lines[190] + " " + lines[191]]
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, lines[190] + " " + lines[191])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept, ids = docs, []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        out = stage(spark, kept, str(tmp_path))
        assert out.columns == docs.columns
        out.write.parquet(str(tmp_path / f"stage-{number}"))
        kept = spark.read.parquet(str(tmp_path / f"stage-{number}"))
        ids.append({r.doc_id for r in kept.collect()})
    assert ids[0] == set(range(25)) - {22, 23}
    assert ids[1] == set(range(20)) | {24} or ids[1] == set(range(20))
    assert ids[2] == set(range(20)) and ids[3] <= ids[2]
    placed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in placed} == ids[3]
    assert sorted(r.start for r in placed)[0] == 0
