"""All stages of the corpus pipeline on small odd rows made up for the test, and on an empty table."""

import random

import corpus_pipeline

TOXIC = "vile filth"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, probabilities string"


def _run(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(2).write.parquet(f"{folder}/documents.parquet")
    labels = sorted({(r[0], i % 2, int(TOXIC in (r[1] or ""))) for i, r in enumerate(rows) if r[0] is not None})
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, folder)
        if name != "packing":
            assert kept.columns == docs.columns, name
        docs = corpus_pipeline.saved(kept, "pipeline-test")
        seen[name] = docs.collect()
    return seen


def test_stages_on_odd_rows_and_on_none(spark, scratch):
    rng = random.Random(1)
    said = lambda n: " ".join(f"w{rng.randrange(500)}" for _ in range(n))
    texts = [None, "", " ", *(said(rng.randrange(20, 90)) for _ in range(40))]
    texts += [" ".join([TOXIC] * rng.randrange(5, 20)) for _ in range(30)] + [texts[5], texts[5], said(9000)]
    rows = [(i, t, "en", ["a", "b", None][i % 3], len(t or ""), f"own {i}") for i, t in enumerate(texts)]
    rows += [rows[7], (None, said(30), None, None, None, None)]
    seen = _run(spark, f"{scratch}/odd", rows)
    assert not any(TOXIC in (r.text or "") for r in seen["toxicity"]) and len(seen["toxicity"]) > 40
    # A document's own column keeps its value, whatever the stages call theirs.
    assert {r.probabilities for r in seen["toxicity"]} <= {r[5] for r in rows}
    long = [r for r in seen["near copies"] if r.text]
    assert len({r.text for r in long}) == len(long)
    assert seen["packing"] and max(r.offset + r.length for r in seen["packing"]) <= 1024
    assert not any(_run(spark, f"{scratch}/none", []).values())
