"""Near-copies among many texts on one template, made up for the test."""

import tracemalloc

import pandas as pd

from tillroll.llm import near_copies


def test_a_comparison_holds_few_texts_twice():
    texts = pd.Series([f"{i} " + "word " * 20_000 for i in range(300)])
    tracemalloc.start()
    assert (near_copies._similarity(texts, texts) == 1).all()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # The texts of both sides have 60 MB; a second copy of all of them would not fit.
    assert peak < 100 << 20, peak


def test_links_among_many_texts_on_one_template(spark):
    """All texts are a little less alike than near-copies, but each of the last ones has one partner."""
    template = [f"t{i}" for i in range(200)]

    def page(said, name, first, n):
        return [*said[:first], *[f"{name}x{i}" for i in range(n)], *said[first + n :]]

    pages = [page(template, f"p{k}", 90, 19) for k in range(250)]
    partners = [page(pages[k], f"q{k}", 90, 17) for k in range(50)]
    texts = [" ".join(said).encode() for said in [*pages, *partners]]
    assert (near_copies.similarities(texts[250:], texts[:50]) >= near_copies.SIMILARITY).all()
    assert (near_copies.similarities(texts[1:], texts[:-1]) < near_copies.SIMILARITY).all()

    docs = spark.createDataFrame([(i, t.decode()) for i, t in enumerate(texts)], "doc_id long, text string")
    classes = {r["doc_id"]: r["class_id"] for r in near_copies.near_copies(docs).collect()}
    assert classes == {i: i - 250 if i >= 250 else i for i in range(len(texts))}
