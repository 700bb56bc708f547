"""Fingerprints of short texts made up for the test."""

from tillroll.llm import fingerprints


def test_every_lexicon_term_counts(spark):
    """Texts that differ in a single lexicon term have different fingerprints."""
    terms = sorted(f"term{i}" for i in range(200))
    common = " ".join(terms[:20])
    texts = [common, *[f"{common} {term}" for term in terms[20:]]]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    out = docs.select(fingerprints.fingerprint_text(fingerprints.subset_hashes("text", terms)).alias("f")).collect()
    assert len({r["f"] for r in out}) == len(texts)
