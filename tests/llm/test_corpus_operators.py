"""The corpus operators against plain Python versions, on small rows made up for the tests."""

import hashlib
import math
import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillroll.llm import (
    backoff_scores, fingerprints, license_notices, mixing, near_copies, packing,
    repeated_passages, repetition, sharding, toxicity,
)

from tillroll.llm.byte_tokens import byte_vocabulary, default_ranks

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard int, node string, size string"


def words(rng: random.Random, n: int, of: int = 400) -> str:
    return " ".join(f"w{rng.randrange(of)}é" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Texts with copies, near-copies, repeats, nulls, repeated rows and shared ids."""
    rng = random.Random(3)
    base = words(rng, 300)
    near = base.split(" ")
    near[150] = "changed"
    texts = [base, " ".join(near), base, words(rng, 40), None, "", " \n\t ", "a", words(rng, 5000), "x y " * 800]
    texts += [words(rng, 30) + "\n" + base[:400] + "\n" + words(rng, 30) for _ in range(6)]
    texts += [words(rng, rng.randrange(1, 200)) for _ in range(40)]
    out = [(i, t, "en", ["a", "b", "B", None][i % 4], len(t or ""), 7, "n", "s") for i, t in enumerate(texts)]
    return [*out, out[3], out[3], (5, "another text under one id", "en", "a", 25, 7, "n", "s"), (None, words(rng, 60), None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shard_ends_are_optimal():
    rng = random.Random(1)
    for _ in range(200):
        sizes = [rng.randrange(1, 30) for _ in range(rng.randrange(0, 9))]
        shards = rng.randrange(1, 5)
        ends = sharding.shard_ends(sizes, shards)
        assert len(ends) == shards and ends[-1] == len(sizes) and ends == sorted(ends)

        def best(start, left):
            if left == 1:
                return sum(sizes[start:])
            return min(max(sum(sizes[start:end]), best(end, left - 1)) for end in range(start, len(sizes) + 1))

        assert max(sum(sizes[a:b]) for a, b in zip([0, *ends], ends)) == best(0, shards)


def test_shards(docs, rows, nothing):
    out = sharding.shard_documents(docs, 4).toPandas()
    assert sorted(out["size"]) == sorted(len((r[1] or "").encode()) + 8 for r in rows)
    assert sorted(out["text_crc32"]) == sorted(zlib.crc32((r[1] or "").encode()) for r in rows)
    assert (out.groupby("text_crc32").shard.nunique()[lambda s: s.index != 0] == 1).all()
    for _, shard in out.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    assert sharding.shard_documents(nothing, 4).count() == 0


def test_source_targets_follow_repeated_sharing(spark):
    sizes = {"a": 100, "b": 900, "c": 10, "d": 400, None: 90}
    out = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), (3, 1, 2), 1.5, 2.0)
    weight = dict(zip(["a", "b", "c", "d", None], [3, 1, 2, 3, 1]))
    target, left, free = dict.fromkeys(sizes, 0.0), 1.5 * sum(sizes.values()), set(sizes)
    while left > 1e-9:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += left * weight[s] / total
        left = sum(max(0, target[s] - 2 * sizes[s]) for s in sizes)
        target = {s: min(t, 2 * sizes[s]) for s, t in target.items()}
        free = {s for s in free if target[s] < 2 * sizes[s]}
    assert {r["source"]: r["target"] for r in out.collect()} == pytest.approx(target)


def test_mix(docs, rows, nothing):
    out = mixing.mix_sources(docs, slots=4096).toPandas()
    assert len(out) == len(rows) and (out.taken <= 2 * out["size"]).all() and (out.taken >= 0).all()
    assert sorted(out["size"]) == sorted(len((r[1] or "").split()) for r in rows)
    by_source = out.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"))
    assert np.allclose(by_source.taken, by_source.target, atol=len(out), rtol=0.01)
    again = mixing.mix_sources(docs.repartition(5), slots=4096).toPandas()
    order = list(out.columns)
    assert out.sort_values(order).reset_index(drop=True).equals(again.sort_values(order).reset_index(drop=True))
    assert mixing.mix_sources(nothing).count() == 0
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_repetition(docs, rows, nothing):
    out = repetition.repetition_report(docs).toPandas()
    assert len(out) == len(rows)

    def expected(text):
        said = (text or "").split()
        grams = Counter(tuple(said[i : i + 8]) for i in range(len(said) - 7))
        inside = {i + k for i in range(len(said) - 7) if grams[tuple(said[i : i + 8])] > 1 for k in range(8)}
        lines = [line for line in (text or "").split("\n") if line.split()]
        return len(said), sum(map(len, said)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside)

    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert sorted(map(tuple, out[columns].to_numpy().tolist())) == sorted(expected(r[1]) for r in rows)
    assert not out[out.base_failed].kept.any()
    assert repetition.repetition_report(nothing).count() == 0


def test_near_copies(docs, rows, nothing):
    out = near_copies.near_copies(docs).toPandas()
    assert len(out) == len(rows)
    classes = dict(zip(out.doc_id, out.class_id))
    assert classes[0] == classes[1] == classes[2] == 0
    assert classes[8] == 8 and classes[4] == 4
    assert near_copies.near_copies(nothing).count() == 0
    kept = near_copies.without_near_copies(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert {0, 8, 4} <= set(ids) and not {1, 2} & set(ids)


def test_similarity_is_the_weighted_jaccard_of_shingles():
    rng = random.Random(5)
    texts = [words(rng, rng.randrange(0, 60), 3) for _ in range(40)]
    bags = [Counter(tuple(t.split()[i : i + 5]) for i in range(max(1, len(t.split()) - 4)) if t) for t in texts]
    found = near_copies.similarities([t.encode() for t in texts[:20]], [t.encode() for t in texts[20:]])
    for k in range(20):
        a, b = bags[k], bags[k + 20]
        assert found[k] == pytest.approx((a & b).total() / max(1, (a | b).total()))


def test_signatures_agree_as_often_as_texts_are_similar():
    rng = random.Random(6)
    said = words(rng, 400).split(" ")
    other = said[:340] + words(rng, 60).split(" ")
    pair = [" ".join(said).encode(), " ".join(other).encode()]
    found, _ = near_copies.signatures(pair, 4000)
    assert (found[0] == found[1]).mean() == pytest.approx(near_copies.similarities(pair[:1], pair[1:])[0], abs=0.05)


def test_repeated_passages(docs, rows, nothing, spark):
    seen, expected = set(), {}
    distinct = sorted({(r[0], r[1]) for r in rows if r[0] != 5}, key=lambda r: (r[0] is not None, r[0] or 0))
    for doc_id, text in distinct:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - 99):
            if data[start : start + 100] in seen:
                gone[start : start + 100] = True
            seen.add(data[start : start + 100])
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        expected[doc_id] = (len(data), int(gone.sum()), spans, bytes(np.frombuffer(data, np.uint8)[~gone]))
    out = repeated_passages.without_repeats(docs).collect()
    assert len(out) == len(rows)
    for row in out:
        if row["row"]["doc_id"] != 5:
            assert (row["n_bytes"], row["n_removed"], row["n_spans"], bytes(row["kept"])) == expected[row["row"]["doc_id"]]
    assert repeated_passages.without_repeats(nothing).count() == 0
    assert repeated_passages.deduplicated(docs).columns == docs.columns


def test_repeats_are_cut_once_and_at_whole_characters(spark):
    shared = "é" * 20 + "".join(f"passage {i} " for i in range(20))
    # The second text repeats the first but for half of its first character: é is C3 A9 and © is C2 A9.
    docs = spark.createDataFrame([(1, "©" + shared + "one"), (2, "é" + shared + "two"), (3, None)], "doc_id long, text string")
    found = repeated_passages.deduplicated(docs)
    # Every further Python step would keep its own worker for each running task.
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert {r.doc_id: r.text for r in found.collect()} == {1: "©" + shared + "one", 2: "two", 3: None}


@pytest.mark.parametrize("shard_bytes", [1 << 20, 3000])
def test_repeats_across_shards(monkeypatch, shard_bytes):
    """One anchor's passages spread over many shards, with periodic texts."""
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", shard_bytes)
    rng = random.Random(9)
    passage = words(rng, 40)
    texts = [f"{words(rng, 12)} {passage} {words(rng, 12)}" for _ in range(60)] + ["xyz" * 500, "q" * 900]
    held = [
        (int(a.astype(np.int64)), doc, doc, int(s), t.encode()[s : s + n + 99])
        for doc, t in enumerate(texts) for a, s, n in zip(*repeated_passages.anchors(t.encode()))
    ]
    held = pd.DataFrame(held, columns=["anchor", "doc_id", "row_key", "start", "passage"])
    held = held.drop_duplicates(["anchor", "doc_id", "start"]).sort_values(["anchor", "doc_id", "start"], ignore_index=True)
    found = {d: set() for d in range(len(texts))}
    for spans in repeated_passages._shards(iter([held])):
        for doc, first, last in spans.itertuples(index=False):
            found[doc].update(range(first, last))
    seen = set()
    for doc, text in enumerate(texts):
        data, gone = text.encode(), set()
        for start in range(len(data) - 99):
            if data[start : start + 100] in seen:
                gone.update(range(start, start + 100))
            seen.add(data[start : start + 100])
        assert found[doc] == gone


def test_packing(docs, rows, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_ranks().replace(".tiktoken", ".json"))
    out = packing.pack_documents(docs).toPandas()
    ids = {r[0]: np.array([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 2], "<u4") for r in rows if r[0] != 5}
    for p in out.itertuples():
        if p.doc_id in ids:
            assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start : p.start + p.length].tobytes())
    assert out.length.sum() == sum(len(tokenizer.encode(r[1] or "", add_special_tokens=False).ids) + 1 for r in rows)
    assert (out[out.piece > 0].length == 1024).all()
    for _, held in out.groupby("sequence_id"):
        held = held.sort_values("offset")
        assert held.length.sum() <= 1024 and list(held.offset) == [0, *held.length.cumsum()[:-1]]
    assert out.sequence_id.nunique() <= math.ceil(out.length.sum() / 1024) + 1
    assert packing.pack_documents(nothing).count() == 0


def test_word_by_word_tokens_equal_those_of_the_whole_text():
    from tokenizers import Tokenizer

    path = default_ranks()
    tokenizer = Tokenizer.from_file(path.replace(".tiktoken", ".json"))
    for text in ["", " ", "a  b", "a \n b", "x\n\ny z.\nThe", "<|endoftext|> it's 12 ½ é", "a <|endoftext|> b", "a  <|endoftext|><|endoftext|>\n", "tab\t end ", "a  b 　c", " lead"]:
        expected = np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert byte_vocabulary(path).encode(text) == expected, text


def test_crossover_keeps_every_piece_once():
    rng = random.Random(2)
    sizes = [rng.randrange(1, 100) for _ in range(300)]
    parents = [packing.best_fit([], rng.sample(range(300), 150), sizes, 100) for _ in range(2)]
    parents = [packing.best_fit(p, [i for i in range(300) if i not in {x for b in p for x in b}], sizes, 100) for p in parents]
    child = packing.crossed(*parents, sizes, 100, rng)
    assert sorted(i for held in child for i in held) == list(range(300))
    assert all(sum(sizes[i] for i in held) <= 100 for held in child)


@pytest.mark.parametrize("order", [3, 4])
def test_backoff_scores(spark, nothing, order):
    """Contexts shorten only where no other text has the n-gram."""
    rng = random.Random(11)
    texts = {1: "a b c", 2: "a b d d", 3: "z", 4: None, 5: "", 6: "a b c", 7: "x a b c d d a b d"}
    texts |= {k: words(rng, rng.randrange(1, 50), 6) for k in range(8, 30)}
    said = {k: (t or "").split() for k, t in texts.items()}

    def grams(s):
        return Counter(tuple(s[i : i + n]) for n in range(1, order + 1) for i in range(len(s) - n + 1))

    every = sum((grams(s) for s in said.values()), Counter())
    total = sum(map(len, said.values()))

    def score(s):
        own, out = grams(s), 0.0
        for i in range(len(s)):
            factor = 1.0
            for n in range(min(order, i + 1), 0, -1):
                gram = tuple(s[i - n + 1 : i + 1])
                if n == 1:
                    out += math.log(factor * every[gram] / total)
                elif every[gram] > own[gram]:
                    out += math.log(factor * (every[gram] - own[gram]) / (every[gram[:-1]] - own[gram[:-1]]))
                    break
                factor *= 0.4
        return out

    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    out = backoff_scores.backoff_scores(docs, order).collect()
    assert {r["doc_id"]: r["n_words"] for r in out} == {k: len(s) for k, s in said.items()}
    assert {r["doc_id"]: r["log_score"] for r in out} == pytest.approx({k: score(s) for k, s in said.items()})
    assert backoff_scores.backoff_scores(nothing).count() == 0


def test_ngrams_travel_packed_and_once_per_group():
    rng = random.Random(4)
    texts = [words(rng, 400, 3000).encode() for _ in range(500)]
    grams, counts = backoff_scores.group_counts(texts, 3)
    assert counts.sum() == 500 * (400 + 399 + 398) and (np.diff(grams) > 0).all()
    rows = list(backoff_scores.asked(texts, 3, 7))
    assert sum(len(steps) + len(counts) for _, _, steps, counts in rows) < 7 * len(grams)
    sent = [np.cumsum(backoff_scores.unpack(steps, n), dtype=np.uint64) for _, n, steps, _ in rows]
    assert (np.concatenate(sent) == grams).all()
    assert (np.concatenate([backoff_scores.unpack(packed, n) for _, n, _, packed in rows]) == counts).all()


def test_backoff_scores_of_many_groups_equal_those_of_one(spark, monkeypatch):
    rng = random.Random(5)
    docs = spark.createDataFrame([(i, words(rng, 60, 30)) for i in range(200)], "doc_id long, text string")
    one = {tuple(r) for r in backoff_scores.backoff_scores(docs).collect()}
    monkeypatch.setattr(backoff_scores, "GROUP_BYTES", 4000)
    monkeypatch.setattr(backoff_scores, "RANGE_GRAMS", 3000)
    assert {tuple(r) for r in backoff_scores.backoff_scores(docs).collect()} == one


def test_toxicity_on_held_out_texts(spark, nothing):
    """Made-up texts in which a few insults mark the toxic ones."""
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(800):
        toxic = i % 5 == 0
        said = words(rng, 60).split(" ")
        for _ in range(3 * toxic):
            said[rng.randrange(60)] = rng.choice(["nitwitted", "dunce", "blockhead"])
        rows.append((i, " ".join(said)))
        labels.append((i, int(not toxic), int(toxic)))
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    known = spark.createDataFrame([*labels[:600], labels[0], (5000, 1, None)], "doc_id long, quality int, toxic int")
    chain = toxicity.train(docs, known)
    found = {r["doc_id"]: r["rejected"] for r in toxicity.toxicity(docs, chain).collect()}
    assert np.mean([found[i] == bool(t) for i, _, t in labels[600:]]) > 0.97
    assert not found[900] and not found[901]
    nobody = toxicity.train(docs, known.filter("false"))
    assert toxicity.toxicity(docs, nobody).filter("rejected").count() == 0
    assert toxicity.toxicity(nothing, chain).count() == 0


def test_fingerprints(docs, rows, nothing):
    terms = fingerprints.lexicon(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    out = docs.withColumn("hashes", fingerprints.subset_hashes("text", terms))
    out = out.withColumn("same", fingerprints.likeness("hashes", "hashes")).select("text", fingerprints.fingerprint_text("hashes").alias("f"), "same").collect()
    assert all(r["same"] == 1.0 for r in out)
    by_text = {r["text"]: r["f"] for r in out}
    assert all(by_text[r["text"]] == r["f"] for r in out)
    assert by_text[None] == by_text[""]
    assert fingerprints.lexicon(nothing) == []


def test_next_row_wraps_around(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "parts_for", lambda rows: 7)
    docs = spark.createDataFrame([(i * i, str(i)) for i in range(30)], "doc_id long, text string")
    out = fingerprints.with_next(docs, ["text"], 30).collect()
    assert {r["text"]: r["next_text"] for r in out} == {str(i): str((i + 1) % 30) for i in range(30)}


def test_license_notices(spark, nothing):
    lines = {
        1: "Licensed under the Apache License, Version 2.0.", 2: "Intro. Released under the MIT License. More words follow here",
        3: "This work is licensed under the GNU General Public License, version 2.", 4: "no such line", 5: None,
        6: "Licensed under the Apache Licence, Version 2.0.", 7: "Permission was refused.",
    }
    docs = spark.createDataFrame([(i, f"first\n{t}" if t else t) for i, t in lines.items()], "doc_id long, text string")
    out = {r["doc_id"]: r for r in license_notices.license_notices(docs).collect()}
    assert {i: (r["license"], r["exact"]) for i, r in out.items()} == {
        1: ("Apache-2.0", True), 2: ("MIT", True), 3: ("GPL-2.0", True), 6: ("Apache-2.0", False), 7: (None, False),
    }
    assert out[6]["differences"] == ["-license", "+licence"] and out[1]["line"] == 1
    assert license_notices.license_notices(nothing).count() == 0


def test_ids_stay_exact_beside_null_ids(spark):
    big = (1 << 53) + 1
    text = "Licensed under the Apache License, Version 2.0."
    docs = spark.createDataFrame([(big, text), (None, text)], "doc_id long, text string").coalesce(1)
    for found in (backoff_scores.backoff_scores(docs), packing.pack_documents(docs), repetition.repetition_report(docs),
                  license_notices.license_notices(docs)):
        assert {r.doc_id for r in found.select("doc_id").collect()} == {big, None}
