"""Encoding, alignment and periodic runs against the public libraries and brute force, on texts made up for the tests."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillroll.llm import periodic_runs, token_alignment
from tillroll.llm.byte_tokens import byte_vocabulary, default_ranks
from tillroll.llm.piece_encoding import decode_documents, default_model, encode_documents, vocabulary

ODD = [
    None, "", " ", "  ", "a", " a  b ", "▁a", "a▁b", "x\n\ty \n z", "<s> </s> <0x41> <|endoftext|>", "a\x00b", "──══", "​",
    "日本語のテキスト, 1234!", "🙂🙂 é é ß", " " * 40 + "the" + " " * 33, "=" * 500, "ab" * 3000, "plain words, twice. plain words",
]


def made_up(rng: random.Random) -> str:
    kind = rng.randrange(3)
    if kind == 0:
        return "".join(rng.choice("ab  \t\nthe▁éß") for _ in range(rng.randrange(40)))
    if kind == 1:
        return "".join(rng.choice(list(vocabulary(default_model()).ids)) for _ in range(rng.randrange(6))).replace("▁", " ")
    return "".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(1, 0x3000), rng.randrange(0x10000, 0x11000)])) for _ in range(12))


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceProcessor(model_file=default_model())


def test_ids_and_texts_equal_the_library(pieces):
    rng, own = random.Random(7), vocabulary(default_model())
    for text in [t or "" for t in ODD] + [made_up(rng) for _ in range(4000)]:
        ids = np.frombuffer(own.encode(text), np.int32).tolist()
        assert ids == pieces.encode(text), repr(text)
        assert own.decode(ids) == pieces.decode(ids), repr(text)
    for _ in range(2000):
        ids = [rng.choice([rng.randrange(300), rng.randrange(32000)]) for _ in range(rng.randrange(8))]
        assert own.decode(ids) == pieces.decode(ids), ids


def test_documents_are_encoded_and_decoded(spark, pieces):
    rows = [(None if i == 3 else (1 << 53) + 1 + i, text, "extra") for i, text in enumerate([*ODD, "same", "same"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    out = decode_documents(encode_documents(docs)).collect()
    expected = [(i, pieces.encode(text or "", add_eos=True)) for i, text, _ in rows]
    assert [(r.doc_id, r.ids) for r in out] == expected
    assert [r.text for r in out] == [pieces.decode(ids) for _, ids in expected]
    assert decode_documents(encode_documents(docs.limit(0))).count() == 0


def aligned(text: str, pieces, tokenizer):
    """Groups and links by plain loops; None where a vocabulary does not keep the text."""
    own = token_alignment.Alignment(default_ranks(), default_model())
    a, b = tokenizer.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
    if not text or b"".join(own.b.surfaces[i] for i in b) != (" " + text).encode():
        return None
    groups, a_end, b_end, start = [], 0, 0, (0, 0)
    i = j = 0
    while i < len(a) or j < len(b):
        if a_end <= b_end and i < len(a):
            a_end, i = a_end + own.a_bytes[a[i]], i + 1
        else:
            b_end, j = b_end + own.b_bytes[b[j]], j + 1
        if a_end == b_end:
            groups.append((a[start[0] : i], b[start[1] : j]))
            start = i, j
    return len(a), len(b), groups, Counter((x, y) for left, right in groups for x in left for y in right)


@pytest.mark.parametrize("frequent", [500_000, 3])
def test_alignment_equals_plain_loops(spark, pieces, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    tokenizer = Tokenizer.from_file(os.path.join(os.path.dirname(default_ranks()), "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rng = random.Random(5)
    texts = ODD + [made_up(rng) for _ in range(40)] + ["same text", "same text"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_a int").repartition(3)
    width = len(vocabulary(default_model()).surfaces)
    out = {r.doc_id: r for r in token_alignment.with_pair_counts(token_alignment.align_documents(docs), width).collect()}
    expected = [aligned(t or "", pieces, tokenizer) for t in texts]
    held = Counter(pair for found in expected if found for pair in found[3])
    most = Counter()
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    assert len(out) == len(texts)
    for i, found in enumerate(expected):
        row = out[i]
        if found is None:
            assert (row.n_a, row.n_b, row.n_groups, row.n_links, row.n_best, row.count_sum, row.groups) == (0, 0, 0, 0, 0, 0, "")
            continue
        n_a, n_b, groups, links = found
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert (row.n_a, row.n_b, row.n_groups, row.n_links, row.groups) == (n_a, n_b, len(groups), links.total(), written)
        assert row.n_best == sum(n for pair, n in links.items() if held[pair] == most[pair[0]])
        assert row.count_sum == sum(n * held[pair] for pair, n in links.items())
    assert token_alignment.with_pair_counts(token_alignment.align_documents(docs.limit(0)), width).count() == 0


def test_byte_tokens_can_be_plain():
    own = byte_vocabulary(default_ranks())
    assert len(own.encode("a<|endoftext|>b")) == 3 * 4 < len(own.encode("a<|endoftext|>b", special=False))


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period - start), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_brute_force(spark):
    rng = random.Random(4)

    def text() -> str:
        words = []
        for _ in range(rng.randrange(6)):
            unit = [rng.choice("abcdefg"[: rng.randrange(1, 8)]) for _ in range(rng.randrange(1, 14))]
            words += (unit * 60)[: rng.randrange(60)] if rng.random() < 0.7 else [rng.choice("abc") for _ in range(20)]
            words = (words * rng.choice([1, 1, 1, 5]))[:300]
        return rng.choice([" ", "\n", " \t"]).join(words)

    texts = [None, "", "  \n", "one", "x " * 50_000, *(text() for _ in range(300))]
    docs = spark.createDataFrame([(i, t, "r") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(2)
    report = {r.doc_id: r for r in periodic_runs.periodic_run_report(docs).collect()}
    out = periodic_runs.periodic_runs(docs).collect()
    assert len(out) == len(texts) == len(report)
    for row in out:
        words = (texts[row.doc_id] or "").split()
        runs = [(0, len(words), 1)] if row.doc_id == 4 else plain_runs(words)
        assert [tuple(run) for run in row.runs] == runs
        repeats = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.text == " ".join(word for i, word in enumerate(words) if i not in repeats)
        best = max(runs, key=lambda run: (run[1], -run[0], -run[2]), default=(None, None, None))
        assert (report[row.doc_id].start, report[row.doc_id].length, report[row.doc_id].period) == best
    assert periodic_runs.periodic_run_report(docs.limit(0)).count() == 0
