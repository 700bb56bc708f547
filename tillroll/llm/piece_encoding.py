"""Encode texts with a SentencePiece BPE vocabulary, and decode token ids.

Merging pairs of symbols by score gives the one token sequence in which every two
neighbours are compatible: merging their joined text anew gives the same two
tokens.  The encoder therefore takes the longest token at each place, found for
all places at once by an Aho-Corasick automaton, and goes on to a shorter one, or
back to the token before, whenever neighbours are not compatible.  Positions from
which the rest of the text could not be encoded are marked in a bitfield, so no
position is tried twice in vain.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillroll.llm.common import Recent, documents, stretches

SPACE = "▁"
# Parts of texts and pairs of tokens that each Python worker keeps.
CACHED_PARTS = 400_000
CACHED_PAIRS = 200_000
BLOCK_BYTES = 1 << 22


def _one_mark_per_byte(error: UnicodeError) -> tuple[str, int]:
    """Every byte that belongs to no character becomes one replacement character."""
    return "�", error.start + 1


codecs.register_error("one-mark-per-byte", _one_mark_per_byte)


def _part_pattern(pieces: Iterable[str]) -> re.Pattern[str]:
    """A pattern that cuts texts into parts which no piece crosses.

    Characters belong together when some piece holds them side by side, so a text can
    be cut wherever two neighbours do not, such as a letter and a comma.
    """
    groups: dict[str, set[str]] = {}
    joined: set[str] = set()
    for piece in pieces:
        inner = piece.lstrip(SPACE)
        if SPACE in inner:
            raise ValueError(f"the piece {piece} holds several words")
        joined.update(inner if len(inner) > 1 else "")
        for c in inner:
            own, first = groups.setdefault(c, {c}), groups[inner[0]]
            if own is not first:
                small, large = sorted((own, first), key=len)
                large |= small
                groups.update(dict.fromkeys(small, large))
    together = sorted({id(g): g for g in groups.values() if g & joined}.values(), key=len, reverse=True)
    runs = [f"[{re.escape(''.join(sorted(g)))}]+" for g in together]
    return re.compile(f"{SPACE}*(?:{'|'.join([*runs, f'[^{SPACE}]'])})|{SPACE}+", re.DOTALL)


class PieceVocabulary:
    """The pieces of a SentencePiece BPE model with byte fallback, which keeps texts as they are."""

    def __init__(self, model: str):
        source = SentencePieceProcessor(model_file=model)
        probe = "ﬁ  Á\t"
        if source.normalize(probe) != SPACE + probe.replace(" ", SPACE):
            raise ValueError(f"{model} changes texts before it encodes them")
        self.end_id = source.eos_id()
        self.scores: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.byte_ids = [0] * 256
        # What each id stands for in a decoded text.
        self.surfaces: list[bytes] = []
        self._control = {i for i in range(source.get_piece_size()) if source.is_control(i)}
        for i in range(source.get_piece_size()):
            piece = source.id_to_piece(i)
            surface = piece.replace(SPACE, " ").encode()
            if source.is_control(i):
                surface = b""
            elif source.is_unknown(i):
                surface = " ⁇ ".encode()
            elif source.is_byte(i):
                surface = bytes([int(piece[3:5], 16)])
                self.byte_ids[surface[0]] = i
            else:
                self.scores[piece], self.ids[piece] = source.get_score(i), i
            self.surfaces.append(surface)
        self._spaced = {i for piece, i in self.ids.items() if piece.startswith(SPACE)}
        self._automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        self._longest = max(map(len, self.ids))
        # The pieces that each beginning of a piece starts with, the longest first.
        self._starts: dict[str, tuple[str, ...]] = {}
        for start in {piece[:n] for piece in self.ids for n in range(1, len(piece) + 1)}:
            shorter = (start[:n] for n in range(len(start), 0, -1))
            self._starts[start] = tuple(p for p in shorter if p in self.ids or len(p) == 1)
        self._parts = _part_pattern(self.ids)
        self._recent = Recent(self._encode_part, CACHED_PARTS)
        self._fits: dict[str, dict[str, bool]] = {}
        self._pairs = 0

    def merged(self, text: str) -> list[str]:
        """Tokens of a short text, by merging the neighbours with the best score until none is left."""
        symbols = list(text)
        while len(symbols) > 1:
            best, place = None, 0
            for i in range(len(symbols) - 1):
                score = self.scores.get(symbols[i] + symbols[i + 1])
                if score is not None and (best is None or score > best):
                    best, place = score, i
            if best is None:
                break
            symbols[place : place + 2] = [symbols[place] + symbols[place + 1]]
        return symbols

    def compatible(self, left: str, right: str) -> bool:
        """Whether two neighbouring tokens stay as they are when their joined text is merged anew."""
        found = self.merged(left + right) == [left, right]
        if self._pairs == CACHED_PAIRS:
            self._fits.clear()
            self._pairs = 0
        self._fits.setdefault(left, {})[right] = found
        self._pairs += 1
        return found

    def tokens(self, text: str) -> list[str]:
        """Tokens of a text in which spaces are already marked."""
        longest, prefix, starts, fits = self._longest, self._automaton.longest_prefix, self._starts, self._fits
        size = len(text)
        failed = bytearray(size // 8 + 1)
        out: list[str] = []
        place, last, known, choices = 0, "", {}, None
        while place < size:
            if choices is None:
                ahead = text[place : place + longest]
                # A character that no piece holds stays alone.
                choices = starts.get(ahead[: prefix(ahead)]) or (ahead[0],)
            for token in choices:
                end = place + len(token)
                if failed[end >> 3] >> (end & 7) & 1:
                    continue
                fit = known.get(token) if last else True
                if fit or (fit is None and self.compatible(last, token)):
                    out.append(token)
                    place, last, known, choices = end, token, fits.get(token, {}), None
                    break
            else:
                # Nothing fits here after the last token, so that one must be shorter.
                failed[place >> 3] |= 1 << (place & 7)
                place -= len(out.pop())
                choices = starts.get(last, (last,))[1:]
                last = out[-1] if out else ""
                known = fits.get(last, {})
        return out

    def _encode_part(self, part: str) -> bytes:
        ids = array("i")
        for token in self.tokens(part):
            known = self.ids.get(token)
            ids.extend([known] if known is not None else [self.byte_ids[b] for b in token.encode()])
        return ids.tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids of a text as 32-bit integers, without an end id."""
        if not text:
            return b""
        parts = self._parts.findall(SPACE + text.replace(" ", SPACE))
        return b"".join(map(self._recent.__getitem__, parts))

    def decode(self, ids: list[int]) -> str:
        """The text of token ids, without the space that encoding puts before a text."""
        while ids and ids[-1] == self.end_id:
            ids = ids[:-1]
        if not self._control.isdisjoint(ids):
            # Bytes on either side of a control token never form one character.
            runs = [list(run) for control, run in groupby(ids, self._control.__contains__) if not control]
        else:
            runs = [ids]
        text = "".join([b"".join(map(self.surfaces.__getitem__, run)).decode("utf-8", "one-mark-per-byte") for run in runs])
        return text[1:] if runs and runs[0] and runs[0][0] in self._spaced else text


@lru_cache(2)
def vocabulary(model: str) -> PieceVocabulary:
    """The vocabulary in a model file, read once in each Python worker."""
    return PieceVocabulary(model)


def default_model() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(docs: DataFrame, model: str | None = None, end: bool = True) -> DataFrame:
    """``doc_id, ids``: the token ids of every text, with the end id last if ``end``.

    A null text is empty.  Repeated rows are encoded each, and null ids stay null.
    """
    model = model or default_model()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(model)
        last = np.array([pieces.end_id] if end else [], np.int32).tobytes()
        for batch in batches:
            texts = batch["text"]
            for first, stop in stretches(pc.fill_null(pc.binary_length(texts), 0).to_pylist(), BLOCK_BYTES):
                ids = [pieces.encode(text or "") + last for text in texts[first:stop].to_pylist()]
                ends = np.cumsum([0, *map(len, ids)]) // 4
                lists = pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(ids), np.int32))
                yield pa.RecordBatch.from_arrays([batch["doc_id"][first:stop], lists], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encoded, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id, ids, text``: the text of every list of token ids; a null list gives a null text."""
    model = model or default_model()

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(model)
        for batch in batches:
            texts = [None if ids is None else pieces.decode(ids.tolist()) for ids in batch["ids"].to_numpy(zero_copy_only=False)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, ids array<int>, text string")


def run_piece_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decode_documents(encode_documents(documents(spark, root))).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
