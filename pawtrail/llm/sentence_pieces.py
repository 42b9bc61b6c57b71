"""SentencePiece encoding and decoding of whole texts with a merge-type vocabulary.

An agenda holds all adjacent symbol pairs that form a vocabulary piece, best
score first and leftmost first among equals; merging a pair puts its new
neighbours on the agenda. No piece has a space after another character, so
texts are cut before each run of spaces and each new chunk is merged once. In
every Arrow batch the new chunks are also encoded by the sentencepiece library,
and a difference stops the job.
"""

from __future__ import annotations

import hashlib
import heapq
import re
import struct
from collections.abc import Iterator
from itertools import filterfalse

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawtrail.llm.worker_state import held

SPACE = "▁"
RUN_START = re.compile(r"(?<! ) ")
# Within a chunk, merges can't cross from a letter to punctuation or past a line
# break as long as no piece does.
INNER_CUT = re.compile(r"(?<=[^\W\d_])(?=[^\w\s▁])|(?<=\n)|(?=\n)")
NEVER = 1 << 40
SHORT = 40
CACHED_CHUNKS = 150_000
CACHED_LENGTH = 32


class PieceMerger:
    """Encodes texts to piece ids, remembering a bounded number of short chunks."""

    def __init__(self, path: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        model = self.library
        reserved = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(len(model))]
        self.pieces = {model.id_to_piece(i): (-model.get_score(i), i) for i in range(len(model)) if not reserved[i]}
        # Pieces of equal score share a place in the order, so that the leftmost pair goes first.
        places = {score: k for k, score in enumerate(sorted({score for score, _ in self.pieces.values()}))}
        self.order = {piece: places[score] for piece, (score, _) in self.pieces.items()}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.pieces):
            raise ValueError("the vocabulary has pieces that span words; texts can't be cut at spaces")
        self.cuts_inside = not any(len(INNER_CUT.split(piece)) > 1 for piece in self.pieces if piece != "\n")
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.begin, self.end = (np.array([i], "<u4").tobytes() for i in (model.bos_id(), model.eos_id()))
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, list[int]] = {}

    def merge_parts(self, chunk: str) -> list[int]:
        """Ids of one chunk from the ids of its independent parts."""
        if not self.cuts_inside:
            return self.merge(chunk)
        ids = []
        for part in INNER_CUT.split(chunk):
            found = self.parts.get(part)
            if found is None:
                found = self.merge(part)
                if len(part) <= CACHED_LENGTH:
                    self.parts[part] = found
            ids += found
        return ids

    def merge(self, text: str) -> list[int]:
        """Ids of one chunk or part, its spaces already written as the space symbol."""
        symbols = self.merge_short(text) if len(text) <= SHORT else self.merge_long(text)
        ids = []
        for symbol in symbols:
            found = self.pieces.get(symbol)
            ids += [found[1]] if found else [self.bytes[b] for b in symbol.encode()]
        return ids

    def merge_short(self, text: str) -> list[str]:
        """The agenda is a list beside the symbols: entry i is the order of pair i, i + 1."""
        order = self.order.get
        symbols = list(text)
        agenda = [order(text[i:i + 2], NEVER) for i in range(len(text) - 1)]
        while agenda:
            best = min(agenda)
            if best == NEVER:
                break
            i = agenda.index(best)
            piece = symbols[i] = symbols[i] + symbols.pop(i + 1)
            del agenda[i]
            if i < len(agenda):
                agenda[i] = order(piece + symbols[i + 1], NEVER)
            if i:
                agenda[i - 1] = order(symbols[i - 1] + piece, NEVER)
        return symbols

    def merge_long(self, text: str) -> list[str]:
        """The agenda is a heap, so that the time stays near the text's length."""
        order = self.order.get
        symbols: list[str | None] = list(text)
        size = len(symbols)
        after = list(range(1, size + 1))
        before = list(range(-1, size - 1))
        agenda = [(order(text[i:i + 2], NEVER), i, text[i:i + 2]) for i in range(size - 1)]
        agenda = [entry for entry in agenda if entry[0] != NEVER]
        heapq.heapify(agenda)
        while agenda:
            _, left, piece = heapq.heappop(agenda)
            right = after[left]
            # Stale entries: one of the two symbols has been merged meanwhile.
            if symbols[left] is None or right >= size or symbols[left] + symbols[right] != piece:
                continue
            symbols[left], symbols[right] = piece, None
            further = after[left] = after[right]
            if further < size:
                before[further] = left
                joined = piece + symbols[further]
                if joined in self.order:
                    heapq.heappush(agenda, (order(joined), left, joined))
            former = before[left]
            if former >= 0:
                joined = symbols[former] + piece
                if joined in self.order:
                    heapq.heappush(agenda, (order(joined), former, joined))
        return [s for s in symbols if s is not None]

    def chunks(self, text: str) -> list[str]:
        """Chunks of a text, each without the one space that opens it."""
        if not text:
            return []
        text = " " + text.replace(SPACE, " ")
        return (RUN_START.split(text) if "  " in text else text.split(" "))[1:]

    def learn(self, chunks: list[str]) -> None:
        """Merge new chunks and hold them against the library."""
        merged = [self.merge_parts((" " + c).replace(" ", SPACE)) for c in chunks]
        for chunk, ours, theirs in zip(chunks, merged, self.library.encode(chunks, num_threads=1)):
            # The library gives an empty text no space; a chunk that is one space has its id.
            if chunk and ours != theirs:
                raise RuntimeError(f"{chunk[:80]!r} encodes to {ours[:40]}, the library says {theirs[:40]}")
        self.known.update(zip(chunks, (struct.pack(f"<{len(ids)}I", *ids) for ids in merged)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text between the begin and end ids, as little-endian 32-bit integers."""
        cut = [self.chunks(t) for t in texts]
        if len(self.known) > CACHED_CHUNKS:
            self.known, self.parts = {}, {}
        new = list({chunk for c in cut for chunk in filterfalse(self.known.__contains__, c)})
        self.learn(new)
        known = self.known
        ids = [b"".join([self.begin, *map(known.__getitem__, c), self.end]) for c in cut]
        for chunk in new:
            if len(chunk) > CACHED_LENGTH:
                del known[chunk]
        return ids

    def decode(self, ids: bytes) -> str:
        return self.library.decode(np.frombuffer(ids, "<u4").tolist())


def encode_documents(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """``docs`` with ``piece_ids`` (array of int): each whole text with begin and end ids.

    ``model`` is the path of a SentencePiece BPE model that every executor can
    open. A null text encodes as an empty one, to the begin and end ids alone.
    Repeated rows are encoded each; an existing ``piece_ids`` is replaced.
    """

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        merger = held(PieceMerger, model)
        for batch in batches:
            for k in range(0, len(batch), 256):  # small results keep the memory low
                yield pd.Series([np.frombuffer(x, "<i4") for x in merger.encode(batch.iloc[k:k + 256].tolist())], dtype=object)

    return docs.withColumn("piece_ids", ids(F.coalesce(F.col(text), F.lit(""))))


def decode_documents(docs: DataFrame, model: str, ids: str = "piece_ids") -> DataFrame:
    """``docs`` with ``decoded``, the text that the ids stand for; null ids give null."""

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        library = sentencepiece.SentencePieceProcessor(model_file=model)
        for batch in batches:
            yield pd.Series([None if x is None else library.decode(np.asarray(x).tolist()) for x in batch], dtype=object)

    return docs.withColumn("decoded", text(F.col(ids)))


def digest_round_trips(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """Encode and decode each text in one pass and keep digests instead of ids and texts.

    Adds ``n_tokens`` (all ids), ``ids_sha256`` (of the ids as little-endian
    unsigned 32-bit integers) and ``decoded_sha256`` (of the decoded text in
    UTF-8), both in lowercase hex, to audit a tokenized corpus without storing
    it twice. Nulls and repeated rows are handled as in ``encode_documents``.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        merger = held(PieceMerger, model)
        for batch in batches:
            rows = [(len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                     hashlib.sha256(merger.decode(ids).encode()).hexdigest())
                    for k in range(0, len(batch), 256)
                    for ids in merger.encode(batch.iloc[k:k + 256].tolist())]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    names = ("n_tokens", "ids_sha256", "decoded_sha256")
    return (docs.withColumn("_digests", digests(F.coalesce(F.col(text), F.lit(""))))
            .withColumns({n: F.col(f"_digests.{n}") for n in names}).drop("_digests"))
