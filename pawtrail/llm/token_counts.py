"""Token counts of whole texts under a byte-level BPE vocabulary.

Texts are cut at spaces, where byte-level pre-tokens always begin. Only chunks
that a worker has not met lately are pre-tokenized and merged; their bytes lie
end to end in flat arrays, and in each round every pre-token merges all
occurrences of its own lowest-ranked pair at once, until no pair has a rank.
The symbols left over are the tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import filterfalse

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawtrail.llm.worker_state import held

# The published split pattern of the byte-level vocabulary.
PRETOKEN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# A single space before a visible character always opens a new pre-token.
CUT = regex.compile(r" (?=\S)")
LOOSE_SPACE = regex.compile(r" (?=\s|$)")
UNRANKED = np.iinfo(np.int64).max
CACHED_CHUNKS = 400_000
CACHED_LENGTH = 64


def byte_symbols() -> list[str]:
    """The printable stand-in of each byte in byte-level vocabularies: printable
    Latin-1 bytes stand for themselves, the others take code points from 256 up."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(spare)) for b in range(256)]


class RankedMerges:
    """The merge table of a byte-level BPE file, applied to many sequences at once."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.width = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.width + vocab[b] for a, b in pairs], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.start = np.array([vocab[s] for s in byte_symbols()], np.int64)
        self.special = [t["content"] for t in spec.get("added_tokens", [])]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.order[at], UNRANKED)

    def count(self, sequences: list[bytes]) -> np.ndarray:
        """Number of symbols left of each sequence after all merges."""
        sizes = np.fromiter(map(len, sequences), np.int64, len(sequences))
        counts = sizes.copy()
        symbols = self.start[np.frombuffer(b"".join(sequences), np.uint8)]
        owner = np.repeat(np.arange(len(sequences)), sizes)
        if len(symbols) < 2:
            return counts
        rank = np.full(len(symbols), UNRANKED)
        inner = np.flatnonzero(owner[:-1] == owner[1:])
        rank[inner] = self.ranks(symbols[inner], symbols[inner + 1])
        while len(symbols):
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lengths = np.diff(np.r_[first, len(owner)])
            lowest = np.repeat(np.minimum.reduceat(rank, first), lengths)
            live = lowest != UNRANKED
            if not live.all():
                symbols, owner, rank, lowest = (x[live] for x in (symbols, owner, rank, lowest))
                if not len(symbols):
                    break
            hit = rank == lowest
            # In a run like "aaaa" neighbouring pairs overlap: take every second one.
            place = np.arange(len(hit))
            run = place - np.maximum.accumulate(np.where(hit, -1, place)) - 1
            hit &= run % 2 == 0
            at = np.flatnonzero(hit)
            symbols[at] = self.merged[rank[at]]
            kept = np.ones(len(symbols), bool)
            kept[at + 1] = False
            counts -= np.bincount(owner[at], minlength=len(counts))
            changed = hit.copy()
            changed[:-1] |= hit[1:]
            changed[:-2] |= hit[2:] & ~kept[1:-1]
            symbols, owner, rank, changed = (x[kept] for x in (symbols, owner, rank, changed))
            redo = np.flatnonzero(changed)
            rank[redo] = UNRANKED
            redo = redo[redo + 1 < len(symbols)]
            redo = redo[owner[redo] == owner[redo + 1]]
            rank[redo] = self.ranks(symbols[redo], symbols[redo + 1])
        return counts


class TokenCounter:
    """Counts tokens of texts, remembering a bounded number of short chunks."""

    def __init__(self, path: str):
        self.merges = RankedMerges(path)
        self.special = regex.compile("|".join(map(regex.escape, self.merges.special)) or r"(?!)")
        self.known: dict[str, int] = {}

    def chunks(self, text: str) -> tuple[list[str], int]:
        """Chunks with their opening spaces, and the number of special tokens."""
        parts = self.special.split(text)
        chunks = []
        for part in parts:
            words = CUT.split(part) if LOOSE_SPACE.search(part) else part.split(" ")
            # Later chunks start with a visible character; a space marks the first, which had none before it.
            words[0] = " " + words[0]
            chunks += words
        return chunks, len(parts) - 1

    def learn(self, chunks: set[str]) -> dict[str, int]:
        """Token counts of new chunks."""
        chunks = list(chunks)
        ids: dict[str, int] = {}
        owners, tokens = [], []
        for k, chunk in enumerate(chunks):
            text = chunk[1:] if chunk.startswith(" ") else " " + chunk
            for token in PRETOKEN.findall(text):
                owners.append(k)
                tokens.append(ids.setdefault(token, len(ids)))
        counts = self.merges.count([t.encode() for t in ids])
        totals = np.bincount(owners, weights=counts[tokens], minlength=len(chunks)) if owners else np.zeros(len(chunks))
        return dict(zip(chunks, totals.astype(int).tolist()))

    def count(self, texts: list[str]) -> list[int]:
        cut = [self.chunks(t) for t in texts]
        if len(self.known) > CACHED_CHUNKS:
            self.known = {}
        found = self.learn({chunk for c, _ in cut for chunk in filterfalse(self.known.__contains__, c)})
        self.known |= found
        counts = [sum(map(self.known.__getitem__, c)) + n for c, n in cut]
        for chunk in found:
            if len(chunk) > CACHED_LENGTH:
                del self.known[chunk]
        return counts


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text", limit: int = 1024) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit``).

    ``vocabulary`` is the path of a byte-level BPE ``.json`` file that every
    executor can open. Special tokens written out in a text count as one token.
    A null text counts as an empty one: no bytes, no tokens. Repeated rows are
    counted each; columns of the three result names are replaced.
    """

    @F.pandas_udf("int")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = held(TokenCounter, vocabulary)
        for batch in batches:
            # Few texts at a time keep the arrays small whatever the batch size.
            yield pd.Series([n for k in range(0, len(batch), 256)
                             for n in counter.count(batch.iloc[k:k + 256].tolist())], dtype="int32")

    whole = F.coalesce(F.col(text), F.lit(""))
    return (docs.withColumns({"n_bytes": F.octet_length(whole).cast("long"), "n_tokens": tokens(whole).cast("long")})
            .withColumn("over_limit", F.col("n_tokens") > limit))
