"""Toxicity scores from compression distance between two trained dictionaries.

One zstandard dictionary is made of wording that toxic texts have and ordinary
texts lack, the other of ordinary wording. Each word of a text is a window: it
is compressed with either dictionary, and the bytes that the toxic one saves
say how well toxic wording explains it. Windows that save at least a calibrated
number of bytes are hits; a logistic curve fitted on labelled texts turns the
bytes saved by all hits into a score between 0 and 1. Long texts hold more words
that resemble toxic ones by chance, so their hits count less.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import filterfalse

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawtrail.llm.worker_state import held

# Compressors search no match in the last bytes of their input; known text after
# a window lets all of the window be searched.
TAIL = "  the window ends here. "
GRAM_SIZES = (5, 6)
CACHED_WORDS = 200_000
CACHED_LENGTH = 32
SAVINGS = (2, 3, 4)


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries, the saving that makes a hit, and the logistic curve."""

    toxic: bytes
    ordinary: bytes
    saving: int
    slope: float
    length_slope: float
    offset: float


def grams(word: str) -> set[str]:
    padded = f" {word} "
    return {padded[i:i + n] for n in GRAM_SIZES for i in range(len(padded) - n + 1)}


def toxic_wording(toxic: list[str], ordinary: list[str], ratio: float = 20.0, least: int = 4) -> tuple[list[str], list[str]]:
    """Words typical of toxic texts, and the words of ordinary texts by frequency.

    A fragment of a word is typical if it follows many different words in toxic
    texts (copies of one text count once that way) and does so ``ratio`` times
    as often as its share among ordinary texts lets expect.
    """
    common: Counter[str] = Counter()
    for text in ordinary:
        common.update(set(text.lower().split()))
    contexts: dict[str, set[str]] = {}
    for text in toxic:
        words = text.lower().split()
        for previous, word in zip(["", *words], words):
            contexts.setdefault(word, set()).add(previous)
    seen: dict[str, set[str]] = {}
    for word, before in contexts.items():
        for gram in grams(word):
            seen.setdefault(gram, set()).update(before)
    seen = {gram: before for gram, before in seen.items() if len(before) >= least}
    usual: Counter[str] = Counter()
    for word, n in common.items():
        for gram in grams(word) & seen.keys():
            usual[gram] += n
    share = len(toxic) / max(len(ordinary), 1)
    typical = {gram for gram, before in seen.items() if len(before) >= ratio * share * (usual[gram] + 1)}
    words = sorted((w for w in contexts if grams(w) & typical), key=lambda w: (-len(contexts[w]), w))
    return words, [w for w, _ in sorted(common.items(), key=lambda x: (-x[1], x[0]))]


class WindowSavings:
    """Counts the windows of a text that the toxic dictionary compresses better."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self.toxic, self.ordinary = self.compressor(toxic), self.compressor(ordinary)
        self.known: dict[str, int] = {}

    @staticmethod
    def compressor(content: bytes) -> zstandard.ZstdCompressor:
        settings = zstandard.ZstdCompressionParameters(
            format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_checksum=False,
            write_dict_id=False, window_log=19, chain_log=17, hash_log=17, search_log=4, min_match=4,
            target_length=8, strategy=zstandard.STRATEGY_LAZY2)
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)

    def saving(self, word: str) -> int:
        window = f" {word}{TAIL}".encode()
        return len(self.ordinary.compress(window)) - len(self.toxic.compress(window))

    def savings(self, text: str) -> list[int]:
        """Bytes saved in each window of the whole text."""
        words = text.lower().split()
        known = self.known
        if len(known) > CACHED_WORDS:
            known.clear()
        for word in set(filterfalse(known.__contains__, words)):
            if len(word) <= CACHED_LENGTH:
                known[word] = self.saving(word)
            else:  # long strings are cut into windows of their own
                known[word] = max(self.saving(word[i:i + CACHED_LENGTH]) for i in range(0, len(word), CACHED_LENGTH // 2))
        found = list(map(known.__getitem__, words))
        for word in words if max(map(len, words), default=0) > CACHED_LENGTH else ():
            if len(word) > CACHED_LENGTH:
                known.pop(word, None)
        return found


def evidence(savings: list[int], least: int) -> tuple[float, float, float]:
    """What the curve weighs: bytes saved by all hits, the text's length if it has any, and 1."""
    saved = sum(filter(least.__le__, savings))
    return math.log1p(saved), math.log1p(len(savings)) if saved else 0.0, 1.0


def fit_curve(found: np.ndarray, toxic: np.ndarray, steps: int = 50) -> tuple[float, list[float]]:
    """Loss and weights of a logistic curve over rows of ``evidence``, by Newton's method."""
    weights = np.zeros(found.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(found @ weights, -30, 30)))
        curvature = (found * (p * (1 - p))[:, None]).T @ found + 0.05 * np.eye(len(weights))
        weights += np.linalg.solve(curvature, found.T @ (toxic - p) - 0.05 * weights)
    p = np.clip(1 / (1 + np.exp(-np.clip(found @ weights, -30, 30))), 1e-9, 1 - 1e-9)
    return float(-np.mean(toxic * np.log(p) + (1 - toxic) * np.log(1 - p))), weights.tolist()


def train_toxicity(texts: list[str], toxic: list[int], ordinary_words: int = 20_000,
                   toxic_words: int = 5_000) -> ToxicityModel:
    """Fit on labelled texts. Dictionaries of either half score the other half to set
    the thresholds, so that words met in training do not look better than new ones;
    the final dictionaries are made of all texts. Without both labels, or without
    typical wording, every text gets the share of toxic ones."""

    # Matches near the end of a dictionary cost least, so frequent words come last.
    def content(words: list[str]) -> bytes:
        return f" {' '.join(reversed(words))}{TAIL}".encode()

    def dictionaries(rows: list[tuple[str, int]]) -> tuple[bytes, bytes] | None:
        words, common = toxic_wording([t for t, y in rows if y], [t for t, y in rows if not y])
        return (content(words[:toxic_words]), content(common[:ordinary_words])) if words else None

    rows = list(zip(texts, toxic))
    halves = rows[::2], rows[1::2]
    crossed = [(dictionaries(made), held) for made, held in (halves, halves[::-1])]
    final = dictionaries(rows)
    if final is None or None in (d for d, _ in crossed):
        share = float(np.clip(np.mean(toxic) if rows else 0, 1e-6, 1 - 1e-6))
        return ToxicityModel(b"", b"", 1, 0.0, 0.0, math.log(share / (1 - share)))
    savings, label = [], []
    for made, held in crossed:
        windows = WindowSavings(*made)
        savings += [windows.savings(text) for text, _ in held]
        label += [y for _, y in held]
    curves = []
    for least in SAVINGS:
        loss, weights = fit_curve(np.array([evidence(s, least) for s in savings]), np.array(label, float))
        curves.append((loss, least, weights))
    _, least, weights = min(curves)
    return ToxicityModel(*final, least, *weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with a score (0 to 1, higher: likelier toxic) of each whole text, in the column ``name``.

    Null and empty texts have no hits and get the score of a text without any.
    Repeated rows get equal scores; an existing column of that name is replaced.
    """

    weights = np.array([model.slope, model.length_slope, model.offset])

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        windows = held(WindowSavings, model.toxic, model.ordinary)
        for batch in batches:
            found = np.array([evidence(windows.savings(t) if t and model.toxic else [], model.saving) for t in batch])
            yield pd.Series(1 / (1 + np.exp(-found.reshape(-1, 3) @ weights)), dtype="float64")

    return docs.withColumn(name, score(F.col(text)))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, key: str = "doc_id",
                    text: str = "text", usable: str = "true") -> DataFrame:
    """``text, label`` of about ``rows`` labelled documents, chosen by a hash of their key.

    Rows with a null label or text, and labels whose key fails the SQL condition
    ``usable``, are left out. The number of rows is bounded by twice ``rows``.
    """
    known = labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("label")).where(
        F.col("label").isNotNull() & F.expr(usable.replace(key, "_key")))
    share = min(1.0, rows / max(known.count(), 1))
    chosen = known.where(F.abs(F.xxhash64("_key") % 1_000_000) < math.ceil(share * 1_000_000)).limit(2 * rows)
    return (docs.select(F.col(key).alias("_key"), F.col(text).alias("text")).where(F.col("text").isNotNull())
            .join(F.broadcast(chosen), "_key").orderBy("_key").select("text", "label"))
