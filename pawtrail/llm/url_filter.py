"""URL filter: host and path rules first, then a weighted vocabulary.

Rules and url parts are plain column expressions. Where no rule fits, an
Aho-Corasick automaton finds all vocabulary terms of the url in one pass; terms
count only between characters that are neither letters nor digits. One strict
term, or several distinct soft ones, blocks a url.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TERMS = Path(__file__).with_name("url_terms.txt")


def read_terms(path: str | Path = TERMS) -> dict[str, bool]:
    """Each term of a vocabulary file, and whether it is strict.

    Terms are split by white space below the headings ``[strict]`` and ``[soft]``;
    lines that start with ``#`` are notes. A term under both headings is strict.
    """
    terms: dict[str, bool] = {}
    strict = False
    for line in Path(path).read_text(encoding="utf-8").splitlines():
        if line.strip() in ("[strict]", "[soft]"):
            strict = line.strip() == "[strict]"
        elif not line.startswith("#"):
            for term in line.lower().split():
                terms[term] = terms.get(term, False) or strict
    return terms


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path; both empty without ``://`` or for null."""
    pattern = r"(?s)://([^/?#]*)([^?#]*)"
    whole = F.coalesce(url, F.lit(""))
    return (F.translate(F.regexp_extract(whole, pattern, 1), ascii_uppercase, ascii_lowercase),
            F.regexp_extract(whole, pattern, 2))


def count_terms(automaton: ahocorasick.Automaton, url: str) -> tuple[int, int]:
    """Number of distinct strict and soft terms that stand alone in a url."""
    found = set()
    for last, (term, strict) in automaton.iter(url):
        first = last - len(term) + 1
        if not (first and url[first - 1].isalnum()) and not url[last + 1:last + 2].isalnum():
            found.add((term, strict))
    strict = sum(s for _, s in found)
    return strict, len(found) - strict


def filter_urls(pages: DataFrame, blocked: Sequence[str] = (), allowed: Sequence[str] = (), url: str = "url",
                terms: dict[str, bool] | None = None, soft_limit: int = 2) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``strict_hits``, ``soft_hits`` and ``verdict``.

    A rule such as ``example.net/en/`` fits its host and all subdomains if the
    url's path starts with the rule's; the longest fitting rule decides and is
    named in ``rule``. Else ``rule`` is null and the vocabulary decides. A null
    or empty url has no hits and is allowed. Repeated rows are judged alike;
    existing columns of these names are replaced. ``terms`` tells for each term of
    the vocabulary whether it is strict (by default, those of ``url_terms.txt``).
    """
    known = read_terms() if terms is None else terms

    @F.pandas_udf("strict_hits int, soft_hits int")
    def hits(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = ahocorasick.Automaton()
        for term, strict in known.items():
            automaton.add_word(term, (term, strict))
        automaton.make_automaton()
        for batch in batches:
            yield pd.DataFrame([count_terms(automaton, u.lower()) for u in batch], columns=["strict_hits", "soft_hits"])

    host, path = url_parts(F.col(url))
    judged = pages.withColumns({"host": host, "path": path, "_hits": hits(F.coalesce(F.col(url), F.lit("")))})
    rule, decision = F.lit(None).cast("string"), F.lit(None).cast("string")
    verdicts = {**dict.fromkeys(blocked, "block"), **dict.fromkeys(allowed, "allow")}
    for text in sorted(verdicts, key=len):  # the longest is asked first
        name, slash, start = text.partition("/")
        fits = ((F.col("host") == name) | F.col("host").endswith(f".{name}")) & F.col("path").startswith(slash + start)
        rule = F.when(fits, text).otherwise(rule)
        decision = F.when(fits, verdicts[text]).otherwise(decision)
    by_terms = F.when((F.col("_hits.strict_hits") > 0) | (F.col("_hits.soft_hits") >= soft_limit), "block").otherwise("allow")
    return (judged.withColumns({"rule": rule, "strict_hits": F.col("_hits.strict_hits"), "soft_hits": F.col("_hits.soft_hits"),
                                "verdict": F.coalesce(decision, by_terms)}).drop("_hits"))
