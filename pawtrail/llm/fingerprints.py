"""Fixed-size fingerprints of texts by one-permutation MinHash, in SQL functions alone.

Every shingle of five words is hashed once. The top bits of a hash name its bin
and each bin keeps its smallest hash. An empty bin takes the value of another
one, found by hashed probes that are the same for every text (optimal
densification), so any two fingerprints can be compared bin by bin. Of each
value only the low four bits are stored, as one hex digit; ``likeness`` corrects
for the sixteenth of all bins that agree by chance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawtrail.llm.components import written

BIN_BITS = 8
BINS = 1 << BIN_BITS
LARGEST = (1 << (64 - BIN_BITS)) - 1
WORDS = 5
# Hashed probes before the remaining bins are tried in the order of their hashes.
PROBES = 12


def _given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column, words: int = WORDS) -> Column:
    """The fingerprint of a text, 256 hex digits.

    Words are what white space separates, in lower case. A text of fewer than
    ``words`` words is one shingle; null, empty and blank texts share the empty one.
    """
    taken = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), "")

    def in_bin(value: Column) -> Column:
        return F.shiftrightunsigned(value, 64 - BIN_BITS)

    # The largest hash that each bin can have stands for an empty bin.
    unset = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.shiftleft(b.cast("long"), 64 - BIN_BITS).bitwiseOR(F.lit(LARGEST)))

    def is_set(value: Column) -> Column:
        return value.bitwiseAND(F.lit(LARGEST)) != LARGEST

    def shingles(word: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(word) - (words - 1), F.lit(1)))
        return F.sort_array(F.concat(F.transform(starts, lambda i: F.xxhash64(F.slice(word, i, words))), unset))

    def bins(hashes: Column) -> Column:
        """The smallest hash of each bin: in order, the first after those of another bin."""
        return F.filter(hashes, lambda h, i: (i == 0) | (in_bin(h) != in_bin(F.get(hashes, i - 1))))

    def digit(own: Column, place: Column, values: Column) -> Column:
        probes = [F.get(values, F.pmod(F.xxhash64(place, F.lit(k)), F.lit(BINS)).cast("int")) for k in range(PROBES)]
        rest = F.array_min(F.transform(F.filter(values, is_set), lambda v: F.struct(F.xxhash64(place, in_bin(v)), v.alias("value"))))
        value = F.coalesce(*(F.when(is_set(v), v) for v in (own, *probes)), rest["value"])
        # Hashed with its place, so that bins with one value agree by chance one by one.
        return F.hex(F.xxhash64(value, place).bitwiseAND(F.lit(15)))

    hashes = _given(F.transform(taken, lambda w: F.xxhash64(w)), shingles)
    digits = _given(_given(hashes, bins), lambda values: F.transform(values, lambda own, place: digit(own, place, values)))
    return F.lower(F.array_join(digits, ""))


def likeness(one: str, other: str) -> Column:
    """Estimated share of common shingles (0 to 1) of two fingerprint columns; null if one is null.

    With 256 bins the standard error is at most 0.035.
    """
    differing = F.lit(0)
    for start in range(1, BINS + 1, 16):
        a, b = (F.conv(F.substring(c, start, 16), 16, -10).cast("long") for c in (one, other))
        bits = a.bitwiseXOR(b)
        bits = bits.bitwiseOR(F.shiftright(bits, 1))
        bits = bits.bitwiseOR(F.shiftright(bits, 2))
        differing += F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))
    # Different values agree in their low four bits with a chance of 1 in 16.
    return F.greatest(F.lit(0.0), 1 - differing / F.lit(BINS * 15 / 16))


def compare_edits(docs: DataFrame) -> DataFrame:
    """How fingerprints tell an edited text and an unrelated one from each text of ``docs``.

    In the edited text the last third is replaced by the beginning of the next
    document's text, in descending order of ``doc_id``; the first follows the last.
    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next`` for each row, whatever other columns there are. A null
    text counts as empty, a null ``doc_id`` comes last, rows that share a ``doc_id``
    follow each other by digest, and repeated rows share one place.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), text))
    order = [F.desc_nulls_last("doc_id"), F.asc("_key")]
    places = written(
        docs.select("doc_id", key.alias("_key"), F.length(text).alias("n_chars")).distinct()
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("_at", F.monotonically_increasing_id()), "order")
    # One row for each written partition: where it ends, and where the next one begins.
    ends = places.groupBy(F.shiftright("_at", 33).alias("_part")).agg(F.min("_at").alias("first"), F.max("_at").alias("_at"))
    ends = ends.select("_at", F.expr("""coalesce(lead(first) over (order by _part),
        first(first) over (order by _part rows between unbounded preceding and unbounded following)) as _first"""))
    followed = places.join(F.broadcast(ends), "_at", "left").select(
        "doc_id", "n_chars", F.col("_key").alias("_of"), F.coalesce("_first", F.col("_at") + 1).alias("_at"))
    wanted = followed.join(places.select("_at", "_key"), "_at").drop("_at")

    # Both joins read these columns by this key, so the texts are shuffled once.
    signed = docs.select(key.alias("_key"), text.alias("text"), fingerprint(text).alias("fingerprint"))
    heads = (signed.join(wanted, "_key")
             .select("doc_id", "n_chars", "_of", F.expr("left(text, n_chars div 3)").alias("_head"), F.col("fingerprint").alias("_next"))
             .dropDuplicates(["_of"]).withColumnRenamed("_of", "_key"))
    edited = signed.join(heads, "_key").withColumn("_edited", F.concat(F.expr("left(text, n_chars - n_chars div 3)"), "_head"))
    return edited.withColumn("edited_fingerprint", fingerprint(F.col("_edited"))).select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"), F.sha2("_edited", 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"), likeness("fingerprint", "_next").alias("near_next"))
