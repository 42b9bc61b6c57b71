"""JSON request bodies to tensors, with built-in Spark expressions only.

A body is valid JSON text holding one object (surrounding white space allowed,
``NaN`` and ``Infinity`` are numbers, extra keys ignored) whose ``data`` is a
rectangular array of numbers. Parsing runs in the JVM:

* the whole body must be one element of an array, which checks every token, and one
  field of a larger object whose last field shows that the body ended where it
  should; no text that is not exactly one JSON object passes both;
* ``data`` is read as its compact JSON text, so its leading brackets give the
  rank and any token other than a number, bracket or comma marks a leaf that is
  not a number;
* the text is parsed again as a nested double array of that rank, and the
  sizes of every level are compared to detect ragged lists; arrays deeper than
  any service takes are compared as text.

The error kinds, the first that applies: ``malformed``, ``no_data``,
``not_numeric``, ``ragged``, then the service rules add ``wrong_rank`` and
``wrong_shape``. Values are flattened row-major as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MALFORMED, NO_DATA, NOT_NUMERIC, RAGGED = "malformed", "no_data", "not_numeric", "ragged"
WRONG_RANK, WRONG_SHAPE = "wrong_rank", "wrong_shape"

# A number as the JSON writer renders it (non-finite numbers come out quoted),
# or array punctuation. Anything left after removing these is not a number.
_NUMERIC_TOKENS = r'"(NaN|Infinity|-Infinity)"|-?[0-9][0-9.eE+-]*|[\[\],]'
MAX_RANK = 4
# Quoted, these are texts; the JSON writer would render the bare numbers alike.
_QUOTED_NUMBERS = r'"(NaN|[+-]?Infinity)"'
# The JSON parser takes no bare NaN or Infinity; inside a text the change does no harm.
_BARE_NUMBERS = r"(?<=[\[,:\s])(?:NaN|-?Infinity)(?=[\s,\]}])"
_STRICT = {"allowSingleQuotes": "false"}


def _nested(rank: int) -> str:
    return "array<" * rank + "double" + ">" * rank


def _level_sizes(arr: Column, rank: int) -> list[Column]:
    """Per level below the top, the sizes of all lists at that level, flattened.

    Lambdas use only their own variable, so an optimizer that inlines ``arr``
    still evaluates it once per row, never once per element.
    """
    out = []
    level = arr
    for _ in range(1, rank):
        out.append(F.transform(level, lambda sub: F.size(sub)))
        level = F.flatten(level)
    return out


def _rank_shape(arr: Column, rank: int) -> tuple[Column, Column, Column]:
    """Shape, rectangularity and flattened values of a parsed array of ``rank``.

    A level is rectangular when all of its lists have one size; the shape
    takes that size, or 0 below an empty level.
    """
    sizes = _level_sizes(arr, rank)
    shape = [F.size(arr)] + [F.coalesce(F.array_max(s), F.lit(0)) for s in sizes]
    rect = F.lit(True)
    for s in sizes:
        rect = rect & F.coalesce(F.array_max(s) == F.array_min(s), F.lit(True))
    values = arr
    for _ in range(rank - 1):
        values = F.flatten(values)
    return F.array(*shape).cast("array<int>"), rect, values


def _is_rectangular_text(text: Column, depth: Column) -> Column:
    """Whether a numeric array of any depth, given as JSON text, is rectangular.

    Step by step all innermost lists that equal the first one become a number.
    Only a rectangular array ends as one number; a number beside a list shows
    that depths differ.
    """
    numbers = F.regexp_replace(text, r"[^\[\],]+", "0")
    merged = F.aggregate(
        F.sequence(F.lit(1), depth), numbers,
        lambda left, _: F.when(left.rlike(r"0,\[|\],0"), F.lit("ragged")).otherwise(
            F.replace(left, F.regexp_extract(left, r"\[[0,]*\]", 0), F.lit("0"))))
    return merged == "0"


def _is_text(body: Column) -> Column:
    """Whether ``data`` is a JSON string. The string ``"[1]"`` and the list ``[1]`` read
    alike as text, so bodies that may hold a string are parsed once more by type."""
    as_list, as_number = (F.from_json(body, f"body STRUCT<data: {kind}>", _STRICT)["body"]["data"]
                          for kind in ("ARRAY<STRING>", "DOUBLE"))
    return body.rlike(r'"data"\s*:\s*"') & as_list.isNull() & as_number.isNull()


def _is_one_value(payload: Column) -> Column:
    """Whether the text in brackets is an array of one element; text that closes the array early may pass."""
    elements = F.json_array_length(F.concat(F.lit("["), F.regexp_replace(payload, _BARE_NUMBERS, "0"), F.lit("]")))
    return F.coalesce(elements == 1, F.lit(False))


def with_tensor(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``t_rank, t_shape, t_values, t_kind, t_empty`` parsed from ``payload``.

    ``t_kind`` is null when the body holds a rectangular numeric array of rank
    1 to 4; otherwise it names the first problem found and shape and values
    are null. A scalar number has rank 0; deeper arrays report their rank only.

    Each parse is its own projection step and every parsed column is used more
    than once by the next step, so Catalyst keeps one evaluation per row
    instead of inlining it into each use (or into a per-element lambda).
    """
    df = df.withColumn("_body", F.concat(
        F.lit('{"body":'), F.regexp_replace(F.col(payload), _QUOTED_NUMBERS, '"text"'), F.lit(',"body ended":true}')))
    df = df.withColumn("_obj", F.from_json("_body", "body STRUCT<data: STRING>, `body ended` BOOLEAN", _STRICT))
    df = df.withColumn("_text", F.col("_obj.body.data")).withColumn(
        "_bad", F.col("_obj.body").isNull() | F.col("_obj.body ended").isNull() | ~_is_one_value(F.col(payload)))
    text = F.col("_text")
    depth = F.length(F.regexp_extract(text, r"^\[*", 0))
    df = df.withColumn("_depth", depth).withColumn(
        "_other", (text == "") | (F.length(F.regexp_replace(text, _NUMERIC_TOKENS, "")) > 0) | _is_text(F.col("_body")))
    for rank in range(1, MAX_RANK + 1):
        df = df.withColumn(f"_p{rank}", F.when(F.col("_depth") == rank, F.from_json(text, _nested(rank))))

    depth = F.col("_depth")
    shape = F.lit(None).cast("array<int>")
    rect = F.lit(False)
    values = F.lit(None).cast("array<double>")
    for rank in range(1, MAX_RANK + 1):
        parsed = F.col(f"_p{rank}")
        s, r, v = _rank_shape(parsed, rank)
        hit = depth == rank
        shape = F.when(hit, s).otherwise(shape)
        rect = F.when(hit, parsed.isNotNull() & r).otherwise(rect)
        values = F.when(hit, v).otherwise(values)

    kind = (F.when(F.col("_bad"), F.lit(MALFORMED))
            .when(text.isNull(), F.lit(NO_DATA))
            .when(F.col("_other"), F.lit(NOT_NUMERIC))
            .when((depth >= 1) & (depth <= MAX_RANK) & ~rect, F.lit(RAGGED))
            .when((depth > MAX_RANK) & ~_is_rectangular_text(text, depth), F.lit(RAGGED)))
    in_range = kind.isNull() & (depth >= 1) & (depth <= MAX_RANK)
    df = df.select("*", F.when(kind.isNull(), depth).alias("t_rank"),
                   F.when(in_range, shape).alias("t_shape"),
                   F.when(in_range, values).alias("t_values"),
                   kind.alias("t_kind"))
    return df.drop("_body", "_obj", "_text", "_bad", "_depth", "_other", *[f"_p{r}" for r in range(1, MAX_RANK + 1)])


def single_image_kind(channels: int = 3, height: int = 16, width: int = 16) -> Column:
    """Error kind under the single-image rules: rank 3 ``[H][W][C]`` or rank 2 grey.

    The model needs ``C x H x W = channels x height x width``; grey has C = 1.
    """
    rank = F.col("t_rank")
    shape = F.col("t_shape")
    good3 = (rank == 3) & (shape == F.array(F.lit(height), F.lit(width), F.lit(channels)))
    good2 = (rank == 2) & F.lit(channels == 1) & (shape == F.array(F.lit(height), F.lit(width)))
    return (F.when(F.col("t_kind").isNotNull(), F.col("t_kind"))
            .when(~rank.isin(2, 3), F.lit(WRONG_RANK))
            .when(~(good3 | good2), F.lit(WRONG_SHAPE)))


def batch_kind(channels: int = 3, height: int = 16, width: int = 16) -> Column:
    """Error kind under the batch rules: rank 4 ``[N][H][W][C]`` with N >= 1.

    An empty list is a level of size 0, so ``[]`` has rank 1.
    """
    rank = F.col("t_rank")
    shape = F.col("t_shape")
    good = (rank == 4) & (F.slice(shape, 2, 3) == F.array(F.lit(height), F.lit(width), F.lit(channels))) \
        & (F.get(shape, 0) >= 1)
    return (F.when(F.col("t_kind").isNotNull(), F.col("t_kind"))
            .when(rank != 4, F.lit(WRONG_RANK))
            .when(~good, F.lit(WRONG_SHAPE)))


def hwc_to_chw(values: Column, shape: Column) -> Column:
    """Reorder a flat ``[H][W][C]`` image channels first: ``(c, y, x)`` from ``(y, x, c)``.

    The length comes from ``values`` itself, so the array is referenced
    outside the lambda as well and is never re-evaluated per element.
    """
    hw = F.get(shape, 0) * F.get(shape, 1)
    c = F.get(shape, 2)
    # For no values the sequence would count down from 0 to -1.
    places = F.slice(F.sequence(F.lit(0), F.size(values)), F.lit(1), F.size(values))
    return F.transform(places, lambda i: F.get(values, (i % hw) * c + F.floor(i / hw).cast("int")))


def channels_first() -> tuple[Column, Column]:
    """Shape ``[C, H, W]`` and values of a decoded rank-2 or rank-3 image."""
    shape, values = F.col("t_shape"), F.col("t_values")
    rank2 = F.col("t_rank") == 2
    chw_shape = F.when(rank2, F.array(F.lit(1), F.get(shape, 0), F.get(shape, 1))) \
        .otherwise(F.array(F.get(shape, 2), F.get(shape, 0), F.get(shape, 1)))
    chw_values = F.when(rank2, values).otherwise(hwc_to_chw(values, shape))
    return chw_shape, chw_values


def argmax(values: Column) -> Column:
    """Zero-based position of the largest value; the first wins; NaN counts largest.

    ``array_position`` never matches NaN, so the first NaN is located through
    a boolean mask instead.
    """
    first_nan = F.array_position(F.transform(values, lambda x: F.isnan(x)), True)
    best = F.when(first_nan > 0, first_nan).otherwise(F.array_position(values, F.array_max(values)))
    return (best.cast("int") - 1)


# Names of the class ids the model predicts, in id order.
CLASS_NAMES = ["Cat", "Dog"]


def class_name(class_id: Column, names: list[str] = CLASS_NAMES) -> Column:
    """Name of a class id; any other id or null has no name."""
    return F.get(F.array(*[F.lit(n) for n in names]), class_id)
