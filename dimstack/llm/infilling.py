"""Rearrange documents so that a model learns to fill in a missing middle.

A document is cut at two places between its tokens (runs of ASCII letters, or
single other characters) into prefix, middle and suffix, which are put in an
order that has the middle last.  The id decides cuts and form, so a rerun
gives the same result.
"""

from __future__ import annotations

import regex
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Possessive, since a token never has to be given back: no room is needed to track back.
_TOKENS = regex.compile(r"([A-Za-z]++|[^A-Za-z])*+")


def cut_places(text: str, first: int, second: int) -> tuple[int, int, int]:
    """Number of tokens n, and the character places after ``first % (n + 1)``
    and ``second % (n + 1)`` tokens, the smaller first.

    One match of the whole text keeps the end of every repetition.
    """
    ends = _TOKENS.fullmatch(text).ends(1)
    low, high = sorted((first % (len(ends) + 1), second % (len(ends) + 1)))
    return len(ends), ends[low - 1] if low else 0, ends[high - 1] if high else 0


def _cuts(texts: pa.Array, firsts: pa.Array, seconds: pa.Array) -> pa.Array:
    found = [cut_places(t.as_py(), a.as_py(), b.as_py()) for t, a, b in zip(texts, firsts, seconds, strict=True)]
    columns = zip(*found, strict=True) if found else ([], [], [])
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n", "low", "high"])


def restored(output: Column, form: Column) -> Column:
    """The exact text that ``output`` was made from."""
    parts = F.split(output, "<[PSM]>", -1)
    one, two, three = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return (
        F.when(form == "psm", F.concat(one, three, two))
        .when(form == "spm", F.concat(two, three, one))
        .otherwise(output)
    )


def fill_in_middle(
    docs: DataFrame,
    seed: int = 1,
    moved_percent: int = 90,
    suffix_first_percent: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``n`` tokens, ``form``, ``output``, ``prefix_chars`` and ``middle_chars`` of every document.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first, for
    ``suffix_first_percent`` of those rearranged) or ``plain``: the text
    unchanged and the two lengths null.  Plain are ``100 - moved_percent`` in
    a hundred documents, and all that are empty or hold a marker themselves.
    A null text counts as empty, and a null id as an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    number = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    plain = (text == "") | text.rlike("<[PSM]>") | (number(2) % 100 >= moved_percent)
    form = F.when(plain, "plain").when(number(3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    rows = docs.select(F.col(id_col), text.alias("_text"), form.alias("form"), number(0).alias("_h1"), number(1).alias("_h2"))
    cuts = F.arrow_udf(_cuts, "n long, low long, high long")
    rows = rows.withColumn("_cuts", cuts("_text", "_h1", "_h2"))
    low, high = F.col("_cuts.low").cast("int"), F.col("_cuts.high").cast("int")
    prefix = F.substring("_text", F.lit(1), low)
    middle = F.substring("_text", low + 1, high - low)
    suffix = F.substring("_text", high + 1, F.length("_text"))
    output = (
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.col("_text"))
    )
    moved = F.col("form") != "plain"
    return rows.select(
        id_col,
        F.col("_cuts.n").alias("n"),
        "form",
        F.when(moved, F.col("_cuts.low")).alias("prefix_chars"),
        F.when(moved, F.col("_cuts.high") - F.col("_cuts.low")).alias("middle_chars"),
        output.alias("output"),
    )
