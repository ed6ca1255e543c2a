"""Fill-in-the-middle examples: texts cut at two random units and put into another order.

A text is a row of units: code points, or what a pattern matches (words, lines).  An
indexable skip list over them finds where the unit of any rank starts: every lane
carries how many units and how many code points each of its steps passes, and the
search descends from the widest steps to single units.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_STRIDE = 16


class UnitLanes:
    """A skip list over the units of a text, given the code points of each; lane k steps over up to 16 ** k units."""

    def __init__(self, code_points: np.ndarray):
        self.lanes = [(np.ones(len(code_points), np.int64), code_points)]
        while len(self.lanes[-1][0]) > _STRIDE:
            towers = np.arange(0, len(self.lanes[-1][0]), _STRIDE)
            self.lanes.append(tuple(np.add.reduceat(widths, towers) for widths in self.lanes[-1]))

    def code_points_before(self, rank: int) -> int:
        """Code points of the first ``rank`` units."""
        step = units = passed = 0
        for unit_width, code_point_width in reversed(self.lanes):
            step *= _STRIDE
            while step < len(unit_width) and units + unit_width[step] <= rank:
                units += unit_width[step]
                passed += code_point_width[step]
                step += 1
        return int(passed)


def unit_lengths(text: str, unit: str | None = None) -> np.ndarray:
    """Code points of each unit of a text, matched from left to right; what ``unit`` doesn't match is units of one code point."""
    if unit is None:
        return np.ones(len(text), np.int64)
    return np.array([len(x[0]) for x in re.finditer(f"(?:{unit})|.", text, re.DOTALL) if x[0]], np.int64)


def _cuts(unit: str | None):
    def of(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
        units, first, second = [], [], []
        for text, *draws in zip(texts, one.to_pylist(), other.to_pylist()):
            lengths = unit_lengths(text.as_py(), unit)
            lanes, ranks = UnitLanes(lengths), sorted(x % (len(lengths) + 1) for x in draws)
            units.append(len(lengths))
            first.append(lanes.code_points_before(ranks[0]))
            second.append(lanes.code_points_before(ranks[1]))
        columns = [pa.array(x, pa.int64()) for x in (units, first, second)]
        return pa.StructArray.from_arrays(columns, ["units", "first", "second"])

    return F.arrow_udf(of, "units bigint, first bigint, second bigint")


def fill_in_middle(
    docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20, unit: str | None = None
) -> DataFrame:
    """One training example of each text: ``doc_id``, ``units``, ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    Form ``psm`` gives prefix, suffix, middle, each after its marker; ``spm`` starts with the
    suffix.  ``plain`` texts stay as they are: a share of all, empty and null texts (null
    counts as empty), and texts that spell out a marker, so that ``restored`` always finds
    the text again.  Cuts and form depend on the seed and ``doc_id`` alone; repeated rows give
    equal examples.  ``unit`` is a regular expression; without it every code point is a unit.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint").alias(f"draw{i + 1}") for i in range(4)]
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *draws)
    rows = rows.select("*", _cuts(unit)("text", "draw1", "draw2").alias("cut"))

    text = F.col("text")
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    plain = (text == "") | marked | (F.col("draw3") % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(F.col("draw4") % 100 < suffix_first_percent, "spm").otherwise("psm")
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring(text, F.lit(1), first))
    middle = F.concat(F.lit(MIDDLE), F.substring(text, first + 1, second - first))
    suffix = F.concat(F.lit(SUFFIX), F.substring(text, second + 1, F.length(text)))
    output = F.when(F.col("form") == "plain", text).when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
    cut = F.col("form") != "plain"
    return rows.withColumn("form", form).select(
        "doc_id",
        "cut.units",
        "form",
        F.when(cut, F.col("cut.first")).alias("prefix_chars"),
        F.when(cut, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"),
        output.otherwise(F.concat(suffix, prefix, middle)).alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    head, middle = F.split_part(output, F.lit(MIDDLE), F.lit(1)), F.split_part(output, F.lit(MIDDLE), F.lit(2))
    apart = F.when(form == "psm", F.lit(SUFFIX)).otherwise(F.lit(PREFIX))
    one, other = F.split_part(head, apart, F.lit(1)), F.split_part(head, apart, F.lit(2))
    one = F.substring(one, F.lit(len(PREFIX) + 1), F.length(one))
    return F.when(form == "plain", output).when(form == "psm", F.concat(one, middle, other)).otherwise(F.concat(other, middle, one))
