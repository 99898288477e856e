"""Line and word counts over text lines.

Words are maximal runs of characters other than space, tab, line feed,
carriage return and form feed.  Case, punctuation and Unicode are kept as
they are, so the no-break space U+00A0 belongs to a word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The characters that separate words.
WORD_SEPARATORS = r"[ \t\n\r\f]+"


def words(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """One row per word occurrence: ``word``."""
    tokens = F.explode(F.split(F.col(value_col), WORD_SEPARATORS, -1)).alias("word")
    return lines.select(tokens).where(F.col("word") != F.lit(""))


def word_count(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """``word, count`` over all lines; partial counts combine per task before the shuffle."""
    return words(lines, value_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def line_count(lines: DataFrame, file_col: str = "file_name") -> DataFrame:
    """``file_name, lines``: rows per file, empty lines included."""
    return lines.groupBy(file_col).agg(F.count(F.lit(1)).alias("lines"))


def preview_rows(df: DataFrame, order_col: str, n: int = 5) -> DataFrame:
    """The ``n`` rows first in ``order_col`` order (a per-task top-n, then a merge)."""
    return df.orderBy(order_col).limit(n)
