"""Text expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_words(line: Column | str) -> Column:
    """Split a line on single spaces the way Java's ``String.split(" ")`` does.

    Trailing spaces are removed first (U+0020 only) and leading or inner empty tokens are kept. A line of
    spaces only gives no token; an empty line gives one empty token.
    """
    line = F.col(line) if isinstance(line, str) else line
    trimmed = F.rtrim(line)
    return (F.when((trimmed == "") & (line != ""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))
