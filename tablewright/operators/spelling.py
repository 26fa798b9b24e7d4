"""Names that are nearly spelt alike, found by equality joins.

Two names within ``edits`` insertions, deletions and replacements become equal
after deleting at most ``edits`` characters from each. So names are joined on
what is left after such deletions, and only the pairs found are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shortened(name: Column, edits: int) -> Column:
    """``name`` and all that is left of it after up to ``edits`` deletions."""
    found = F.array(name)
    for _ in range(edits):
        found = F.array_distinct(F.flatten(F.transform(found, lambda text: F.concat(
            F.array(text),
            F.transform(F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>")),
                        lambda at: F.concat(F.substring(text, 1, at - 1), F.substring(text, at + 1, F.length(text)))),
        ))))
    return found


def near_names(names: DataFrame, known: DataFrame, edits: int = 2) -> DataFrame:
    """Pairs ``(name, known, distance)`` at most ``edits`` apart, counted in code
    points, from the distinct non-null values of two one-column tables."""
    left = names.toDF("name").filter("name is not null").distinct()
    right = known.toDF("known").filter("known is not null").distinct()
    left = left.withColumn("_left_over", F.explode(shortened(F.col("name"), edits)))
    right = right.withColumn("_left_over", F.explode(shortened(F.col("known"), edits)))
    pairs = left.join(right, "_left_over").select("name", "known").distinct()
    return pairs.withColumn("distance", F.levenshtein("name", "known")).filter(F.col("distance") <= edits)
