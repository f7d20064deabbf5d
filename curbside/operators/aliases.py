"""Official names behind misspelled ones, by an edit-distance join.

Two names at most two edits apart become equal once at most two characters are taken
out of each. So every name is filed under what is left of it after up to two deletions, and only
names that meet there are compared. No name is compared with all names of its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2


def shortened(name: Column) -> Column:
    """``name`` and all texts that are left after one or two deletions; their number grows with the square of its length."""
    cut = lambda text: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))),
        lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    once = F.array_distinct(cut(name))
    return F.array_distinct(F.concat(F.array(name), once, F.flatten(F.transform(once, cut))))


def _filed(names: DataFrame, group: str, name: str) -> DataFrame:
    digits = F.regexp_replace(name, "[^0-9]", "")
    # The hash only brings candidates together; they are compared in full later.
    places = F.transform(shortened(F.col(name)), lambda text: F.xxhash64(F.col(group), digits, text))
    return names.select(group, name, digits.alias("_digits"), F.explode(F.array_distinct(places)).alias("_place"))


def suggest_names(misspelled: DataFrame, known: DataFrame, group: str, name: str) -> DataFrame:
    """The one known name nearest to each misspelled one, at most two edits away.

    Both frames hold distinct rows (``group``, ``name``). A candidate is of the same group and
    has the same digits in the same order. An edit inserts, deletes or replaces one
    character. Without a candidate, or with several equally near, a name gets no row.
    Columns: ``group``, ``name``, suggested_name, edits.
    """
    longest = known.agg(F.max(F.length(name))).first()[0] or 0
    wrong = _filed(misspelled.where(F.length(name) <= longest + MAX_EDITS), group, name)
    right = _filed(known, group, name).withColumnsRenamed({group: "_group", name: "suggested_name", "_digits": "_own"})
    same = (wrong["_place"] == right["_place"]) & (wrong[group] == right["_group"]) & (wrong["_digits"] == right["_own"])
    pairs = wrong.join(right, same).select(group, name, "suggested_name").distinct()
    edits = F.levenshtein(name, "suggested_name", MAX_EDITS)
    near = pairs.withColumn("edits", edits).where(F.col("edits").between(1, MAX_EDITS))
    per_distance = near.groupBy(group, name, "edits").agg(F.count(F.lit(1)).alias("n"), F.min("suggested_name").alias("suggested_name"))
    best = per_distance.groupBy(group, name).agg(F.min(F.struct("edits", "n", "suggested_name")).alias("best"))
    return best.where("best.n = 1").select(group, name, "best.suggested_name", "best.edits")
