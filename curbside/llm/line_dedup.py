"""Delete runs of lines that already stand earlier in the corpus, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.session import new_output


def _least_windows(lines: Column, min_lines: int, min_chars: int) -> Column:
    """All shortest runs with ``min_lines`` lines or ``min_chars`` characters, each one as ``start * (min_lines + 1) + length``.

    One begins and one ends at every line, where the text is long enough. Together they cover every longer run.
    """

    def length(i: Column, step: int) -> Column:
        chars, found = F.lit(0), F.lit(min_lines)
        sums = []
        for n in range(min_lines - 1):
            at = i + step * n
            chars = chars + F.when(at >= 0, F.get(lines, at)["chars"])
            sums.append(chars)
        for n in range(min_lines - 1, 0, -1):
            found = F.when(sums[n - 1] >= min_chars, F.lit(n)).otherwise(found)
        return found

    key = lambda start, n: start.cast("long") * (min_lines + 1) + n
    begun = F.transform(lines, lambda _, i: key(i, length(i, 1)))
    ended = F.transform(lines, lambda _, i: key(i + 1 - length(i, -1), length(i, -1)))
    fits = lambda k: (k >= 0) & (F.floor(k / (min_lines + 1)) + k % (min_lines + 1) <= F.size(lines))
    return F.filter(F.array_union(begun, ended), fits)


def drop_repeated_lines(docs: DataFrame, min_lines: int = 3, min_chars: int = 30) -> DataFrame:
    """``docs`` without the later copies of line runs, plus ``removed_lines``.

    Lines end at line feeds. A line goes if it lies in a run of lines that also starts
    earlier (in a document with a smaller id, or higher up in the same one) and that has
    ``min_lines`` lines or, without line feeds, ``min_chars`` characters: a single long line is
    enough, while a short one stays unless its surroundings are repeated too.
    Runs are judged on the input, not on what is left.
    ``removed_lines`` lists the maximal runs that went, as ``start`` and ``end`` (exclusive).

    Every run that counts is covered by the shortest ones that count, and these have
    ``min_lines`` lines at most. So only these get a name, a hash of their lines, and are grouped by it.

    A null text stays null. Null ids come first; rows that share an id count as one
    document and lose the same line numbers. All columns are kept;
    a column named ``removed_lines`` is replaced.
    """
    spark = docs.sparkSession
    lines = F.transform(
        F.split("text", "\n", -1),
        lambda line: F.struct(F.xxhash64(line).alias("x"), F.xxhash64(F.lit("y"), line).alias("y"), F.length(line).alias("chars")),
    )

    def window(key: Column) -> Column:
        start, n = F.floor(key / (min_lines + 1)).cast("int"), (key % (min_lines + 1)).cast("int")
        own = F.slice("lines", start + 1, n)
        name = F.struct(F.xxhash64(own).alias("x"), F.xxhash64(F.lit("y"), own).alias("y"))
        return F.struct(start.alias("line"), (start + n).alias("end"), name.alias("name"))

    rows = docs.select("doc_id", lines.alias("lines"))
    windows = F.transform(_least_windows(F.col("lines"), min_lines, min_chars), window)
    starts = rows.select("doc_id", F.explode(windows).alias("w")).select("doc_id", "w.*")

    # The repeated windows are stored, so that the join below reads two plain inputs and can split a frequent name.
    path = new_output(spark, "line-runs")
    first = F.min(F.struct("doc_id", "line")).alias("first")
    starts.groupBy("name").agg(first, F.count("*").alias("n")).where("n > 1").drop("n").write.parquet(path)
    repeated = spark.read.parquet(path)
    later = starts.join(repeated, "name").where(~F.struct("doc_id", "line").eqNullSafe(F.col("first")))

    # Every step takes time in proportion to the number of lines, however many of them repeat.
    found = later.groupBy("doc_id").agg(F.collect_set(F.struct("line", "end")).alias("found"))
    numbers = F.flatten(F.transform("found", lambda w: F.sequence(w["line"], w["end"] - 1)))
    found = found.select(F.col("doc_id").alias("_id"), F.sort_array(F.array_distinct(numbers)).alias("_gone"))
    after = F.transform("_gone", lambda i: i + 1)
    runs = F.arrays_zip(F.array_except("_gone", after).alias("start"), F.array_except(after, "_gone").alias("end"))

    def left(lines: Column) -> Column:
        stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_gone")
        return F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n")

    # As the argument of a function, the text is split once and not for every line.
    kept = F.get(F.transform(F.array(F.split("text", "\n", -1)), left), 0)
    none = F.expr("CAST(array() AS array<struct<start: int, end: int>>)")
    joined = docs.drop("removed_lines").join(found, F.col("doc_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    return (
        joined.withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept))
        .withColumn("removed_lines", F.coalesce(runs, none))
        .drop("_gone")
    )
