"""Match-quality reports over silver and gold tables.

Each report is one aggregation; shares are computed on the tiny grouped
result, never by a second pass over the facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def located() -> Column:
    """The row was placed on the map (EXACT or FUZZY)."""
    return F.col("match_type").isin("EXACT", "FUZZY")


def officer() -> Column:
    """The ticket was written by an officer, not a camera."""
    return F.col("issuer_type") == "OFFICER"


def pct(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double; 0 when whole is 0."""
    return F.coalesce(F.try_divide(part.cast("double") * 100.0, whole.cast("double")), F.lit(0.0))


def count_where(cond: Column) -> Column:
    return F.count_if(cond).cast("bigint")


def map_ready(gold: DataFrame) -> DataFrame:
    """Officer tickets the cascade placed on the map."""
    return gold.where(officer() & located())


def tier_counts(gold: DataFrame) -> DataFrame:
    """Rows, officer rows and map-ready rows per match tier."""
    return gold.groupBy("match_type").agg(
        F.count(F.lit(1)).alias("tickets"),
        count_where(officer()).alias("officer_tickets"),
        count_where(officer() & located()).alias("map_ready"),
    )


def tier_share(gold: DataFrame) -> DataFrame:
    """Count and percentage per tier among officer tickets."""
    counts = gold.where(officer()).groupBy("match_type").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return counts.select("match_type", "count", pct(F.col("count"), total).alias("percentage"))


def top_counts(df: DataFrame, column: str, k: int, out: str | None = None) -> DataFrame:
    """The ``k`` values of ``column`` with the most rows; ties by value, NULL first."""
    out = out or column
    counts = df.groupBy(F.col(column).alias(out)).agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.desc("count"), F.asc_nulls_first(out)).limit(k)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per value, largest first."""
    return df.groupBy(column).count().orderBy(F.desc("count"), F.asc_nulls_first(column))


def rate_by(gold: DataFrame, key: str) -> DataFrame:
    """Tier counts and located share per ``key``."""
    return gold.groupBy(key).agg(
        F.count(F.lit(1)).alias("tickets"),
        count_where(F.col("match_type") == "EXACT").alias("exact"),
        count_where(F.col("match_type") == "FUZZY").alias("fuzzy"),
        count_where(F.col("match_type") == "NONE").alias("none"),
    ).withColumn("located_pct", pct(F.col("exact") + F.col("fuzzy"), F.col("tickets")))


def located_share_by(gold: DataFrame, key: str) -> DataFrame:
    """Officer tickets, located officer tickets and their share per ``key``."""
    return gold.where(officer()).groupBy(key).agg(
        F.count(F.lit(1)).alias("tickets"),
        count_where(located()).alias("located"),
    ).withColumn("located_pct", pct(F.col("located"), F.col("tickets")))


def issue_day(issue_date: Column) -> Column:
    """The first ten characters of an issue date read as yyyy-MM-dd; NULL if unreadable."""
    return F.try_to_date(F.substring(issue_date, 1, 10), "yyyy-MM-dd")


def daily_located(gold: DataFrame) -> DataFrame:
    """Tickets, located and officer-located tickets per issue day and borough."""
    return (
        gold.withColumn("issue_day", issue_day(F.col("issue_date")))
        .where(F.col("issue_day").isNotNull())
        .groupBy("issue_day", "boro_norm")
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            count_where(located()).alias("located"),
            count_where(located() & officer()).alias("officer_located"),
        )
    )


def hotspots(gold: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` placed addresses with the most map-ready tickets."""
    grouped = map_ready(gold).groupBy("st_name_norm", "h_num_addr", "boro_norm").agg(
        F.count(F.lit(1)).alias("tickets"),
        count_where(F.col("match_type") == "EXACT").alias("exact"),
    )
    return (
        grouped.select(
            "st_name_norm", "h_num_addr", "boro_norm", "tickets",
            (F.col("exact").cast("double") / F.col("tickets").cast("double")).alias("exact_share"),
        )
        .orderBy(F.desc("tickets"), "st_name_norm", "h_num_addr", "boro_norm")
        .limit(k)
    )


def density_grid(gold: DataFrame, cell: float = 0.01) -> DataFrame:
    """Map-ready tickets per grid cell of ``cell`` degrees."""
    return (
        map_ready(gold)
        .select(
            F.floor(F.col("longitude") / F.lit(cell)).cast("int").alias("cell_x"),
            F.floor(F.col("latitude") / F.lit(cell)).cast("int").alias("cell_y"),
        )
        .groupBy("cell_x", "cell_y")
        .agg(F.count(F.lit(1)).alias("tickets"))
    )


def sample_located(gold: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` placed tickets by summons number, then the other columns."""
    cols = ["summons_number", "h_num_norm", "st_name_norm", "boro_norm", "longitude", "latitude", "match_type"]
    return (
        gold.where(located() & F.col("summons_number").isNotNull())
        .select(*cols)
        .orderBy(*[F.asc_nulls_first(c) for c in cols])
        .limit(n)
    )


def match_rate(tickets: DataFrame, matched_flag: str = "matched") -> DataFrame:
    """tickets, matched, failed and match_pct from one row per ticket with a boolean flag."""
    agg = tickets.agg(
        F.count(F.lit(1)).alias("tickets"),
        count_where(F.col(matched_flag)).alias("matched"),
    )
    return agg.select(
        "tickets", "matched",
        (F.col("tickets") - F.col("matched")).alias("failed"),
        pct(F.col("matched"), F.col("tickets")).alias("match_pct"),
    )


def sample_rows(df: DataFrame, columns: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows of ``columns`` in ascending order of those columns: a stable sample."""
    return df.select(*columns).orderBy(*[F.asc_nulls_first(c) for c in columns]).limit(n)


def distinct_sample(df: DataFrame, columns: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` distinct combinations of ``columns`` in ascending order."""
    return sample_rows(df.select(*columns).distinct(), columns, n)
