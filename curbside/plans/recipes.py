"""Match rates and failure reports of the alternative key recipes.

``basic``: trimmed house, punctuation-free street, borough name.
``compact``: letters-and-digits keys against point-file addresses, no borough.
``stopword``: first house segment, street without type and direction words.
``v6``: the v6 street profile with digits house and the v6 county profile.

Each recipe joins the tickets once against the distinct address keys, so a
key with several points never counts a ticket twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.borough import borough_of_code, county_to_borough
from curbside.functions.geometry import point
from curbside.functions.house import house_key
from curbside.functions.street import street_key
from curbside.operators.joins import broadcast_if_small
from curbside.operators.reports import distinct_sample, match_rate, pct
from curbside.operators.layouts import address_dimension
from curbside.plans.linkage import address_rows, addresses_table, tickets_table
from curbside.sources.tables import read_named


def flag_matches(tickets: DataFrame, address_keys: DataFrame, keys: list[str], bound: int | None = None) -> DataFrame:
    """``tickets`` with a boolean ``matched``: some address has equal ``keys`` (NULL equals nothing).

    ``bound``, the row count of the address table the keys come from, proves
    the distinct keys small enough to broadcast without counting them.
    """
    marks = broadcast_if_small(
        address_keys.select(*[F.col(k).alias(f"_a_{k}") for k in keys]).distinct(), bound=bound
    )
    cond = None
    for k in keys:
        c = tickets[k] == marks[f"_a_{k}"]
        cond = c if cond is None else cond & c
    joined = tickets.join(marks.withColumn("_hit", F.lit(True)), cond, "left")
    return joined.select(*tickets.columns, F.coalesce(F.col("_hit"), F.lit(False)).alias("matched"))


def match_rate_basic(spark: SparkSession, root: str) -> DataFrame:
    """Match rate of trimmed house, punctuation-free street and borough keys."""
    tickets = tickets_table(spark, root).select(
        house_key("house_number", "basic").alias("h"),
        street_key("street_name", "basic").alias("s"),
        county_to_borough("violation_county", "v7").alias("b"),
    )
    addresses = addresses_table(spark, root).select(
        house_key("house_number", "basic").alias("h"),
        street_key("full_street_name", "basic").alias("s"),
        borough_of_code("boroughcode").alias("b"),
    )
    return match_rate(flag_matches(tickets, addresses, ["h", "s", "b"], bound=address_rows(spark, root)))


def match_rate_compact(spark: SparkSession, root: str) -> DataFrame:
    """Match rate of letters-and-digits house and street keys against point-file addresses."""
    def keys(df: DataFrame, house: str, street: str) -> DataFrame:
        filled = df.fillna({house: "", street: ""})
        return filled.select(house_key(house, "compact").alias("h"), street_key(street, "compact").alias("s"))

    tickets = keys(tickets_table(spark, root), "house_number", "street_name")
    shapes = read_named(spark, root, "address_shapes")
    addresses = keys(shapes, "h_no", "st_name")
    return match_rate(flag_matches(tickets, addresses, ["h", "s"], bound=shapes.count()))


def match_rate_stopword(spark: SparkSession, root: str) -> DataFrame:
    """Share of summons numbers with a row whose keys meet a located address."""
    tickets = tickets_table(spark, root).select(
        "summons_number",
        house_key("house_number", "first").alias("h"),
        street_key("street_name", "stopword").alias("s"),
    ).where(F.col("summons_number").isNotNull() & F.col("h").isNotNull())
    addresses = address_dimension(addresses_table(spark, root)).where(F.col("longitude").isNotNull()).select(
        house_key("house_number", "first").alias("h"),
        street_key("street_name", "stopword").alias("s"),
    )
    flagged = flag_matches(tickets, addresses, ["h", "s"], bound=address_rows(spark, root))
    per_summons = flagged.groupBy("summons_number").agg(F.max("matched").alias("matched"))
    return match_rate(per_summons)


def v6_flagged(spark: SparkSession, root: str) -> DataFrame:
    """v6-keyed tickets with a usable house key, each flagged when a located address matches."""
    tickets = tickets_table(spark, root).select(
        street_key("street_name", "v6").alias("st_name"),
        house_key("house_number", "digits").alias("h_num"),
        county_to_borough("violation_county", "v6").alias("boro_name"),
    ).where(F.col("h_num").isNotNull() & (F.col("h_num") != ""))
    lon, _ = point(F.col("the_geom"), strict=True)
    addresses = addresses_table(spark, root).select(
        street_key("full_street_name", "v6").alias("st_name"),
        house_key("house_number", "digits").alias("h_num"),
        borough_of_code("boroughcode").alias("boro_name"),
        lon.alias("longitude"),
    ).where(F.col("longitude").isNotNull())
    return flag_matches(tickets, addresses, ["st_name", "h_num", "boro_name"], bound=address_rows(spark, root))


def match_rate_v6(spark: SparkSession, root: str) -> DataFrame:
    """Exact-match rate of the v6 keys, overall and without unknown boroughs."""
    flagged = v6_flagged(spark, root)
    known = F.col("boro_name") != "UNKNOWN"
    agg = flagged.agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if("matched").cast("bigint").alias("matched"),
        F.count_if(known).cast("bigint").alias("known_tickets"),
        F.count_if(known & F.col("matched")).cast("bigint").alias("known_matched"),
    )
    return agg.select(
        "tickets", "matched", "known_tickets", "known_matched",
        pct(F.col("matched"), F.col("tickets")).alias("match_pct"),
        pct(F.col("known_matched"), F.col("known_tickets")).alias("known_match_pct"),
    )


def v6_failed_keys(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` distinct unmatched v6 keys in known boroughs."""
    failed = v6_flagged(spark, root).where(~F.col("matched") & (F.col("boro_name") != "UNKNOWN"))
    return distinct_sample(failed, ["st_name", "h_num", "boro_name"], n)


def stopword_failures_frame(spark: SparkSession, root: str) -> DataFrame:
    """Distinct failing ticket rows of the stop-word recipe with raw and cleaned keys."""
    tickets = tickets_table(spark, root).where(F.col("summons_number").isNotNull()).select(
        "summons_number",
        F.col("house_number").alias("original_house"),
        house_key("house_number", "first").alias("h_k"),
        F.col("street_name").alias("original_street"),
        street_key("street_name", "stopword_report").alias("s_k"),
    )
    addresses = addresses_table(spark, root).select(
        house_key("house_number", "first").alias("h_k"),
        street_key("full_street_name", "stopword_report").alias("s_k"),
    ).where(F.col("h_k").isNotNull() & F.col("s_k").isNotNull()).distinct()
    addresses = broadcast_if_small(addresses, bound=address_rows(spark, root))
    failed = tickets.join(
        addresses,
        (tickets["h_k"] == addresses["h_k"]) & (tickets["s_k"] == addresses["s_k"]),
        "left_anti",
    )
    return failed.distinct()


def stopword_failures(spark: SparkSession, root: str) -> DataFrame:
    """Tickets the stop-word recipe cannot place, raw and cleaned keys side by side."""
    return stopword_failures_frame(spark, root)


def stopword_failed_streets(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The raw street names that fail the stop-word recipe most often."""
    failures = stopword_failures_frame(spark, root)
    counts = failures.groupBy("original_street").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.desc("count"), F.asc_nulls_first("original_street")).limit(k)
