"""Jobs that link tickets to address coordinates and report on the result.

Every job takes a session and the warehouse folder that holds the
``parking_tickets`` and ``address_points`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators import link, reports
from curbside.operators.joins import broadcast_if_small
from curbside.operators.silver import eligible_addresses, prepare_addresses, prepare_tickets
from curbside.schemas import TICKET_FIELDS
from curbside.sources.current import CurrentTable, current_path
from curbside.sources.tables import read_named, spread


def tickets_table(spark: SparkSession, root: str) -> DataFrame:
    """The 37 ticket columns of the landed tickets, spread over all cores."""
    return spread(read_named(spark, root, "parking_tickets").select(*TICKET_FIELDS))


def addresses_table(spark: SparkSession, root: str) -> DataFrame:
    """The address points, spread over all cores."""
    return spread(read_named(spark, root, "address_points"))


def silver_tickets_frame(spark: SparkSession, root: str) -> DataFrame:
    """Every ticket row with its v7 keys and issuer type, lazily."""
    rows = read_named(spark, root, "parking_tickets").count()
    return prepare_tickets(tickets_table(spark, root), rows=rows)


def silver_addresses_frame(spark: SparkSession, root: str) -> DataFrame:
    """Distinct normalized address keys with strict WKT coordinates, lazily."""
    return prepare_addresses(addresses_table(spark, root))


def address_rows(spark: SparkSession, root: str) -> int:
    """Row count of the address table: an upper bound for every table derived from it."""
    return read_named(spark, root, "address_points").count()


def gold_frame(spark: SparkSession, root: str, max_gap: int = 4) -> DataFrame:
    """The gold table, lazily: the cascade over every ticket row."""
    return link.match_cascade(
        silver_tickets_frame(spark, root), silver_addresses_frame(spark, root), max_gap, address_rows(spark, root)
    )


def overwrite(spark: SparkSession, root: str, df: DataFrame, name: str, files: int | None = None) -> DataFrame:
    """Make ``df`` the current version of table ``name`` and return it read back."""
    return CurrentTable(spark, current_path(spark, root, name)).replace(df, files)


def silver_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Normalized address keys with strict WKT coordinates, distinct."""
    return silver_addresses_frame(spark, root)


def silver_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Every ticket row with its normalized keys and issuer type; written as a table."""
    return overwrite(spark, root, silver_tickets_frame(spark, root), "silver_tickets")


def match_cascade(spark: SparkSession, root: str) -> DataFrame:
    """The gold table: EXACT, else FUZZY within 4, else NONE; written as a table."""
    return overwrite(spark, root, gold_frame(spark, root), "gold")


def map_ready_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Officer tickets the cascade placed on the map."""
    return reports.map_ready(gold_frame(spark, root))


def exact_match_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Plain exact left join, one row per matching address point."""
    return link.exact_fanout(
        silver_tickets_frame(spark, root), silver_addresses_frame(spark, root), address_rows(spark, root)
    )


def nearby_candidates(spark: SparkSession, root: str, max_gap: int = 4) -> DataFrame:
    """Every same-street, same-side address within ``max_gap`` of each ticket."""
    return link.nearby_candidates(
        silver_tickets_frame(spark, root), silver_addresses_frame(spark, root), max_gap,
        address_rows=address_rows(spark, root),
    )


def tier_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, officer rows and map-ready rows per match tier of the gold table."""
    return reports.tier_counts(gold_frame(spark, root))


def officer_tier_share(spark: SparkSession, root: str) -> DataFrame:
    """Count and percentage of officer tickets per match tier."""
    return reports.tier_share(gold_frame(spark, root))


def officer_failed_streets(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The raw street names with the most unplaced officer tickets."""
    gold = gold_frame(spark, root)
    failed = gold.where(reports.officer() & (F.col("match_type") == "NONE"))
    return reports.top_counts(failed, "street_name", k)


def match_rate_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Tier counts and located share per normalized borough."""
    return reports.rate_by(gold_frame(spark, root), "boro_norm")


def match_rate_by_precinct(spark: SparkSession, root: str) -> DataFrame:
    """Located share of officer tickets per violation precinct, to find where addresses are worst."""
    return reports.located_share_by(gold_frame(spark, root), "violation_precinct")


def daily_located_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Tickets, located and officer-located tickets per issue day and borough."""
    return reports.daily_located(gold_frame(spark, root))


def ticket_hotspots(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The placed addresses with the most map-ready tickets."""
    return reports.hotspots(gold_frame(spark, root), k)


def map_density_grid(spark: SparkSession, root: str) -> DataFrame:
    """Map-ready tickets per 0.01-degree grid cell, for a density layer."""
    return reports.density_grid(gold_frame(spark, root))


def sample_matched_rows(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """A small, stable sample of placed tickets for inspection."""
    return reports.sample_located(gold_frame(spark, root), n)


def ambiguous_address_keys(spark: SparkSession, root: str) -> DataFrame:
    """Address keys with two or more distinct coordinate pairs."""
    addr = eligible_addresses(silver_addresses_frame(spark, root))
    return (
        addr.groupBy("st_name", "h_num_addr", "boro_name")
        .agg(F.count_distinct("longitude", "latitude").alias("points"))
        .where(F.col("points") >= 2)
    )


def infer_unknown_borough(spark: SparkSession, root: str) -> DataFrame:
    """A borough for unknown-county tickets whose street lies in exactly one borough."""
    addr = eligible_addresses(silver_addresses_frame(spark, root))
    streets = (
        addr.groupBy("st_name")
        .agg(F.count_distinct("boro_name").alias("boroughs"), F.min("boro_name").alias("boro"))
        .where(F.col("boroughs") == 1)
        .select("st_name", F.col("boro").alias("inferred_borough"))
    )
    tickets = silver_tickets_frame(spark, root).where(
        (F.col("boro_norm") == "UNKNOWN") & (F.col("st_name_norm") != "")
    )
    streets = broadcast_if_small(streets, bound=address_rows(spark, root))
    joined = tickets.join(streets, tickets["st_name_norm"] == streets["st_name"], "left")
    return joined.select("summons_number", "violation_county", "st_name_norm", "inferred_borough")


def wider_gap_profile(spark: SparkSession, root: str, max_gap: int = 20) -> DataFrame:
    """How many unplaced tickets a wider house-number gap would place.

    For NONE tickets with a street, a whole-number house and a known borough,
    the gap to the nearest eligible same-side address on the same street, up
    to ``max_gap``; ``nearest_gap`` is NULL when none lies that close. Tickets
    are counted per distinct key first, so the band join sees each key once.
    """
    gold = gold_frame(spark, root)
    unplaced = gold.where(
        (F.col("match_type") == "NONE")
        & (F.col("st_name_norm") != "")
        & (F.col("boro_norm") != "UNKNOWN")
        & F.col("h_num_norm").try_cast("bigint").isNotNull()
    )
    keys = unplaced.groupBy("st_name_norm", "boro_norm", "h_num_norm").agg(F.count(F.lit(1)).alias("tickets"))
    near = link.nearby_candidates(
        keys, silver_addresses_frame(spark, root), max_gap, carry=("tickets",), address_rows=address_rows(spark, root)
    )
    nearest = near.groupBy("st_name_norm", "boro_norm", "h_num_norm").agg(F.min("house_dist").alias("nearest_gap"))
    per_key = keys.join(nearest, ["st_name_norm", "boro_norm", "h_num_norm"], "left")
    return per_key.groupBy("nearest_gap").agg(F.sum("tickets").cast("bigint").alias("tickets"))


def street_code_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per match tier, whether placed tickets landed on the street their own street code names.

    A placed ticket agrees when some eligible address with its street key and
    borough carries the ticket's ``street_code1``; it differs when it has a
    code that none of them carries, and is unknown without a code. Many
    ``differs`` rows point at normalization that merges different streets.
    """
    placed = gold_frame(spark, root).where(F.col("match_type").isin("EXACT", "FUZZY"))
    addresses = eligible_addresses(prepare_addresses(addresses_table(spark, root), carry=("street_code",)))
    codes = addresses.select(
        F.col("st_name").alias("_st"), F.col("boro_name").alias("_b"), F.col("street_code").alias("_code")
    ).distinct()
    codes = broadcast_if_small(codes.withColumn("_hit", F.lit(True)), bound=address_rows(spark, root))
    joined = placed.join(
        codes,
        (placed["st_name_norm"] == codes["_st"])
        & (placed["boro_norm"] == codes["_b"])
        & (placed["street_code1"] == codes["_code"]),
        "left",
    )
    verdict = F.when(F.col("street_code1").isNull(), "unknown").when(F.col("_hit"), "agrees").otherwise("differs")
    return joined.groupBy("match_type").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(verdict == "agrees").cast("bigint").alias("agrees"),
        F.count_if(verdict == "differs").cast("bigint").alias("differs"),
        F.count_if(verdict == "unknown").cast("bigint").alias("unknown"),
    )
