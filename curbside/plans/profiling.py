"""Profiles of the raw tables and key catalogues of every normalizer profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.borough import county_to_borough
from curbside.functions.geometry import geometry_class
from curbside.functions.house import house_key
from curbside.functions.street import street_key
from curbside.operators.dedupe import dedupe_summary
from curbside.plans.linkage import addresses_table, tickets_table

STREET_PROFILES = ["basic", "compact", "stopword", "v5", "v6", "v7"]
HOUSE_PROFILES = ["basic", "compact", "first", "digits"]


def normalize_street_names(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw street name with its key under each street profile.

    Names are made distinct before the keys are computed, so each rewrite
    chain runs once per name rather than once per ticket.
    """
    names = tickets_table(spark, root).select("street_name").where(F.col("street_name").isNotNull()).distinct()
    return names.select("street_name", *[street_key("street_name", p).alias(f"key_{p}") for p in STREET_PROFILES])


def normalize_house_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw house number with its key under each house profile."""
    houses = tickets_table(spark, root).select("house_number").where(F.col("house_number").isNotNull()).distinct()
    return houses.select("house_number", *[house_key("house_number", p).alias(f"key_{p}") for p in HOUSE_PROFILES])


def county_profile_table(spark: SparkSession, root: str) -> DataFrame:
    """Every county spelling on tickets, NULL included, under the four county profiles."""
    counties = tickets_table(spark, root).select("violation_county").distinct()
    return counties.select(
        "violation_county",
        *[county_to_borough("violation_county", p).alias(f"borough_{p}") for p in ["bronze", "v7", "v6", "extended"]],
    )


def bronze_borough_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tickets per borough under the case-sensitive bronze profile."""
    tickets = tickets_table(spark, root)
    return tickets.groupBy(county_to_borough("violation_county", "bronze").alias("borough_name")).agg(
        F.count(F.lit(1)).alias("tickets")
    )


def value_domain_profile(spark: SparkSession, root: str) -> DataFrame:
    """Distinct address borough codes and ticket county spellings with their row counts."""
    codes = addresses_table(spark, root).groupBy(F.col("boroughcode").alias("value")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    counties = tickets_table(spark, root).groupBy(F.col("violation_county").alias("value")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return codes.select(F.lit("boroughcode").alias("domain"), "value", "rows").unionByName(
        counties.select(F.lit("violation_county").alias("domain"), "value", "rows")
    )


def ticket_dedupe_summary(spark: SparkSession, root: str) -> DataFrame:
    """Raw ticket rows against distinct summons numbers, distinct whole rows and rows without an id."""
    return dedupe_summary(tickets_table(spark, root), "summons_number")


def address_geometry_check(spark: SparkSession, root: str) -> DataFrame:
    """Address points counted by how their WKT geometry parses."""
    kind = geometry_class(F.col("the_geom"))
    return addresses_table(spark, root).select(kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("kind") == "strict").cast("bigint").alias("strict_ok"),
        F.count_if(F.col("kind") == "tolerant").cast("bigint").alias("tolerant_only"),
        F.count_if(F.col("kind") == "unparsed").cast("bigint").alias("unparsed"),
        F.count_if(F.col("kind") == "missing").cast("bigint").alias("missing"),
    )
