"""Silver tables: raw rows plus normalized join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.borough import borough_of_code, county_to_borough, issuer_type
from curbside.functions.geometry import point
from curbside.functions.house import house_key
from curbside.functions.street import street_key
from curbside.operators.joins import fits_broadcast


def prepare_addresses(
    addresses: DataFrame,
    profile: str = "v7",
    street: str = "full_street_name",
    house: str = "house_number",
    borough_code: str = "boroughcode",
    geometry: str = "the_geom",
    distinct: bool = True,
    carry: tuple[str, ...] = (),
    position: tuple[str, str] | None = None,
) -> DataFrame:
    """(st_name, h_num_addr, boro_name, longitude, latitude) of every address point.

    Street key under ``profile``, digits house key, borough name from the code,
    coordinates from the strict WKT form, or from the (longitude, latitude) columns named in
    ``position``, then the ``carry`` columns as they are. Distinct rows by default.
    """
    lon, lat = map(F.col, position) if position else point(F.col(geometry), strict=True)
    out = addresses.select(
        street_key(F.col(street), profile).alias("st_name"),
        house_key(F.col(house), "digits").alias("h_num_addr"),
        borough_of_code(F.col(borough_code)).alias("boro_name"),
        lon.alias("longitude"),
        lat.alias("latitude"),
        *carry,
    )
    return out.distinct() if distinct else out


def eligible_addresses(silver_addresses: DataFrame) -> DataFrame:
    """Addresses that can place a ticket: non-empty keys, a borough and both coordinates."""
    return silver_addresses.where(
        (F.col("st_name") != "")
        & (F.col("h_num_addr") != "")
        & F.col("boro_name").isNotNull()
        & F.col("longitude").isNotNull()
        & F.col("latitude").isNotNull()
    )


def ticket_keys(profile: str = "v7", county_profile: str = "v7") -> dict:
    """The silver key columns of a ticket row."""
    return {
        "st_name_norm": street_key(F.col("street_name"), profile),
        "h_num_norm": house_key(F.col("house_number"), "digits"),
        "boro_norm": county_to_borough(F.col("violation_county"), county_profile),
        "issuer_type": issuer_type(F.col("violation_code")),
    }


def with_street_key(
    df: DataFrame,
    source: str,
    out: str,
    profile: str = "v7",
    rows: int | None = None,
) -> DataFrame:
    """``df`` with the street key of column ``source`` added as ``out``.

    Street names repeat heavily, so the rewrite chain runs once per distinct
    name and the keys are attached with a broadcast join, as long as the
    distinct names are proven to fit a broadcast (``rows``, the
    row count of ``df`` when the caller knows it, is such a proof when small
    enough; otherwise the distinct names are measured). With more names the
    chain runs on every row instead; both ways give the same key.
    """
    names = (
        df.select(F.col(source).alias("_name"))
        .where(F.col("_name").isNotNull())
        .groupBy("_name")
        .agg(F.min("_name").alias("_text"))
    )
    if not fits_broadcast(names, bound=rows):
        return df.withColumn(out, street_key(F.col(source), profile))
    # The key reads the aggregate's output, not the grouping column, so
    # filters the optimizer infers on the key stay above the aggregation and
    # the rewrite chain runs once per distinct name, never per row.
    keyed = F.broadcast(names.select("_name", street_key(F.col("_text"), profile).alias(out)))
    joined = df.join(keyed, df[source] == keyed["_name"], "left")
    return joined.select(*[df[c] for c in df.columns], keyed[out])


def prepare_tickets(
    tickets: DataFrame, profile: str = "v7", county_profile: str = "v7", rows: int | None = None
) -> DataFrame:
    """Every ticket row with st_name_norm, h_num_norm, boro_norm and issuer_type added.

    ``rows``, the ticket row count when known, can spare the count of
    distinct street names (see :func:`with_street_key`).
    """
    keys = ticket_keys(profile, county_profile)
    keyed = with_street_key(tickets, "street_name", "st_name_norm", profile, rows=rows)
    return keyed.withColumns({c: keys[c] for c in ["h_num_norm", "boro_norm", "issuer_type"]})
