"""Record linkage of tickets to address points.

The cascade places a ticket by an exact key match, else by the nearest house
on the same side of the same street within ``max_gap``, else not at all. A gap
of at most ``max_gap`` with equal parity means an even offset in
``[-max_gap, max_gap]``, so every eligible address is expanded once over those
offsets into the house keys it can serve, the best address per served key is
kept, and the fact table is joined once. There is no per-street pair blow-up,
no window and no second pass over the tickets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.operators.joins import broadcast_if_small
from curbside.operators.silver import eligible_addresses


def _even_offsets(max_gap: int) -> list[int]:
    return [d for d in range(-max_gap, max_gap + 1) if d % 2 == 0]


def served_houses(silver_addresses: DataFrame, max_gap: int = 4) -> DataFrame:
    """One row per (st, boro, served house key): the address that serves it best.

    Offset 0 keeps the address's own key, so keys too long for a 64-bit number
    still match exactly; other offsets exist only for numeric keys. The best
    address has the smallest gap, then the lower house number, then the lower
    longitude, then latitude.
    """
    addr = eligible_addresses(silver_addresses)
    number = F.col("h_num_addr").try_cast("bigint")
    offsets = addr.select(
        "st_name", "boro_name", "h_num_addr", "longitude", "latitude",
        number.alias("addr_number"),
        F.explode(F.array(*[F.lit(d) for d in _even_offsets(max_gap)])).alias("offset"),
    )
    served_number = F.try_add(F.col("addr_number"), F.col("offset").cast("bigint"))
    served = offsets.select(
        "st_name", "boro_name",
        F.when(F.col("offset") == 0, F.col("h_num_addr"))
        .when(served_number > 0, served_number.cast("string"))
        .alias("served"),
        F.struct(
            F.abs(F.col("offset")).alias("gap"),
            F.col("addr_number"),
            F.col("longitude"),
            F.col("latitude"),
            F.col("h_num_addr"),
        ).alias("best"),
    ).where(F.col("served").isNotNull())
    return served.groupBy("st_name", "boro_name", "served").agg(F.min("best").alias("best"))


def match_cascade(
    silver_tickets: DataFrame, silver_addresses: DataFrame, max_gap: int = 4, address_rows: int | None = None
) -> DataFrame:
    """Gold rows: every ticket row with longitude, latitude, h_num_addr, house_dist, match_type.

    EXACT has house_dist 0, FUZZY the gap to the chosen address, NONE NULLs.
    Empty or NULL keys never match and UNKNOWN equals no address borough.
    ``address_rows``, the row count of the address table the silver rows come
    from, bounds the lookup at one row per address and offset.
    """
    bound = None if address_rows is None else address_rows * len(_even_offsets(max_gap))
    return join_served(silver_tickets, broadcast_if_small(served_houses(silver_addresses, max_gap), bound=bound))


def join_served(silver_tickets: DataFrame, lookup: DataFrame) -> DataFrame:
    """Attach the served-house lookup to ticket rows: the single join of the cascade.

    Every input column is kept, then the five match columns follow.
    """
    cols = silver_tickets.columns
    joined = silver_tickets.join(
        lookup,
        (silver_tickets["st_name_norm"] == lookup["st_name"])
        & (silver_tickets["boro_norm"] == lookup["boro_name"])
        & (silver_tickets["h_num_norm"] == lookup["served"]),
        "left",
    )
    gap = F.col("best.gap")
    return joined.select(
        *[silver_tickets[c] for c in cols],
        F.col("best.longitude").alias("longitude"),
        F.col("best.latitude").alias("latitude"),
        F.col("best.h_num_addr").alias("h_num_addr"),
        gap.cast("int").alias("house_dist"),
        F.when(gap == 0, "EXACT").when(gap > 0, "FUZZY").otherwise("NONE").alias("match_type"),
    )


def nearby_candidates(
    silver_tickets: DataFrame,
    silver_addresses: DataFrame,
    max_gap: int = 4,
    carry: tuple[str, ...] = ("summons_number",),
    address_rows: int | None = None,
) -> DataFrame:
    """Every eligible address on the ticket's street and borough within ``max_gap``, same parity.

    A general band join: house numbers are cut into buckets of width
    ``max_gap + 1``; each address joins the (at most three) buckets its band
    touches and each ticket its own bucket, so the equi-join on (street,
    borough, bucket) compares only near neighbours. Keys that are not 64-bit
    whole numbers take no part. Repeated ticket rows repeat their candidates.
    ``carry`` names the ticket columns that lead each output row;
    ``address_rows`` (the address table's row count) bounds the bucketed
    address side at three rows per address.
    """
    width = max_gap + 1
    addr = eligible_addresses(silver_addresses).withColumn(
        "addr_number", F.col("h_num_addr").try_cast("bigint")
    ).where(F.col("addr_number").isNotNull())
    low = F.floor(F.greatest(F.col("addr_number") - max_gap, F.lit(0)) / width)
    high = F.floor(F.try_add(F.col("addr_number"), F.lit(max_gap)) / width)
    addr = addr.withColumn("bucket", F.explode(F.sequence(low, F.coalesce(high, low))))
    tickets = silver_tickets.select(
        *carry, "st_name_norm", "boro_norm", "h_num_norm",
        F.col("h_num_norm").try_cast("bigint").alias("ticket_number"),
    ).where(
        (F.col("st_name_norm") != "")
        & (F.col("h_num_norm") != "")
        & (F.col("boro_norm") != "UNKNOWN")
        & F.col("ticket_number").isNotNull()
    ).withColumn("bucket", F.floor(F.col("ticket_number") / width))
    bound = None if address_rows is None else 3 * address_rows
    pairs = tickets.join(
        broadcast_if_small(addr, bound=bound),
        (tickets["st_name_norm"] == addr["st_name"])
        & (tickets["boro_norm"] == addr["boro_name"])
        & (tickets["bucket"] == addr["bucket"]),
        "inner",
    )
    gap = F.abs(F.col("ticket_number") - F.col("addr_number"))
    return pairs.where(
        (gap <= max_gap) & (F.pmod(F.col("ticket_number"), F.lit(2)) == F.pmod(F.col("addr_number"), F.lit(2)))
    ).select(
        *carry, "st_name_norm", "boro_norm", "h_num_norm", "h_num_addr",
        "longitude", "latitude", gap.cast("int").alias("house_dist"),
    )


def exact_fanout(silver_tickets: DataFrame, silver_addresses: DataFrame, address_rows: int | None = None) -> DataFrame:
    """Plain left equi-join on the three keys, one row per matching address point.

    Empty keys equal each other and NULL equals nothing, as plain equality
    does; match_type is EXACT when the address has a longitude.
    """
    addr = broadcast_if_small(silver_addresses, bound=address_rows)
    joined = silver_tickets.join(
        addr,
        (silver_tickets["st_name_norm"] == addr["st_name"])
        & (silver_tickets["h_num_norm"] == addr["h_num_addr"])
        & (silver_tickets["boro_norm"] == addr["boro_name"]),
        "left",
    )
    return joined.select(
        "summons_number", "st_name_norm", "h_num_norm", "boro_norm", "longitude", "latitude",
        F.when(F.col("longitude").isNotNull(), "EXACT").otherwise("NONE").alias("match_type"),
    )
