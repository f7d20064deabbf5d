"""Dimension loaders: address points, decoded point files, violation codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.borough import county_to_borough
from curbside.operators.joins import broadcast_if_small
from curbside.operators.layouts import address_dimension
from curbside.plans.linkage import addresses_table, overwrite, tickets_table
from curbside.sources import point_files, workbooks
from curbside.sources.tables import read_csv, read_named, write_table

# Files the address dimension is rebalanced into when written.
DIMENSION_FILES = 50


def load_address_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The address dimension of every address point, written as a table.

    House, street, borough code and tolerant WKT coordinates.
    """
    return overwrite(spark, root, address_dimension(addresses_table(spark, root)), "dim_address")


def utc_text(ts: Column) -> Column:
    """A timestamp as 'yyyy-MM-dd HH:mm:ss' in UTC, whatever the session time zone."""
    micros = F.unix_micros(ts)
    day = F.floor(micros / 86_400_000_000)
    second = F.floor(micros / 1_000_000) - day * 86_400
    clock = F.format_string(
        "%02d:%02d:%02d",
        (second / 3600).cast("int"), ((second % 3600) / 60).cast("int"), (second % 60).cast("int"),
    )
    return F.when(ts.isNotNull(), F.concat_ws(" ", F.date_from_unix_date(day.cast("int")).cast("string"), clock))


def point_file_dimension(records: DataFrame) -> DataFrame:
    """One row per (source_file, address_id); audit times as UTC text.

    Ids repeated within a file keep one row; the same id in other files keeps
    one row per file.
    """
    return records.dropDuplicates(["source_file", "address_id"]).select(
        "address_id", "h_no", "st_name",
        utc_text(F.col("created")).alias("created"),
        utc_text(F.col("modified")).alias("modified"),
        "lat", "lon", "source_file",
    )


def load_address_point_files(spark: SparkSession, root: str) -> DataFrame:
    """The address dimension from decoded point-file records, written as 50 files.

    One row per id within each file; audit times as UTC text.
    """
    records = read_named(spark, root, "address_shapes")
    return overwrite(spark, root, point_file_dimension(records), "dim_address_points", files=DIMENSION_FILES)


def load_violation_codes(spark: SparkSession, root: str) -> DataFrame:
    """The violation-code table landed unchanged as Parquet."""
    return overwrite(spark, root, read_named(spark, root, "violation_codes"), "violation_codes")


def code_number(code: Column) -> Column:
    """A violation code read as a whole number after trimming; NULL if it is not one."""
    return F.trim(code).try_cast("bigint")


def per_code_totals(tickets: DataFrame) -> DataFrame:
    """Tickets and summed whole-number fines per violation code text."""
    return tickets.groupBy("violation_code").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.try_sum(F.col("fine_amount").try_cast("bigint")).alias("total_fine"),
    ).withColumn("code_number", code_number(F.col("violation_code")))


def violation_code_summary(spark: SparkSession, root: str) -> DataFrame:
    """Tickets and fines per code, with the description from the code table."""
    totals = per_code_totals(tickets_table(spark, root))
    codes = broadcast_if_small(
        read_named(spark, root, "violation_codes").select(
            F.col("violation_code").alias("number"), "violation_description"
        )
    )
    joined = totals.join(codes, totals["code_number"] == codes["number"], "left")
    return joined.select("violation_code", "code_number", "violation_description", "tickets", "total_fine")


def unknown_violation_codes(spark: SparkSession, root: str) -> DataFrame:
    """Ticket codes the code table does not define, with their ticket counts."""
    totals = per_code_totals(tickets_table(spark, root))
    codes = broadcast_if_small(read_named(spark, root, "violation_codes").select(F.col("violation_code").alias("number")))
    return totals.join(codes, totals["code_number"] == codes["number"], "left_anti").select("violation_code", "tickets")


def check_ticket_fines(spark: SparkSession, root: str) -> DataFrame:
    """Whether each ticket's recorded fine is one that the code table sets for its borough.

    Manhattan has two fines per code, and tickets do not say which part they are from, so both are allowed there
    and where the borough is unknown. ``status`` is 'unknown_code', 'no_fine', 'agrees' or 'differs'.
    """
    tickets = tickets_table(spark, root)
    codes = read_named(spark, root, "violation_codes").select(
        F.col("violation_code").alias("number"), F.col("fine_manhattan_below_96").alias("below"), F.col("fine_other_areas").alias("other"))
    codes = broadcast_if_small(codes)
    boro = county_to_borough("violation_county", "v7")
    joined = tickets.withColumn("boro_norm", boro).join(codes, code_number(F.col("violation_code")) == codes["number"], "left")
    both = F.col("boro_norm").isin("MANHATTAN", "UNKNOWN")
    below = F.when(both, F.col("below"))
    # A plain decimal number; as text it has no exponent and no sign but a leading one.
    text = F.trim("fine_amount")
    fine = F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)\z"), text.try_cast("decimal(38,10)"))
    agrees = (fine == F.col("other")) | F.coalesce(fine == below, F.lit(False))
    status = (
        F.when(F.col("number").isNull(), "unknown_code").when(fine.isNull(), "no_fine").when(agrees, "agrees").otherwise("differs"))
    return joined.select(
        "summons_number", "violation_code", "boro_norm", "fine_amount",
        F.least(F.col("other"), below).alias("min_fine"), F.greatest(F.col("other"), below).alias("max_fine"), status.alias("status"))


def ingest_addresses(spark: SparkSession, source: str, path: str, layout: str = "portal") -> DataFrame:
    """Land address points as the address dimension at ``path``; returns the landed table.

    ``layout`` picks the reader: ``export`` and ``flat`` read a CSV with a
    header, ``points`` decodes a folder of point files (first row per id in
    each file, audit times as UTC text, rebalanced into 50 files), anything
    else reads a Parquet table. Point files are decoded once, into
    ``<path>-decoded``; those that cannot be read are listed in ``<path>-unreadable``.
    """
    if layout == "points":
        write_table(point_files.decode_point_files(spark, source), f"{path}-decoded")
        records, problems = point_files.split_problems(spark.read.parquet(f"{path}-decoded"))
        write_table(problems, f"{path}-unreadable")
        write_table(point_file_dimension(records), path, files=DIMENSION_FILES)
        return spark.read.parquet(path)
    raw = read_csv(spark, source) if layout in ("export", "flat") else spark.read.parquet(source)
    write_table(address_dimension(raw, layout), path)
    return spark.read.parquet(path)


def ingest_codes(spark: SparkSession, source: str, path: str, schema) -> DataFrame:
    """Land violation-code workbooks (first sheet, header row) as a table; returns it.

    Workbooks are decoded once, into ``<path>-decoded``; those that cannot be read are
    listed in ``<path>-unreadable``.
    """
    write_table(workbooks.decode_workbooks(spark, source, schema), f"{path}-decoded")
    rows, problems = workbooks.split_problems(spark.read.parquet(f"{path}-decoded"))
    write_table(problems, f"{path}-unreadable")
    write_table(rows, path)
    return spark.read.parquet(path)
