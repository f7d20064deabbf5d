"""Streaming archive and ticket pipeline: restarts, late corrections, batch parity."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from curbside.operators import link
from curbside.operators.silver import prepare_addresses
from curbside.plans.ingest import bronze_rows
from curbside.sources.messages import decode_json, read_messages
from curbside.streaming.archive import archive_messages
from curbside.streaming.tickets import TicketStream

MESSAGE_SCHEMA = "topic string, topic_partition int, msg_offset bigint, msg_time timestamp, value binary"


def message(offset, minute, summons, house, street="MAIN ST"):
    # Ticket payloads made up for the test.
    body = {"summons_number": summons, "house_number": house, "street_name": street,
            "violation_county": "NY", "violation_code": "21", "issue_date": "2025-07-01T00:00:00.000"}
    return ("tickets", 0, offset, dt.datetime(2025, 7, 1, 12, minute), bytearray(json.dumps(body).encode()))


def write_files(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i:03d}")


def addresses(spark):
    return spark.createDataFrame(
        [(1, "10", "MAIN ST", "1", "POINT (-73.1 40.1)")],
        "address_id bigint, house_number string, full_street_name string, boroughcode string, the_geom string",
    )


def pipeline(spark, scratch, lookup, latest=False):
    return TicketStream(spark, f"{scratch}/tables", lookup, latest)


def run(spark, stream, source, scratch, checkpoint="ck"):
    messages = read_messages(spark, source, stream=True, maxFilesPerTrigger=1, recursiveFileLookup=True)
    stream.start(messages, f"{scratch}/{checkpoint}").awaitTermination()


def test_archive_resumes_without_loss_or_repeats(spark, scratch):
    src = f"{scratch}/src"
    write_files(spark, src, [[message(0, 1, "A", "10")], [message(1, 2, "B", "12")]])
    out, ck = f"{scratch}/archive", f"{scratch}/ck"

    def go():
        stream = read_messages(spark, src, stream=True, maxFilesPerTrigger=1, recursiveFileLookup=True)
        archive_messages(stream, out, ck).awaitTermination()

    go()
    assert spark.read.parquet(out).count() == 2
    write_files(spark, f"{src}/more", [[message(2, 3, "A", "10"), (("tickets", 0, 3, dt.datetime(2025, 7, 1), bytearray(b"{cut")))]])
    go()
    go()
    values = [r.value for r in spark.read.parquet(out).collect()]
    assert len(values) == 4 and "{cut" in values


def test_stream_matches_batch_and_handles_late_earlier_messages(spark, scratch):
    lookup = f"{scratch}/lookup"
    link.served_houses(prepare_addresses(addresses(spark))).write.parquet(lookup)
    src = f"{scratch}/src"
    # A first arrives placed (house 10), then an earlier message for A arrives unplaced.
    write_files(spark, src, [
        [message(0, 30, "A", "10"), message(1, 31, "B", "12")],
        [message(2, 40, "C", "N")],
    ])
    stream = pipeline(spark, scratch, lookup)
    run(spark, stream, src, scratch)
    tiers = {r.match_type: r.tickets for r in stream.tier_counts().collect()}
    assert tiers == {"EXACT": 1, "FUZZY": 1, "NONE": 1}
    write_files(spark, f"{src}/late", [[message(3, 5, "A", "99"), message(4, 50, "B", "12")]])
    run(spark, stream, src, scratch)
    run(spark, stream, src, scratch)  # a restart with nothing new changes nothing
    gold = {r.summons_number: r.match_type for r in stream.gold().collect()}
    assert gold == {"A": "NONE", "B": "FUZZY", "C": "NONE"}
    tiers = {r.match_type: (r.tickets, r.officer_tickets, r.map_ready) for r in stream.tier_counts().collect()}
    assert tiers == {"FUZZY": (1, 1, 1), "NONE": (2, 2, 0)}
    batch = bronze_rows(decode_json(spark.read.option("recursiveFileLookup", True).parquet(src)))
    assert sorted(map(tuple, stream.bronze().collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)
    assert stream.quarantine().count() == 0
    stream.compact()
    assert {r.match_type: r.tickets for r in stream.tier_counts().collect()} == {"FUZZY": 1, "NONE": 2}


def test_quarantine_stream_sets_bad_messages_aside(spark, scratch):
    src = f"{scratch}/src"
    bad = ("tickets", 0, 9, dt.datetime(2025, 7, 1), bytearray(b"not json"))  # malformed on purpose
    write_files(spark, src, [[message(0, 1, "A", "10"), bad]])
    stream = pipeline(spark, scratch, None)
    run(spark, stream, src, scratch)
    assert [r.reason for r in stream.quarantine().collect()] == ["malformed"]
    assert stream.bronze().where(F.col("summons_number") == "A").count() == 1


def test_batch_without_its_last_commit_is_repeated(spark, scratch):
    lookup, src = f"{scratch}/lookup", f"{scratch}/src"
    link.served_houses(prepare_addresses(addresses(spark))).write.parquet(lookup)
    write_files(spark, src, [[message(0, 30, "A", "10")], [message(1, 40, "B", "N"), message(2, 5, "A", "99")]])
    stream = pipeline(spark, scratch, lookup)
    run(spark, stream, src, scratch)
    commits = f"{scratch}/ck/commits"
    last = max(n for n in os.listdir(commits) if n.isdigit())
    os.remove(f"{commits}/{last}")
    os.remove(f"{commits}/.{last}.crc")
    run(spark, stream, src, scratch)
    assert {r.summons_number: r.match_type for r in stream.gold().collect()} == {"A": "NONE", "B": "NONE"}
    assert {r.match_type: r.tickets for r in stream.tier_counts().collect()} == {"NONE": 2}


def test_another_checkpoint_over_the_same_tables_changes_nothing(spark, scratch):
    src = f"{scratch}/src"
    write_files(spark, src, [[message(0, 9, "A", "10")], [message(1, 1, "A", "12"), message(2, 1, "B", "12")]])
    stream = pipeline(spark, scratch, None)
    run(spark, stream, src, scratch)
    before = sorted(map(tuple, stream.bronze().collect()), key=repr)
    run(spark, stream, src, scratch, checkpoint="other")
    assert sorted(map(tuple, stream.bronze().collect()), key=repr) == before and len(before) == 2


def test_a_correction_replaces_fields_position_and_tier(spark, scratch):
    lookup, src = f"{scratch}/lookup", f"{scratch}/src"
    link.served_houses(prepare_addresses(addresses(spark))).write.parquet(lookup)
    stream = pipeline(spark, scratch, lookup, latest=True)
    rows = lambda: {r.summons_number: (r.house_number, r.match_type) for r in stream.gold().collect()}
    write_files(spark, src, [[message(0, 30, "A", "10"), message(1, 31, "B", "99")]])
    run(spark, stream, src, scratch)
    assert rows() == {"A": ("10", "EXACT"), "B": ("99", "NONE")}
    stream.compact()
    # B is corrected; an older message about A comes late; a later one about A lacks the house.
    write_files(spark, f"{src}/more", [[message(2, 40, "B", "12"), message(3, 5, "A", "12")]])
    run(spark, stream, src, scratch)
    assert rows() == {"A": ("10", "EXACT"), "B": ("12", "FUZZY")}
    write_files(spark, f"{src}/last", [[message(4, 50, "A", None)]])
    run(spark, stream, src, scratch)
    assert rows() == {"A": (None, "NONE"), "B": ("12", "FUZZY")}
    assert {r.match_type: r.tickets for r in stream.tier_counts().collect()} == {"FUZZY": 1, "NONE": 1}
