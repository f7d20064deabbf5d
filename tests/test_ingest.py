"""Message decoding, quarantine, earliest-message survivors and the merge."""

import datetime as dt
import json

from curbside.operators.dedupe import MESSAGE_ORDER, dedupe_summary, earliest_per_key, field_changes
from curbside.plans.ingest import ingest_tickets, merge_tickets
from curbside.schemas import TICKET_FIELDS
from curbside.sources.messages import decode_json, decoded_ok, quarantined

MESSAGE_SCHEMA = "topic string, topic_partition int, msg_offset bigint, msg_time timestamp, value binary"


def message(partition, offset, minute, payload):
    when = dt.datetime(2025, 7, 1, 12, minute)
    raw = payload if isinstance(payload, bytes) else payload.encode("utf-8")
    return ("tickets", partition, offset, when, bytearray(raw))


def ticket_json(summons, **fields):
    body = {"summons_number": summons, "issue_date": "2025-07-01T00:00:00.000", "street_name": "MAIN ST"}
    body.update(fields)
    return json.dumps(body)


def edge_messages(spark):
    # Payloads made up for the test: a missing field, an extra field, a quoted
    # integer, a bare numeric id, JSON null, an array, cut-off text, bad UTF-8.
    rows = [
        message(0, 0, 5, ticket_json("A1", vehicle_year="2019", extra_field="x")),
        message(0, 1, 1, ticket_json("A1", fine_amount="65")),
        message(1, 0, 9, '{"summons_number": 5000000747, "vehicle_year": 2004, "feet_from_curb": "x"}'),
        message(1, 1, 2, ticket_json(None)),
        message(1, 2, 3, "null"),
        message(2, 0, 4, '[{"summons_number": "B"}]'),
        message(2, 1, 6, '{"summons_number": "C", "issue_da'),
        message(2, 2, 7, b'{"summons_number": "D\xc3("}'),
        message(3, 0, 1, ticket_json("A1", fine_amount="99")),
    ]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_decoding_and_quarantine(spark):
    decoded = decode_json(edge_messages(spark))
    ok = {(r.topic_partition, r.msg_offset): r for r in decoded_ok(decoded).collect()}
    assert ok[(0, 0)].vehicle_year == 2019
    assert ok[(1, 0)].summons_number == "5000000747"
    assert ok[(1, 0)].vehicle_year == 2004 and ok[(1, 0)].feet_from_curb is None
    assert ok[(0, 1)].fine_amount == "65"
    reasons = {(r.topic_partition, r.msg_offset): r.reason for r in quarantined(decoded).collect()}
    assert reasons == {(1, 1): "no_id", (1, 2): "malformed", (2, 0): "malformed", (2, 1): "malformed", (2, 2): "malformed"}
    assert len(ok) + len(reasons) == 9


def test_earliest_message_survives(spark):
    survivors = earliest_per_key(decoded_ok(decode_json(edge_messages(spark))), "summons_number", MESSAGE_ORDER, TICKET_FIELDS)
    rows = {r.summons_number: r for r in survivors.collect()}
    assert set(rows) == {"A1", "5000000747"}
    # 12:01 on partition 0 beats 12:01 on partition 3 and 12:05 on partition 0.
    assert rows["A1"].fine_amount == "65"


def test_ingest_writes_bronze_quarantine_and_checks(spark, scratch):
    result = ingest_tickets(spark, edge_messages(spark), f"{scratch}/bronze", f"{scratch}/work")
    assert result.bronze.count() == 2
    assert result.quarantine.count() == 5
    assert {(r.summons_number, r.messages) for r in result.duplicates.collect()} == {("A1", 3)}
    summary = result.summary.first()
    assert (summary.min_date, summary.total_count) == ("2025-07-01T00:00:00.000", 2)
    again = ingest_tickets(spark, edge_messages(spark), f"{scratch}/bronze2", f"{scratch}/work2")
    assert sorted(map(tuple, again.bronze.collect()), key=repr) == sorted(map(tuple, result.bronze.collect()), key=repr)


def test_merge_is_an_idempotent_upsert(spark):
    cols = "summons_number string, fine_amount string"
    existing = spark.createDataFrame([("A", "1"), ("A", "1"), ("B", "2"), (None, "3")], cols)
    new = spark.createDataFrame([("B", "20"), ("C", "30")], cols)
    merged = merge_tickets(existing, new)
    expected = [("A", "1"), ("A", "1"), ("B", "20"), ("C", "30"), (None, "3")]
    assert sorted(map(tuple, merged.collect()), key=repr) == sorted(expected, key=repr)
    assert sorted(map(tuple, merge_tickets(merged, new).collect()), key=repr) == sorted(expected, key=repr)


def test_field_changes_compare_neighbouring_rows(spark):
    rows = [("A", 1, "x", None), ("A", 2, "x", 5), ("A", 3, "y", 5), ("A", 4, "y", 5), ("B", 1, "x", 1)]
    df = spark.createDataFrame(rows, "id string, at int, text string, n int")
    found = sorted(map(tuple, field_changes(df, "id", ["at"], ["text", "n"]).collect()))
    assert found == [("A", 2, "n", None, "5"), ("A", 3, "text", "x", "y")]


def test_dedupe_summary_counts(spark):
    df = spark.createDataFrame([("A", "1"), ("A", "1"), ("A", "2"), (None, "3"), (None, "3")], "summons_number string, x string")
    row = dedupe_summary(df, "summons_number").first()
    assert tuple(row) == (5, 1, 3, 2)


def test_short_landing_keeps_repeats_and_sets_bad_messages_aside(spark, scratch):
    from curbside.plans.ingest import land_short_tickets

    landed = land_short_tickets(spark, edge_messages(spark), f"{scratch}/raw", f"{scratch}/quarantine")
    assert landed.count() == 5  # A1 three times, the numeric id and the id-less message
    assert landed.columns == ["summons_number", "issue_date", "violation_code", "violation_description",
                              "house_number", "street_name", "violation_county", "plate_id"]
    reasons = sorted(r.reason for r in spark.read.parquet(f"{scratch}/quarantine").collect())
    assert reasons == ["malformed"] * 4


def test_only_one_whole_json_object_decodes(spark):
    from curbside.sources.messages import decode_json

    good = '{"summons_number": "1", "plate_id": {"a": [1]}}'
    bad = [f"{good} x", f"{good}{good}", f"{good},{good}", f"{good}] x", f"{good}}} x", f"[{good}]", "null", "7", "",
           "{'summons_number': '1'}", '{"summons_number": NaN}', '{"summons_number": "1"']  # malformed on purpose
    rows = [(i, t.encode()) for i, t in enumerate([good, f" \n{good}\n ", *bad])]
    found = decode_json(spark.createDataFrame(rows, "msg_offset long, value binary")).orderBy("msg_offset").collect()
    assert [r.decode_status for r in found] == ["ok", "ok"] + ["malformed"] * len(bad)


def test_numbers_keep_their_digits(spark):
    # Payloads made up for the test: digits inside strings, escaped quotes and malformed numbers.
    texts = [
        '{"summons_number": 7, "fine_amount": 1.50, "street_name": "a \\": 2.50, b", "vehicle_year": 2004}',
        '{"summons_number": "8", "fine_amount": 12345678901234567890.10 }',
        '{"summons_number": "9", "fine_amount": 01.5}',
        '{"summons_number": "10", "fine_amount": 1.5.2}',
    ]
    rows = [(i, t.encode()) for i, t in enumerate(texts)]
    found = decode_json(spark.createDataFrame(rows, "msg_offset long, value binary")).orderBy("msg_offset").collect()
    assert [r.decode_status for r in found] == ["ok", "ok", "malformed", "malformed"]
    assert [r.fine_amount for r in found[:2]] == ["1.50", "12345678901234567890.10"]
    assert (found[0].summons_number, found[0].street_name, found[0].vehicle_year) == ("7", 'a ": 2.50, b', 2004)


def test_points_inside_other_text_are_no_points(spark):
    from curbside.functions.geometry import point

    texts = ["POINT (1 2)", "MULTIPOINT (1 2)", "POINT (1 2) x", "POINT (1 2)\n"]
    df = spark.createDataFrame([(t,) for t in texts], "g string")
    assert [r[0] for r in df.select(point("g")[0]).collect()] == [1.0, None, None, None]


def test_each_message_is_parsed_once(spark):
    decoded = decode_json(edge_messages(spark))
    for df in (quarantined(decoded), decoded_ok(decoded).groupBy("summons_number").count(), decoded_ok(decoded).select("issue_date")):
        # One parse reads the fields, the other makes sure that nothing follows the object.
        assert df._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 2
