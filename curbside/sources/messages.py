"""Message logs: bounded or unbounded reads and JSON decoding.

A message log is any DataFrame with a binary ``value`` column and the usual
topic metadata (``topic``, ``topic_partition``, ``msg_offset``, ``msg_time``).
A dict source holds Kafka connector options; a string source is a Parquet
table or folder that holds an archived log with the same columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from curbside.schemas import INTEGER_FIELDS, TICKET_FIELDS

METADATA = ["topic", "topic_partition", "msg_offset", "msg_time"]
# Kafka's own column names for the metadata above.
KAFKA_METADATA = {"partition": "topic_partition", "offset": "msg_offset", "timestamp": "msg_time"}
CORRUPT = "_corrupt_record"


def read_messages(spark: SparkSession, source: str | dict, stream: bool = False, **options) -> DataFrame:
    """Read a message log from the earliest message, bounded or as a stream."""
    reader = spark.readStream if stream else spark.read
    if isinstance(source, dict):
        df = reader.format("kafka").options(**{"startingOffsets": "earliest", **source}).load()
        return df.withColumnsRenamed(KAFKA_METADATA)
    if stream:
        schema = spark.read.options(**options).parquet(source).schema
        folder, file_filter = stream_location(spark, source)
        if file_filter:
            options = {"pathGlobFilter": file_filter, **options}
        return reader.schema(schema).options(**options).parquet(folder)
    return reader.parquet(source)


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file stream watches a folder: a single file is watched through its folder and name."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isFile():
        return hpath.getParent().toString(), hpath.getName()
    return path, None


def payload_text(value: Column) -> Column:
    return value.cast("string")


def decode_status(text: Column, parsed: Column, id_field: str | None) -> Column:
    """'malformed' unless the text is UTF-8 of one JSON object; 'no_id' without an id; else 'ok'."""
    decodes = F.coalesce(F.is_valid_utf8(text) & parsed.isNotNull(), F.lit(False))
    status = F.when(~decodes, "malformed")
    if id_field is not None:
        status = status.when(parsed[id_field].isNull(), "no_id")
    return status.otherwise("ok")


def quote_numbers(text: Column) -> Column:
    """JSON text with its numbers as strings, where a field holds a fraction or an exponent.

    The JSON reader renders such numbers anew (1.50 as 1.5). Each match starts where the
    last one ended and steps over whole strings, so digits inside strings stay as they are.
    """
    number = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?(?=\s*[,}\]])"
    between = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    return F.when(text.rlike(r'"\s*:\s*-?\d+[.eE]'), F.regexp_replace(text, f"{between}({number})", '$1"$2"')).otherwise(text)


def fixed(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with ``columns`` computed once per row, here.

    The optimizer otherwise repeats a costly expression wherever its column is used, in filters above all. It does
    not look into the rows that a generator makes, so each row is made from a list of one.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def one_object(df: DataFrame, text: str, schema: StructType, out: str) -> DataFrame:
    """``df`` with column ``text`` read into ``out`` as ``schema`` if it is exactly one JSON object, else NULL.

    The JSON reader stops after the first value and ignores what follows. So the
    text is read as the only item of a list and as the only field of an
    object: whatever follows the first value breaks at least one of the two.
    """
    text = F.col(text)
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(schema), strict)
    whole = StructType([StructField("item", StringType()), StructField(CORRUPT, StringType())])
    field = F.from_json(F.concat(F.lit('{"item":'), text, F.lit("}")), whole, {**strict, "columnNameOfCorruptRecord": CORRUPT})
    read = fixed(df, _items=items, _field=field)
    good = text.rlike(r"^\s*\{") & (F.size("_items") == 1) & F.col("_field")[CORRUPT].isNull()
    return read.withColumn(out, F.when(good, F.get("_items", F.lit(0)))).drop("_items", "_field")


def decode_json(
    messages: DataFrame,
    fields: list[str] = TICKET_FIELDS,
    integer_fields: list[str] = INTEGER_FIELDS,
    id_field: str | None = "summons_number",
    keep: list[str] = METADATA,
) -> DataFrame:
    """Decode ``value`` into ``fields`` plus a ``decode_status`` column.

    JSON strings become text, JSON numbers their digits, missing fields and
    null become NULL and extra fields are ignored. Integer fields also accept
    quoted whole numbers, else NULL. Message columns in ``keep`` are kept.
    """
    text = payload_text(F.col("value"))
    kept = [c for c in keep if c in messages.columns]
    quoted = fixed(messages.select(*kept, text.alias("_text")), _quoted=quote_numbers(F.col("_text")))
    staged = one_object(quoted, "_quoted", StructType([StructField(f, StringType()) for f in fields]), "_msg")
    values = [
        (F.col("_msg")[f].try_cast("int") if f in integer_fields else F.col("_msg")[f]).alias(f)
        for f in fields
    ]
    return staged.select(
        *kept, *values,
        decode_status(F.col("_text"), F.col("_msg"), id_field).alias("decode_status"),
        F.col("_text").alias("payload"),
    )


def decoded_ok(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("decode_status") == "ok")


def quarantined(decoded: DataFrame) -> DataFrame:
    """Messages set aside: undecodable payloads and decoded messages without an id."""
    return decoded.where(F.col("decode_status") != "ok").select(
        "topic_partition", "msg_offset", "msg_time",
        F.make_valid_utf8(F.col("payload")).alias("value"),
        F.col("decode_status").alias("reason"),
    )
