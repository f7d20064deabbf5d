"""Table scans and sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from curbside.sources.current import CurrentTable


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside a warehouse folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_named(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least ``min_partitions`` tasks (default: every core).

    A scan yields one task per file split, so a table stored as a few large
    row groups would run its per-row work (regex keys, JSON decoding) on a
    few cores. Such a scan is rebalanced round-robin; a scan that already
    has enough partitions, as any large table does, passes through with no
    extra shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


# Quotes inside a field are doubled and backslashes are plain text. An empty field is NULL, a quoted empty one is ''.
# Line breaks and surrounding spaces belong to a field. Times are instants with their offset, to the microsecond.
CSV_FORMAT = {
    "header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC",
}


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """CSV files with a header row, in ``CSV_FORMAT``; without a schema every column is text.

    With a schema, a header with other names or another order, and a row that does not fit, are errors. A
    file is read by one task, as a quoted field may hold line breaks.
    """
    # The reader turns an empty field into this mark and the mark into NULL; by default '' is the mark, and lost.
    reader = spark.read.options(**CSV_FORMAT, nullValue="\0")
    if schema is not None:
        reader = reader.schema(schema).options(enforceSchema="false", mode="FAILFAST")
    return reader.csv(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path``, or an empty one of ``schema`` when nothing is there.

    Only a missing path counts as empty; an unreadable table is an error.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        raise RuntimeError(f"table at {path} is unreadable") from err


def write_table(df: DataFrame, path: str, files: int | None = None, mode: str = "errorifexists") -> None:
    """Write ``df`` as a new Parquet table; ``files`` rebalances it into that many files first.

    By default an existing table at ``path`` is an error, never replaced:
    jobs write each version of a table to a fresh folder.
    """
    if files is not None:
        df = df.repartition(files)
    df.write.mode(mode).parquet(path)


def document_folder(spark: SparkSession, target: str) -> CurrentTable:
    """The documents published to a folder, as JSON lines keyed by ``_id``."""
    return CurrentTable(spark, target, key=("_id",), layout="json")


def publish_documents(
    df: DataFrame, target: str | dict, id_column: str = "summons_number", removed: DataFrame | None = None
) -> None:
    """Publish map documents keyed by ``id_column``: each takes the place of the one with its key.

    A dict target holds search-index connector options (``es.resource`` and
    node settings) and needs that connector on the class path. A string target is a folder that
    holds the documents as JSON lines; ``document_folder(spark, target).read()`` gives the current ones, one per key.
    Documents whose key is in ``removed`` are taken out.
    """
    if isinstance(target, dict):
        index = lambda rows, how: rows.write.format("es").options(
            **{"es.mapping.id": id_column, "es.write.operation": how, **target}).mode("append").save()
        index(df, "upsert")
        if removed is not None:
            index(removed.select(id_column), "delete")
        return
    gone = None if removed is None else removed.select(F.col(id_column).alias("_id"))
    document_folder(df.sparkSession, target).change(df.withColumn("_id", F.col(id_column)), gone)
