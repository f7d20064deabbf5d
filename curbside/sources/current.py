"""Tables with one current version that readers always see whole.

A table is a folder. Every write puts its rows into a new folder inside it and then files an
entry with the next free number in the table's log. Creating that entry makes the write
visible at once, so a reader sees all of it or nothing, and one that began before keeps the
files it started with. Entries are created exclusively: two writers never share a number.

Nothing is deleted. Folders that no reader needs any more can be removed by whoever owns
the storage, with the retention that suits the readers.
"""

from __future__ import annotations

import json
import uuid
import zlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbside.operators.joins import broadcast_if_small
from curbside.session import work_dir

LOG = "_log"
REMOVED, AGE = "_removed", "_age"


def current_path(spark: SparkSession, root: str, name: str) -> str:
    """Where jobs keep the current version of table ``name`` made from the warehouse folder ``root``."""
    return f"{work_dir(spark)}/current/{zlib.crc32(root.rstrip('/').encode()):08x}/{name}"


class CurrentTable:
    """The table at ``path``; with ``key`` columns, rows can also be changed one by one.

    Of several rows with one key, the one with the greatest ``order`` columns is current (with ``earliest``, the
    smallest), then the one written last. Without ``order``, the last write alone decides. A NULL key is a key like any
    other. ``layout`` is the file format, such as parquet or json. After ``compact_after`` changes, they are merged into one
    version; with None, that is left to calls of ``compact``.
    """

    def __init__(self, spark: SparkSession, path: str, key: tuple[str, ...] = (), order: tuple[str, ...] = (),
                 earliest: bool = False, layout: str = "parquet", compact_after: int | None = 20):
        self.spark, self.path, self.key, self.order, self.earliest = spark, path.rstrip("/"), list(key), list(order), earliest
        self.layout, self.compact_after = layout, compact_after
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _numbers(self) -> list[int]:
        log = self._path(f"{self.path}/{LOG}")
        return sorted(int(s.getPath().getName()) for s in self._fs.listStatus(log)) if self._fs.exists(log) else []

    def _entry(self, number: int) -> dict | None:
        stream = self._fs.open(self._path(f"{self.path}/{LOG}/{number:012d}"))
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        # An entry without its last line break is still being written, or its writer has died.
        return json.loads(text) if text.endswith("\n") else None

    def _file(self, rows: dict, full: bool, covers: int | None = None, unsettled: list[int] = []) -> None:
        """Make written ``rows`` visible.

        A full version replaces all entries up to ``covers`` (its own number by default) but the ``unsettled`` ones.
        """
        number = max(self._numbers(), default=0)
        while True:
            number += 1
            try:
                stream = self._fs.create(self._path(f"{self.path}/{LOG}/{number:012d}"), False)
            except Exception as err:
                if "AlreadyExists" not in str(err):
                    raise
                continue
            try:
                entry = {"rows": rows, "full": full, "covers": number if covers is None else covers, "unsettled": unsettled}
                stream.write(bytearray(json.dumps(entry).encode() + b"\n"))
            finally:
                stream.close()
            return

    def _parts(self) -> tuple[dict | None, list[dict], int, list[int]]:
        """The full version, later changes from old to new, the last number and the unsettled ones."""
        base, changes, unsettled, numbers = None, [], [], self._numbers()
        for number in reversed(numbers):
            if base and number <= base["covers"] and number not in base["unsettled"]:
                continue
            entry = self._entry(number)
            if entry is None:
                unsettled.append(number)
            elif not entry["full"]:
                changes.append(entry["rows"])
            elif base is None:
                base = entry
        return base and base["rows"], changes[::-1], max(numbers, default=0), unsettled

    def _write(self, df: DataFrame, files: int | None = None) -> dict:
        folder = f"rows-{uuid.uuid4().hex}"
        (df.repartition(files) if files else df).write.format(self.layout).save(f"{self.path}/{folder}")
        return {"folder": folder, "schema": df.schema.jsonValue()}

    def _read(self, rows: dict) -> DataFrame:
        schema = StructType.fromJson(rows["schema"])
        return self.spark.read.format(self.layout).schema(schema).load(f"{self.path}/{rows['folder']}")

    def exists(self) -> bool:
        """Whether anything was ever written here."""
        return self._parts()[2] > 0

    def replace(self, df: DataFrame, files: int | None = None) -> DataFrame:
        """Make ``df`` the current version, written as ``files`` files if given; returns the rows as written."""
        rows = self._write(df, files)
        self._file(rows, full=True)
        return self._read(rows)

    def change(self, rows: DataFrame, removed: DataFrame | None = None) -> None:
        """Put ``rows`` in the place of those with the same key, and take out the keys in ``removed``."""
        written = rows.withColumn(REMOVED, F.lit(False))
        if removed is not None:
            written = written.unionByName(removed.select(*self.key).withColumn(REMOVED, F.lit(True)), allowMissingColumns=True)
        self._file(self._write(written), full=False)
        if self.compact_after is not None and len(self._parts()[1]) > self.compact_after:
            self.compact()

    def compact(self) -> None:
        """Store what is current as one version, so that readers need not merge changes."""
        # Entries still being written now are left to be merged by readers.
        full, changes, last, unsettled = self._parts()
        self._file(self._write(self._merged(full, changes)), full=True, covers=last, unsettled=unsettled)

    def _changes(self, changes: list[dict]) -> DataFrame:
        """All changed rows with the place of their write in time; folders of one schema are read together."""
        place = F.create_map(*[F.lit(x) for age, rows in enumerate(changes, start=1) for x in (rows["folder"], age)])
        by_schema: dict[str, list[dict]] = {}
        for rows in changes:
            by_schema.setdefault(json.dumps(rows["schema"]), []).append(rows)
        parts = []
        for same in by_schema.values():
            reader = self.spark.read.format(self.layout).schema(StructType.fromJson(same[0]["schema"]))
            part = reader.load([f"{self.path}/{rows['folder']}" for rows in same])
            folder = F.regexp_extract("_metadata.file_path", "rows-[0-9a-f]{32}", 0)
            parts.append(part.withColumn(AGE, F.element_at(place, folder)))
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)

    def read(self) -> DataFrame:
        """The current rows."""
        full, changes, *_ = self._parts()
        if full is None and not changes:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return self._merged(full, changes)

    def _merged(self, full: dict | None, changes: list[dict]) -> DataFrame:
        base = self._read(full) if full else None
        if not changes:
            return base
        changed, kept = self._changes(changes), None
        own = F.struct(*self.key)
        if base is not None:
            keys = broadcast_if_small(changed.select(own.alias("_key")).distinct())
            kept = base.join(keys, own.eqNullSafe(F.col("_key")), "left_anti")
            if self.order:
                rivals = base.join(keys, own.eqNullSafe(F.col("_key")), "left_semi")
                rivals = rivals.withColumns({AGE: F.lit(0), REMOVED: F.lit(False)})
                changed = changed.unionByName(rivals, allowMissingColumns=True)
        columns = [c for c in changed.columns if c not in (AGE, REMOVED)]
        row = F.struct(*columns, REMOVED)
        best = F.min_by(row, F.struct(*self.order, -F.col(AGE))) if self.earliest else F.max_by(row, F.struct(*self.order, AGE))
        newest = changed.groupBy(own.alias("_key")).agg(best.alias("_row"))
        newest = newest.where(~F.col(f"_row.{REMOVED}")).select(*[F.col("_row")[c].alias(c) for c in columns])
        return newest if kept is None else kept.unionByName(newest, allowMissingColumns=True)
