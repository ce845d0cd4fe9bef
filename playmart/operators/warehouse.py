"""Stored warehouse tables.

A warehouse is a root folder plus a database in the session catalog.
Each table is an external Parquet table in its own folder under the root,
created from its spec.  Appends go through ``insertInto`` (by position,
after projecting the spec's columns) with the NOT NULL checks inside the
write, so a failing append commits nothing and the table keeps its rows.

Dropping a table removes it from the catalog only; its files are left in
place for their owner, and a later create starts an empty table in a new
folder.  Only ``delete_written`` deletes files: those that the same
object wrote.

Session catalogs can end with their process, so every change of a table is
also recorded under ``<root>/_tables``.  Opening a warehouse registers the
recorded tables that the session's catalog does not know yet.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from playmart.operators.constraints import enforce_not_null
from playmart.schemas import TableSpec

# Fact rows of one play lie together and differ little, which zstd uses better than Spark's default.
COMPRESSION = "zstd"
STORED_AS = f"USING parquet OPTIONS (compression '{COMPRESSION}')"

RECORD_SCHEMA = "name string, at bigint, definition string, location string, read_only boolean"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or "playmart_" + hashlib.sha1(self.root.encode()).hexdigest()[:12]
        self._read_only: set[str] = set()
        self._written: list[str] = []
        # The database lives under the warehouse root, not in the working directory.
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/_database'")
        self._register_recorded()

    # Records of the tables --------------------------------------------------------

    def _record(self, name: str, definition: str | None, location: str | None, read_only: bool = False) -> None:
        """Note a table's present definition and folder; no definition means dropped."""
        values = [name, time.time_ns(), definition, location, read_only]
        row = self.spark.range(1).select(*[F.lit(v).alias(c.split()[0]) for v, c in zip(values, RECORD_SCHEMA.split(", "))])
        row.select(*[F.col(c.split()[0]).cast(c.split()[1]) for c in RECORD_SCHEMA.split(", ")]).coalesce(1).write.mode(
            "append"
        ).parquet(f"{self.root}/_tables")

    def _register_recorded(self) -> None:
        try:
            records = self.spark.read.schema(RECORD_SCHEMA).parquet(f"{self.root}/_tables")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return
        # One row per table name, however many changes there were.
        latest = records.groupBy("name").agg(F.max_by(F.struct("definition", "location", "read_only"), "at").alias("r"))
        for r in latest.select("name", "r.*").where("definition IS NOT NULL").collect():
            if not self.exists(r["name"]):
                self._define(r["name"], r["definition"], r["location"])
            if r["read_only"]:
                self._read_only.add(r["name"])

    def _define(self, name: str, definition: str, location: str) -> None:
        self.spark.sql(f"CREATE TABLE {self.qualified(name)} {definition} LOCATION '{location}'")

    # Names and existence --------------------------------------------------------

    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def new_location(self, table: str) -> str:
        """A new folder for a table's files, noted as written by this object."""
        self._written.append(f"{self.root}/{table}/v-{uuid.uuid4().hex[:12]}")
        return self._written[-1]

    def delete_written(self) -> None:
        """Delete the table files that this object wrote; the warehouse can't be read any more.

        Tables that were there before, and attached ones, keep their files.
        """
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        while self._written:
            path = hadoop.Path(self._written.pop())
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    # DDL ----------------------------------------------------------------------

    def create(self, spec: TableSpec, buckets: int | None = None, location: str | None = None) -> bool:
        """Create the table empty unless it exists; True when created.

        With ``buckets`` a table that has a bucket key is clustered by it
        into that many buckets and sorted by its key within each bucket.
        """
        if self.exists(spec.name):
            return False
        ddl = f"({spec.ddl_columns()}) {STORED_AS}"
        if buckets and spec.bucket_key:
            sort = f" SORTED BY (`{spec.sort_key}`)" if spec.sort_key else ""
            ddl += f" CLUSTERED BY (`{spec.bucket_key}`){sort} INTO {int(buckets)} BUCKETS"
        location = location or self.new_location(spec.name)
        self._define(spec.name, ddl, location)
        self._record(spec.name, ddl, location)
        return True

    def attach(self, spec: TableSpec, path: str) -> bool:
        """Register existing Parquet files as the table, read-only; True when attached.

        Attached tables are only read: appending to one is refused, so the
        files stay exactly as their owner wrote them.
        """
        if self.exists(spec.name):
            return False
        ddl = f"({spec.ddl_columns()}) USING parquet"
        self._define(spec.name, ddl, path)
        self._record(spec.name, ddl, path, read_only=True)
        self._read_only.add(spec.name)
        return True

    def drop(self, spec: TableSpec) -> None:
        """Remove the table from the catalog; a missing table is no error."""
        if self.exists(spec.name):
            self._record(spec.name, None, None)
            self.spark.sql(f"DROP TABLE {self.qualified(spec.name)}")
            self._read_only.discard(spec.name)

    # Reads --------------------------------------------------------------------

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def size_in_bytes(self, table: str) -> int | None:
        """The table's size from catalog statistics (``ANALYZE TABLE``), if known."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(table)}").collect()
        for r in rows:
            if r["col_name"] == "Statistics" and r["data_type"]:
                return int(r["data_type"].split(" bytes")[0].replace(",", ""))
        return None

    def dimension(self, table: str, max_bytes: int | None = None) -> DataFrame:
        """A dimension marked for copying to every worker while it stays small.

        The broadcast hint is added only when the table's measured size is
        at most ``max_bytes`` (default: the session's broadcast threshold);
        otherwise the table is returned plain and joins shuffle as usual.
        """
        limit = max_bytes
        if limit is None:
            limit = _bytes(self.spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))
        size = self.size_in_bytes(table)
        df = self.table(table)
        if size is not None and 0 <= size <= limit:
            return F.broadcast(df)
        return df

    def count(self, table: str) -> int:
        """Row count; Parquet answers it from file footers."""
        return self.table(table).count() if self.exists(table) else 0

    def max_value(self, table: str, column: str) -> int | None:
        if not self.exists(table):
            return None
        return self.table(table).agg(F.max(column)).first()[0]

    def next_id(self, spec: TableSpec) -> int:
        """The first identity value of the next append: 0, or above the maximum."""
        current = self.max_value(spec.name, spec.identity) if spec.identity else None
        return 0 if current is None else int(current) + 1

    # Writes -------------------------------------------------------------------

    def replace(self, table: str, df: DataFrame) -> None:
        """Store ``df`` as a new version of ``table`` and point the table at it.

        The previous version's files stay where they are; readers switch
        from the old complete version to the new complete one.
        """
        location = self.new_location(table)
        df.write.parquet(location, compression=COMPRESSION)
        ddl = "(" + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields) + f") {STORED_AS}"
        if self.exists(table):
            self.spark.sql(f"ALTER TABLE {self.qualified(table)} SET LOCATION '{location}'")
            self.spark.catalog.refreshTable(self.qualified(table))
        else:
            self._define(table, ddl, location)
        self._record(table, ddl, location)

    def extend(self, table: str, df: DataFrame) -> None:
        """Add rows to a table that :meth:`replace` stored."""
        df.select(*self.table(table).columns).write.insertInto(self.qualified(table))
        self.spark.catalog.refreshTable(self.qualified(table))

    def append(self, df: DataFrame, spec: TableSpec, count: bool = True) -> int | None:
        """Append rows (checked against the spec); returns the number added.

        With ``count=False`` the table is not counted before and after, and
        None is returned.
        """
        if spec.name in self._read_only:
            raise PermissionError(f"{spec.name} is attached read-only")
        before = self.count(spec.name) if count else 0
        checked = enforce_not_null(df.select(*spec.columns), spec)
        checked.write.insertInto(self.qualified(spec.name))
        self.spark.catalog.refreshTable(self.qualified(spec.name))
        return self.count(spec.name) - before if count else None


def _bytes(size: str) -> int:
    """A size setting in bytes: ``10485760``, ``10485760b``, ``10MB`` or ``10m``."""
    number = size.lower().removesuffix("b").rstrip("kmgt")
    unit = size.lower().removesuffix("b")[len(number) :]
    return int(number) << (10 * " kmgt".index(unit or " "))
