"""Parquet tables kept in a folder, registered in the session catalog.

Each store is one catalog database whose tables are external parquet tables
under ``<root>/<database>/``.  Writes are set-based, idempotent and never
remove files:

* ``insert_new`` appends only rows whose key is absent (anti-join);
* ``materialize`` checkpoints a frame that several writes or counts reuse;
* ``replace`` writes a full new snapshot once, into a fresh folder, and points
  the table at it (``ALTER TABLE ... SET LOCATION``); the new snapshot may be
  computed from the table itself, since it never overwrites what it reads;
* ``update_columns`` is a keyed update: a left join, then ``replace``.

Tables named in ``monthly`` are kept by month of their price date, each month in a folder of its own.  ``replace_months`` and
``update_columns`` write only the months that they change; the table then points at the new folders and at the
untouched ones, all in one step, so a reader sees every change or none.

The current snapshot of every table is also appended to a small pointer
table, so a new session registers each table over its latest snapshot and a
stopped run resumes where it was.
"""

from __future__ import annotations

import re
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from navsentry.schemas import LINEAGE, ROW_GROUP_ROWS, STORED_TABLES, ddl
from navsentry.session import checkpoint_dir, tables_root

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")
_MONTH = re.compile(r"/month=(\d+)$")


def month_of(date: str = "price_date") -> Column:
    """The month of a date as a number such as 202407; 0 without a date."""
    return F.coalesce(F.year(date) * 100 + F.month(date), F.lit(0))


def months_in(df: DataFrame) -> set[int]:
    """The months of ``df``'s price dates, a set that only the calendar bounds."""
    return {r[0] for r in df.select(month_of()).distinct().collect()}


class TableStore:
    """Typed parquet tables of one database under a root folder."""

    def __init__(self, spark: SparkSession, database: str, root: str | None = None,
                 monthly: tuple[str, ...] = ("fact_anomalies",)):
        if not _NAME.match(database):
            raise ValueError(f"invalid database name: {database!r}")
        self.spark = spark
        self.database = database
        self.monthly = monthly
        self.root = (root or tables_root(spark)).rstrip("/") + "/" + database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{self.root}'")

    def name(self, table: str) -> str:
        if not _NAME.match(table):
            raise ValueError(f"invalid table name: {table!r}")
        return f"{self.database}.{table}"

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def _pointers(self) -> str:
        return f"{self.root}/_snapshots"

    def _current_location(self, table: str) -> str:
        """The latest snapshot folder recorded for ``table``, else its first folder."""
        try:
            recorded = (self.spark.read.parquet(self._pointers())
                        .filter(F.col("table_name") == table)
                        .orderBy(F.desc("version")).select("location").first())
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
            recorded = None
        return recorded["location"] if recorded else self.path(table)

    def _record_location(self, table: str, location: str) -> None:
        row = [(table, location, datetime.now(timezone.utc).replace(tzinfo=None).isoformat())]
        (self.spark.createDataFrame(row, "table_name string, location string, version string")
         .write.mode("append").parquet(self._pointers()))

    def create(self, table: str, schema: T.StructType | None = None) -> None:
        """CREATE TABLE IF NOT EXISTS with the declared columns, over its latest snapshot."""
        if self.exists(table):
            return
        schema = schema or STORED_TABLES[table]
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({ddl(schema)}) "
                       f"USING parquet LOCATION '{self._current_location(table)}'")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def columns(self, table: str) -> list[str]:
        return self.read(table).columns

    def folders(self, table: str) -> list[str]:
        """The folders that hold the table, or one for each of its months."""
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}")
        location = described.filter("col_name = 'Location'").first()["data_type"]
        if "{" not in location:
            return [location]
        root, _, names = location[:-1].partition("{")
        return [root + name for name in names.split(",")]

    def _full_schema(self, table: str) -> T.StructType:
        return T.StructType([*self.read(table).schema.fields, *LINEAGE.get(table, [])])

    def rows(self, table: str, months: set[int] | None = None) -> DataFrame:
        """The stored rows, of all months or of ``months``, with the columns that the table does not declare."""
        folders = [f for f in self.folders(table) if months is None or (found := _MONTH.search(f)) and int(found[1]) in months]
        if not folders or folders[0].endswith("/" + table):  # created but not written yet
            return self.spark.createDataFrame([], self._full_schema(table))
        return self.spark.read.schema(self._full_schema(table)).parquet(*folders)

    def _conform(self, table: str, df: DataFrame, lineage: bool = True) -> DataFrame:
        target = self._full_schema(table) if lineage else self.read(table).schema
        beside = {f.name for f in LINEAGE.get(table, [])} - set(df.columns)
        return df.select(*[(F.lit(None) if f.name in beside else F.col(f.name)).cast(f.dataType).alias(f.name) for f in target.fields])

    def _write_months(self, table: str, df: DataFrame) -> list[str]:
        """Write ``df`` into a new folder by month; returns the months' folders."""
        folder = f"{self.path(table)}__{uuid.uuid4().hex}"
        rows = self._conform(table, df).withColumn("month", month_of())
        rows.hint("rebalance", "month").write.partitionBy("month").parquet(folder)
        months = self.spark.read.schema("month int").option("basePath", folder).parquet(folder).distinct().collect()
        return [f"{folder}/month={r['month']}" for r in months]

    def _publish(self, table: str, location: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{location}'")
        self.spark.catalog.refreshTable(self.name(table))
        self._record_location(table, location)

    def _publish_months(self, table: str, folders: list[str]) -> None:
        names = sorted("/".join(f.rsplit("/", 2)[1:]) for f in folders)
        if names:
            self._publish(table, f"{self.root}/{{{','.join(names)}}}")
        else:
            self._publish(table, self._write_plain(table, self.spark.createDataFrame([], self._full_schema(table))))

    def _write_plain(self, table: str, df: DataFrame) -> str:
        location = f"{self.path(table)}__{uuid.uuid4().hex}"
        options = {"parquet.block.row.count.limit": ROW_GROUP_ROWS[table]} if table in ROW_GROUP_ROWS else {}
        self._conform(table, df).write.mode("errorifexists").options(**options).parquet(location)
        return location

    def replace_months(self, table: str, df: DataFrame, months: set[int]) -> None:
        """Make ``df`` the content of ``months`` (all its rows lie in them); the files of other months stay as they are."""
        stay = [f for f in self.folders(table) if (found := _MONTH.search(f)) and int(found[1]) not in months]
        self._publish_months(table, stay + self._write_months(table, df))

    def append(self, table: str, df: DataFrame) -> None:
        if table in self.monthly:
            stay = [f for f in self.folders(table) if _MONTH.search(f)]
            self._publish_months(table, stay + self._write_months(table, df))
        else:
            self._conform(table, df, lineage=False).write.insertInto(self.name(table))

    def insert_new(self, table: str, df: DataFrame, key: list[str]) -> None:
        """Append the rows of ``df`` whose key is not stored yet.

        The anti-join reads the table's current files while the append adds
        new ones; inserting the same rows again adds nothing.
        """
        stored = self.read(table).select(*key)
        self.append(table, df.join(stored, key, "left_anti"))

    def materialize(self, df: DataFrame) -> DataFrame:
        """Compute ``df`` once into the checkpoint folder and read it from there."""
        checkpoint_dir(self.spark)
        return df.checkpoint(eager=True)

    def replace(self, table: str, df: DataFrame) -> None:
        """Make ``df`` the table's content (``df`` may be computed from the table).

        One write, into a new snapshot folder; earlier snapshots stay as they
        were and are simply no longer read.
        """
        if table in self.monthly:
            self._publish_months(table, self._write_months(table, df))
        else:
            self._publish(table, self._write_plain(table, df))

    def replace_carrying(self, table: str, df: DataFrame, key: list[str],
                         carried: list[str]) -> None:
        """Make ``df`` the table's content; rows stored before keep their ``carried`` values.

        Rows that ``df`` no longer has are gone.  A carried value that was NULL is taken
        from ``df``.
        """
        old = self.read(table).select(*key, *[F.col(c).alias(f"_old_{c}") for c in carried])
        self.replace(table, df.join(old, key, "left").withColumns(
            {c: F.coalesce(F.col(f"_old_{c}"), F.col(c)) for c in carried}))

    def update_columns(self, table: str, updates: DataFrame, key: list[str],
                       columns: list[str]) -> None:
        """Set ``columns`` from ``updates`` on rows whose key matches; others stay.

        A matched update may set NULL, so the new value is chosen by match,
        not by ``coalesce``.  A table kept by month has only the months of those rows written again.
        """
        months = None
        if table in self.monthly:
            months = months_in(self.read(table).select(*{*key, "price_date"}).join(updates.select(*key), key, "left_semi"))
            if not months:
                return
        current = self.rows(table, months)
        upd = updates.select(*key, *[F.col(c).alias(f"_new_{c}") for c in columns],
                             F.lit(True).alias("_matched"))
        joined = current.join(upd, key, "left")
        hit = F.col("_matched").isNotNull()
        merged = joined.withColumns({c: F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c))
                                     for c in columns})
        merged = merged.select(*current.columns)
        if months is None:
            self.replace(table, merged)
        else:
            self.replace_months(table, merged, months)

    def empty(self, table: str) -> None:
        """Point the table at a new, empty snapshot."""
        schema = self.read(table).schema
        self.replace(table, self.spark.createDataFrame([], schema))

    def drop(self, table: str) -> None:
        """Leave the table empty, then drop it from the catalog.

        Creating it again starts from the empty snapshot; no file is removed.
        """
        if self.exists(table):
            self.empty(table)
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")

    def create_view(self, view: str, sql: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(view)} AS {sql}")

    def drop_view(self, view: str) -> None:
        self.spark.sql(f"DROP VIEW IF EXISTS {self.name(view)}")

    def view_exists(self, view: str) -> bool:
        return self.exists(view)
