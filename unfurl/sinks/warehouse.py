"""Typed target tables in the Spark catalog: provisioning, appends, upserts and read-back.

A warehouse is one catalog namespace whose tables live below a shared folder. Target tables are
created from their declared columns (``varchar(n)`` keeps its bound, ``NUMBER(p,s)`` becomes
``decimal(p,s)``, ``TIMESTAMP_NTZ`` becomes ``timestamp_ntz``, ``object`` becomes JSON text) and
every statement is guarded by ``IF NOT EXISTS``, so provisioning twice changes nothing.

Table names may contain characters the session catalog refuses (such as dots); the catalog name
replaces each of them with ``__`` while the exact name is kept as a table property and in the
folder name.

Every table is partitioned by the load run that wrote its rows. An append writes one new partition, so
appends never deduplicate, while writing the same run again replaces only that run's partition: a
restarted run cannot append its rows twice.

Keyed tables form groups that share a key, such as the document a row comes from. An upsert appends
just the changed rows of every table of the group as one run. It then commits them by appending the
changed keys with a new version number to the group's version table. Readers keep, per key, the rows of
the run with its newest version, so an upsert that stops before its commit changes nothing, and all
tables of the group switch together. ``compact`` rewrites a group as one run and detaches all others.
Tables are external (they live at a given folder), so dropping a partition never deletes files.
"""

from __future__ import annotations

import re
import uuid
import zlib
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.functions.convert import ddl_type_of
from unfurl.functions.paths import col, quote
from unfurl.model import TargetColumn
from unfurl.session import run_concurrently, work_dir

LOAD_RUN = "_load_run"
TABLE_ID_PROPERTY = "target.table_id"
KEY_PROPERTY = "target.key"
GROUP_PROPERTY = "target.group"


def catalog_name(table_id: str) -> str:
    """The session-catalog name of a target table: characters it refuses become ``__``.

    The catalog ignores case, so ids with capitals get a suffix that tells them apart.
    """
    suffix = f"__{zlib.crc32(table_id.encode()):08x}" if table_id != table_id.lower() else ""
    return re.sub(r"[^A-Za-z0-9_]", "__", table_id) + suffix


@dataclass
class Warehouse:
    """One catalog namespace of target tables below ``location``."""

    spark: SparkSession
    namespace: str
    location: str

    @classmethod
    def open(cls, spark: SparkSession, namespace: str, location: str | None = None) -> Warehouse:
        """Create the namespace when missing (at ``location``, else below the shared work folder).

        An existing namespace keeps the location that it has.
        """
        if spark.catalog.databaseExists(namespace):
            return cls(spark, namespace, location or spark.catalog.getDatabase(namespace).locationUri)
        if location is None:
            location = work_dir(spark, f"warehouse-{namespace}")
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote(namespace)} LOCATION '{location}'")
        return cls(spark, namespace, location)

    def name(self, table_id: str) -> str:
        return f"{quote(self.namespace)}.{quote(catalog_name(table_id))}"

    def exists(self, table_id: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.namespace}.{catalog_name(table_id)}")

    def table_count(self) -> int:
        return sum(not t.isTemporary for t in self.spark.catalog.listTables(self.namespace))

    def check_names(self, table_ids) -> None:
        seen: dict[str, str] = {}
        for t in table_ids:
            other = seen.setdefault(catalog_name(t).lower(), t)
            if other != t:
                raise ValueError(f"target tables {other!r} and {t!r} map to the same catalog name")

    def create_table(self, table_id: str, columns, key: str | None = None, group: str | None = None) -> bool:
        """Create one empty typed table if missing; returns whether it was created now."""
        if self.exists(table_id):
            return False
        body = ", ".join(f"{quote(c.name)} {ddl_type_of(c.type)}" for c in columns)
        props = f"'{TABLE_ID_PROPERTY}' = '{table_id}'"
        if key:
            props += f", '{KEY_PROPERTY}' = '{key}', '{GROUP_PROPERTY}' = '{group}'"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table_id)} ({body}, {quote(LOAD_RUN)} STRING) USING parquet "
            f"OPTIONS ('partitionOverwriteMode' = 'dynamic') PARTITIONED BY ({quote(LOAD_RUN)}) "
            f"LOCATION '{self.location.rstrip('/')}/{table_id}' TBLPROPERTIES ({props})"
        )
        return True

    def provision(self, targets: dict[str, tuple[TargetColumn, ...]], key: str | None = None, group: str | None = None) -> list[str]:
        """Create every missing target table; returns the ids created now.

        With a ``key`` column and a ``group`` name the tables take upserts, see :meth:`upsert`.
        """
        self.check_names(targets)
        if key:
            self.create_table(_versions(group), (TargetColumn("key", "string"), TargetColumn("version", "bigint"), TargetColumn("run", "string")))
        return [t for t, columns in targets.items() if self.create_table(t, columns, key, group)]

    def add_columns(self, table_id: str, columns) -> None:
        """Add columns after the existing ones; they are NULL in all stored rows."""
        if columns:
            body = ", ".join(f"{quote(c.name)} {ddl_type_of(c.type)}" for c in columns)
            self.spark.sql(f"ALTER TABLE {self.name(table_id)} ADD COLUMNS ({body})")

    def columns(self, table_id: str) -> list[str]:
        """Stored data columns in table order (without the partition column)."""
        return [c for c in self.spark.table(self.name(table_id)).columns if c != LOAD_RUN]

    def read(self, table_id: str) -> DataFrame:
        """The stored rows of a target table, data columns only; of keyed tables the newest versions.

        Rows of keyed tables whose key is NULL have no versions and are all kept.
        """
        stored = self.spark.table(self.name(table_id))
        key, names = self.property(table_id, KEY_PROPERTY), self.columns(table_id)
        if key:
            versions = self.read(_versions(self.property(table_id, GROUP_PROPERTY)))
            newest = versions.groupBy("key").agg(F.max(F.struct("version", "run"))["run"].alias("__run"))
            current = (F.col("__run") == col(LOAD_RUN)) | col(key).isNull()
            stored = stored.join(newest, stored[quote(key)] == newest["key"], "left").where(current)
            return stored.select(*[stored[quote(c)] for c in names])
        return stored.select(*[col(c) for c in names])

    def property(self, table_id: str, key: str) -> str | None:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table_id)} ({quote(key)})").collect()
        value = rows[0]["value"] if rows else None
        return None if value is None or "does not have property" in value else value

    def stored_table_id(self, table_id: str) -> str:
        return self.property(table_id, TABLE_ID_PROPERTY) or table_id

    def append(self, table_id: str, rows: DataFrame, load_run: str, repeated: bool = True) -> None:
        """Write ``rows`` (already fitted) as load run ``load_run``; rewriting a run replaces it.

        Callers that know the run to be new pass ``repeated=False``, which saves a catalog statement.
        """
        names = self.columns(table_id)
        ordered = rows.select(*[col(c) for c in names], F.lit(load_run).alias(LOAD_RUN))
        # Only this run's partition is replaced. It is detached first, as a run that now has no rows
        # writes no partition.
        if repeated:
            self._detach(table_id, [load_run])
        ordered.write.insertInto(self.name(table_id), overwrite=True)

    def _detach(self, table_id: str, runs: list[str]) -> None:
        if runs:
            dropped = ", ".join(f"PARTITION ({quote(LOAD_RUN)} = '{run}')" for run in runs)
            self.spark.sql(f"ALTER TABLE {self.name(table_id)} DROP IF EXISTS {dropped}")

    def upsert(self, group: str, rows: dict[str, DataFrame], keys: DataFrame, load_run: str, others: dict[str, DataFrame] | None = None) -> None:
        """Replace the rows of ``keys`` (a one-column frame) in the tables of a group by ``rows``.

        Keys without new rows are removed. Only the changed rows and keys are written. Repeating a run
        that stopped replaces what it wrote. ``others`` are appended to tables outside the group, before the
        upsert takes effect.
        """
        appends = (rows | (others or {})).items()
        run_concurrently([lambda t=t, new=new: self.append(t, new, load_run) for t, new in appends])
        newest = self.read(_versions(group)).agg(F.max("version")).first()[0] or 0
        changed = keys.select(col(keys.columns[0]).cast("string").alias("key")).dropna().distinct()
        self.append(_versions(group), changed.select("key", F.lit(newest + 1).alias("version"), F.lit(load_run).alias("run")), load_run)

    def compact(self, group: str, table_ids: list[str]) -> None:
        """Store the current rows of all tables of a group as one run, and detach all earlier runs."""
        run = f"compact-{uuid.uuid4().hex[:16]}"
        rows = {t: self.read(t) for t in table_ids}
        keys = reduce(DataFrame.union, [frame.select(col(self.property(t, KEY_PROPERTY))) for t, frame in rows.items()])
        self.upsert(group, rows, keys, run)
        # Rows go before versions, so that no removed key can come back in between.
        for table_id in [*table_ids, _versions(group)]:
            runs = self.spark.sql(f"SHOW PARTITIONS {self.name(table_id)}").collect()
            self._detach(table_id, [r for r in (p[0].split("=", 1)[1] for p in runs) if r != run])

    def row_count(self, table_id: str) -> int:
        return self.spark.table(self.name(table_id)).count()


def _versions(group: str) -> str:
    return f"_versions_{group}"


def stored_schema(spark: SparkSession, qualified: str):
    """Field name, Spark type text, declared varchar bound and nullability of a stored table."""
    out = []
    for f in spark.table(qualified).schema.fields:
        if f.name == LOAD_RUN:
            continue
        declared = f.metadata.get("__CHAR_VARCHAR_TYPE_STRING", "")
        m = re.fullmatch(r"varchar\((\d+)\)", declared)
        out.append((f.name, f.dataType.simpleString(), int(m.group(1)) if m else None, f.nullable))
    return out
