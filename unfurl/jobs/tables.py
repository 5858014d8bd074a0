"""Jobs that unnest arrays and load the parent, child and system target tables."""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.functions.paths import col, dots_to_underscores
from unfurl.jobs import common
from unfurl.model import Field, Model, Table, TargetColumn
from unfurl.operators.people import same_people
from unfurl.operators.pseudonyms import hide_users, pseudonym
from unfurl.operators.quality import row_fingerprint
from unfurl.operators.regroup import ROW, join_documents, numbered, split_documents
from unfurl.operators.unnest import discover_levels, unnest, unnest_levels
from unfurl.operators.users import gather_users
from unfurl.plans.migrate import fresh_warehouse, load_tables, migrate
from unfurl.plans.tables import narrow, needed_members
from unfurl.session import materialize, stage
from unfurl.sinks.warehouse import Warehouse


def unnest_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line as its own row, with the element's members as top-level columns."""
    return unnest(common.documents(spark, tables_dir), "child_table_1")


def unnest_drop_childless(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approval notes as rows with their document id; documents without notes give none."""
    notes = unnest(common.documents(spark, tables_dir), "child_table_2", [("_parent_id", "_id")])
    return notes.select("_id", "note", "_parent_id")


def inherit_parent_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit entries with the document id and the whole document creator appended, in pair order."""
    audit = unnest(
        common.documents(spark, tables_dir), "system_table_1", [("_parent_id", "_id"), ("_parent_created_by", "_created_by")]
    )
    return audit.select("_id", "action", "_parent_id", "_parent_created_by")


def inherit_fill_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines whose NULL model id is filled from their document's model id."""
    lines = unnest(common.documents(spark, tables_dir), "child_table_1", [("_model_id", "_model_id")])
    return lines.select("_id", "_model_id")


def unnest_chained(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges of every order line as a grandchild table that inherits through the line.

    Lines take the document's model id where theirs is NULL; each charge then takes the line's
    resulting model id and the line id.
    """
    m = common.model(spark, tables_dir)
    charges = m.table(common.CHARGES)
    lines = m.parent_of(charges)
    full = common.documents(spark, tables_dir)
    # Read only the members the charges need: line id and model id, and the charges themselves.
    docs = common.document_reader(spark, tables_dir)(narrow(full.schema, needed_members(m, charges)))
    line_rows = unnest(docs, lines.path, lines.inherit)
    charge_rows = unnest(line_rows, charges.path[len(lines.path):], charges.inherit)
    return charge_rows.select("_model_id", "kind", "rate", "_line_id")


def unnest_sibling_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the two sibling line and note arrays, each unnested from the document itself."""
    docs = common.documents(spark, tables_dir)
    frames = []
    for path in ("child_table_1", "child_table_2"):
        rows = unnest(docs, path, [("_parent_id", "_id")])
        frames.append(rows.select(F.lit(path).alias("array_path"), col("_id"), col("_parent_id")))
    return reduce(DataFrame.unionByName, frames)


def unnest_all_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find every array of records at any depth, unnest each level into its own table, count its rows."""
    docs = common.documents(spark, tables_dir)
    frames, depths = unnest_levels(docs), {level.name: level.depth for level in discover_levels(docs.schema)}
    counts = [
        frame.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(path).alias("array_path"), F.lit(depths[path]).alias("depth"), "n_rows"
        )
        for path, frame in frames.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def _load_and_read(spark: SparkSession, tables_dir: str, tables: list[str], show: str) -> DataFrame:
    m = common.model(spark, tables_dir)
    warehouse = fresh_warehouse(spark, "doc_warehouse")
    load_tables(common.documents(spark, tables_dir), m, warehouse, tables=tables, reader=common.document_reader(spark, tables_dir))
    return dots_to_underscores(warehouse.read(show))


def unnest_watchers_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the users watching each document into a child table that inherits the document's id."""
    target = tuple(TargetColumn(name, "varchar(16777216)") for name in ("_id", "Name", "Kind")) + (TargetColumn("_parent_id", "varchar(24)"),)
    fields = tuple(Field(c.name, "Text") for c in target)
    watchers = Table(f"{common.PARENT}._watchers", "child", fields, ("_watchers",), common.PARENT, (("_parent_id", "_id"),), target)
    m = Model(common.PARENT, {common.PARENT: Table(common.PARENT, "parent", ()), watchers.table_id: watchers})
    warehouse = fresh_warehouse(spark)
    load_tables(common.documents(spark, tables_dir), m, warehouse, [watchers.table_id], reader=common.document_reader(spark, tables_dir))
    return warehouse.read(watchers.table_id)


#: Where the documents hold users.
USER_PLACES = ["_created_by", "_approved_by", "_watchers", *(f"{array}._created_by" for array in ("child_table_1", "child_table_2", "system_table_1"))]


def build_user_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user embedded in the documents once, with the name and kind it carries most often."""
    return gather_users(common.documents(spark, tables_dir), USER_PLACES)


def match_duplicate_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user id with the person behind it, so that reports count people who have several ids once."""
    return same_people(build_user_table(spark, tables_dir).select("_id", "Name", "uses"))


def write_pseudonymized(spark: SparkSession, tables_dir: str, secret: str) -> tuple[DataFrame, Warehouse]:
    """Migrate the collection with a pseudonym in place of every user; returns the key list and the loaded tables.

    The key list is stored in a folder of its own, outside the namespace that readers of the tables see.
    """
    docs, warehouse = common.documents(spark, tables_dir), fresh_warehouse(spark, "pseudonymized")
    hidden, reader = stage(hide_users(docs, USER_PLACES, secret), "hidden-users")
    migrate(hidden, common.model(spark, tables_dir), warehouse, reader=reader)
    keys = gather_users(docs, USER_PLACES).select("_id", pseudonym(F.col("_id"), secret).alias("pseudonym"), "uses")
    return materialize(keys, "user-keys"), warehouse


def pseudonymize_users(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Write the migrated tables without user ids and names; returns which pseudonym stands for which user.

    Without ``secret`` a random one is made, and no other run will give the same pseudonyms.
    """
    return write_pseudonymized(spark, tables_dir, secret or secrets.token_hex(32))[0]


def table_parent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the parent table into a freshly provisioned target and read it back."""
    return _load_and_read(spark, tables_dir, [common.PARENT], common.PARENT)


def table_child(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every child table (lines, notes, charges) and read back the order-line target."""
    return _load_and_read(spark, tables_dir, [common.LINES, common.NOTES, common.CHARGES], common.LINES)


def table_system(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the audit-trail system table and read it back."""
    return _load_and_read(spark, tables_dir, [common.AUDIT], common.AUDIT)


def rebuild_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the collection as one table per array, build the documents anew from these and compare them with the source.

    One row per document: its id, its elements per array, and whether nothing was lost or changed.
    """
    docs = materialize(numbered(common.documents(spark, tables_dir)), "numbered")
    names = [name for name in docs.columns if name != ROW]
    stored = {path: materialize(rows, "-".join(("level", *path))) for path, rows in split_documents(docs).items()}
    rebuilt = join_documents(stored)
    digest = lambda rows: row_fingerprint(rows.select(names))
    counts = [F.coalesce(F.size(F.filter(name, lambda x: x.isNotNull())), F.lit(0)).alias(alias)
              for name, alias in (("child_table_1", "lines"), ("child_table_2", "notes"), ("system_table_1", "audit_entries"))]
    found = rebuilt.select(ROW, "_id", *counts, digest(rebuilt).alias("found"))
    compared = docs.select(ROW, digest(docs).alias("expected")).join(found, ROW, "left")
    return compared.select("_id", "lines", "notes", "audit_entries", F.coalesce(F.col("found") == F.col("expected"), F.lit(False)).alias("unchanged"))
