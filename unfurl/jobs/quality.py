"""Jobs that check, profile and de-duplicate the collection and its exports before migration."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from unfurl.functions import convert
from unfurl.functions.paths import col
from unfurl.jobs import common
from unfurl.model import TargetColumn
from unfurl.operators import quality
from unfurl.plans.migrate import fresh_warehouse
from unfurl.plans.tables import row_id_column, source_rows, transformed
from unfurl.session import run_id
from unfurl.sources.json_lines import is_object, keep_last_repeated_key, parse_options

# Status values the migration accepts, compared after trimming and lower-casing.
KNOWN_STATUSES = ("draft", "submitted", "approved", "closed", "cancelled")
DESCRIPTION_LIMIT = 4000


def document_rules(docs: DataFrame) -> list[quality.Rule]:
    """The migration's data rules for one purchase-order document."""
    created, modified = col("_created_at"), col("_modified_at")
    amount = col("_currency_field").getField("v")
    status = col("status")
    return [
        quality.Rule("missing_created_at", created.isNull() | created.getField("v").isNull()),
        quality.Rule("bad_amount", quality.bad_decimal_text(amount)),
        quality.Rule("unknown_status", status.isNull() | ~F.lower(F.trim(status)).isin(*KNOWN_STATUSES)),
        quality.Rule(
            "modified_before_created",
            F.coalesce(modified.getField("v") < created.getField("v"), F.lit(False)),
        ),
        quality.Rule("overlong_description", F.coalesce(F.char_length(col("description")) > DESCRIPTION_LIMIT, F.lit(False))),
        quality.Rule("missing_model_id", col("_model_id").isNull()),
        quality.Rule("null_line_element", F.coalesce(F.exists(col("child_table_1"), lambda e: e.isNull()), F.lit(False))),
    ]


def validate_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every document against the data rules: rows breaking each rule, failing rows set aside.

    One pass writes the failing documents (with the rules they break) to a quarantine table and,
    through an observation on the same scan, counts violations per rule over all documents.
    """
    docs = common.documents(spark, tables_dir)
    rules = document_rules(docs)
    checked = quality.check_rules(docs, rules, ["_id"])
    observation = Observation(f"rules_{run_id()}")
    observed = checked.observe(observation, *quality.rule_counts(checked, rules))
    warehouse = fresh_warehouse(spark, "quality")
    target = (TargetColumn("_id", "string"), TargetColumn("rules", "array<string>"))
    warehouse.provision({"_rule_violations": target})
    warehouse.append("_rule_violations", observed.where(F.size("rules") > 0), run_id())
    counts = observation.get
    return spark.createDataFrame([(r.name, int(counts.get(r.name) or 0)) for r in rules], "rule string, rows bigint")


def profile_document_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, set count and exact distinct count of every top-level field and struct member."""
    return quality.profile_paths(common.documents(spark, tables_dir))


def approx_profile_document_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-pass sketch of distinct counts for every scalar path, for collections too large to count exactly."""
    return quality.approx_profile_paths(common.documents(spark, tables_dir))


def quarantine_bad_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order or order-line amount whose text cannot be stored as decimal(38,10)."""
    docs = common.documents(spark, tables_dir)
    m = common.model(spark, tables_dir)
    frames = []
    for table in (m.parent, m.table(common.LINES)):
        rows = source_rows(docs, m, table)
        amount = col("_currency_field").getField("v")
        frames.append(
            rows.where(quality.bad_decimal_text(amount)).select(
                F.lit(table.table_id).alias("table_id"), col("_id"), amount.alias("amount_text")
            )
        )
    return reduce(DataFrame.unionByName, frames)


def quarantine_overlong_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every produced text value longer than its target column's declared bound, per table and column."""
    docs = common.documents(spark, tables_dir)
    m = common.model(spark, tables_dir)
    frames = []
    for table in m.tables.values():
        if table.target is None:
            continue
        rows = transformed(docs, m, table)
        found = quality.overlong_values(rows, table.target, table.table_id, row_id_column(table, rows.columns), below=16777216)
        if found is not None:
            frames.append(found)
    return reduce(DataFrame.unionByName, frames)


def duplicate_element_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-line ids used by more than one line element, with element and document-row counts.

    A document row that holds an id several times counts once.
    """
    docs = common.documents(spark, tables_dir)
    ids = F.transform(F.filter(col("child_table_1"), lambda e: e.isNotNull()), lambda e: e.getField("_id"))
    # In sorted order, the first line with an id also counts the document row.
    ranked = docs.select(F.array_sort(F.filter(ids, lambda i: i.isNotNull())).alias("ids"))
    marked = F.transform("ids", lambda i, n: F.struct(i.alias("line_id"), ((n == 0) | (i != F.get("ids", n - 1))).alias("first")))
    return (
        ranked.select(F.inline(marked))
        .groupBy("line_id")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.count_if("first").alias("documents"))
        .where(F.col("occurrences") > 1)
    )


def dedupe_latest_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collapse repeated exports of a document to its latest version by last-change time."""
    docs = common.documents(spark, tables_dir)
    fingerprint = quality.row_fingerprint(docs)
    modified = col("_modified_at").getField("v")
    # The latest version is the max of a struct led by the change time (NULL ranks lowest).
    best = F.max(F.struct(modified.alias("order"), col("status").alias("status"), modified.alias("modified_at")))
    collapsed = docs.groupBy("_id").agg(
        F.count(F.lit(1)).alias("versions"), F.countDistinct(fingerprint).alias("distinct_versions"), best.alias("best")
    )
    return collapsed.select("_id", "versions", "distinct_versions", "best.status", "best.modified_at")


def dedupe_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each change event once, with the number of times it was delivered."""
    changes = common.read(spark, tables_dir, common.CHANGES)
    return changes.groupBy("event_id").agg(
        F.any_value("doc_id").alias("doc_id"),
        F.any_value("op").alias("op"),
        F.any_value("cluster_ts").alias("cluster_ts"),
        F.count(F.lit(1)).alias("deliveries"),
    )


def diff_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the nested export and the JSON Lines export per document id: presence and status agreement."""
    docs = common.documents(spark, tables_dir)
    modified = col("_modified_at").getField("v")
    collection = quality.latest_versions(docs, "_id", modified, {"status": col("status")})
    lines = common.read(spark, tables_dir, common.JSON_EXPORT)
    keep_last_repeated_key(spark)
    # Only lines whose ``_id`` is JSON text count; a number or object there is not a document id.
    parsed = lines.where(is_object(col("raw"))).select(
        "line_id",
        F.from_json("raw", "_id string, status string", parse_options()).alias("j"),
        F.schema_of_variant(F.try_variant_get(F.try_parse_json("raw"), "$._id", "variant")).alias("id_kind"),
    )
    parsed = parsed.where((F.col("id_kind") == "STRING") & F.col("j._id").isNotNull())
    export = quality.latest_versions(
        parsed.select(F.col("j._id").alias("_id"), "line_id", F.col("j.status").alias("status")),
        "_id",
        F.col("line_id"),
        {"status": F.col("status")},
    )
    both = collection.withColumnRenamed("status", "c_status").withColumn("in_c", F.lit(True)).join(
        export.withColumnRenamed("status", "e_status").withColumn("in_e", F.lit(True)), "_id", "full_outer"
    )
    in_c = F.coalesce(F.col("in_c"), F.lit(False))
    in_e = F.coalesce(F.col("in_e"), F.lit(False))
    return both.select(
        "_id",
        in_c.alias("in_collection"),
        in_e.alias("in_export"),
        F.when(in_c & in_e, F.col("c_status").eqNullSafe(F.col("e_status"))).alias("same_status"),
    )



UNUSUAL = "_unusual_amounts"


def unusual_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usual range of order amounts per currency, and how many amounts lie far outside of it.

    Every unusual amount is written, with its document and currency, to a table of a fresh warehouse.
    """
    amount = col("_currency_field")
    number = convert.decimal_from_text(amount["v"]).cast("double").alias("amount")
    amounts = common.documents(spark, tables_dir).select("_id", F.upper(F.trim(amount["unit"])).alias("unit"), number).where("amount IS NOT NULL")
    facts, unusual = quality.unusual_values(amounts, "unit", "amount")
    warehouse = fresh_warehouse(spark, "amounts")
    warehouse.provision({UNUSUAL: tuple(TargetColumn(*c) for c in (("_id", "string"), ("unit", "string"), ("amount", "double")))})
    warehouse.append(UNUSUAL, unusual, "found", repeated=False)
    counts = warehouse.read(UNUSUAL).groupBy(F.col("unit").alias("__unit")).agg(F.count("*").alias("unusual"))
    joined = facts.join(counts, F.col("unit").eqNullSafe(F.col("__unit")), "left")
    return joined.select("unit", F.col("n").alias("amounts"), "q1", "median", "q3", F.coalesce("unusual", F.lit(0)).alias("unusual"))
