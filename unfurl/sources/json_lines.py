"""Parse raw JSON Lines exports with an explicit document schema, setting broken lines aside.

A line is loaded only when it is exactly one JSON object. Every other line is classified:

* ``blank``: empty or only white space;
* ``not_object``: valid JSON of another kind, such as ``null``, a number or an array;
* ``invalid``: anything else (cut short, markup, trailing junk).

All checks are JVM expressions (``from_json`` with a corrupt-record column, ``try_parse_json``),
so classification and parsing stream through whole-stage code generation with no Python per line.
Good lines are parsed with the explicit schema: amounts stay text (a JSON number keeps its digits),
offset timestamps become instants and naive ones are read as UTC; unknown keys are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unfurl.functions.paths import col

# Composite kinds of the purchase-order collection, as Spark DDL.
USER_DDL = "struct<_id:string,Name:string,Kind:string>"
DATETIME_DDL = "struct<td:string,tz:string,dv:string,v:timestamp>"
CURRENCY_DDL = "struct<unit:string,dv:string,v:string>"
LINE_DDL = (
    f"struct<_id:string,_model_id:string,_created_by:{USER_DDL},_created_at:{DATETIME_DDL},sku:string,qty:bigint,"
    f"_currency_field:{CURRENCY_DDL},charges:array<struct<kind:string,rate:double>>>"
)
NOTE_DDL = f"struct<_id:string,_created_by:{USER_DDL},_created_at:{DATETIME_DDL},note:string>"
AUDIT_DDL = f"struct<_id:string,_model_id:string,_created_by:{USER_DDL},_created_at:{DATETIME_DDL},action:string>"

# The explicit schema of one purchase-order document.
DOCUMENT_DDL = (
    f"_id string, _model_id string, _created_by {USER_DDL}, _created_at {DATETIME_DDL}, "
    f"_modified_at {DATETIME_DDL}, _currency_field {CURRENCY_DDL}, status string, _approved_by {USER_DDL}, "
    f"description string, _tax_field map<string,string>, _watchers array<{USER_DDL}>, "
    f"child_table_1 array<{LINE_DDL}>, child_table_2 array<{NOTE_DDL}>, system_table_1 array<{AUDIT_DDL}>"
)

CORRUPT = "__corrupt"

# Strict JSON: no single quotes, comments, unquoted names or NaN literals.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNonNumericNumbers": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}


def document_schema() -> T.StructType:
    return T._parse_datatype_string(DOCUMENT_DDL)


def keep_last_repeated_key(spark: SparkSession) -> None:
    """Let this session's variant parser accept objects that repeat a key; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_options(zone: str = "UTC") -> dict[str, str]:
    return {**STRICT_JSON, "timeZone": zone}


def with_exact_amounts(text: Column) -> Column:
    """JSON text whose amounts (numbers under the key ``v``) are quoted, so that they keep their digits."""
    return F.regexp_replace(text, r'("v"\s*:\s*)(-?[0-9][0-9.eE+-]*)', '$1"$2"')


def _checked(text: Column) -> Column:
    """Parse status of ``text`` as an object: the corrupt member is set when it is not one."""
    return F.from_json(text, T.StructType([T.StructField(CORRUPT, T.StringType())]), {**STRICT_JSON, "columnNameOfCorruptRecord": CORRUPT})


def is_blank(text: Column) -> Column:
    return text.isNull() | text.rlike(r"^\s*$")


def is_single_value(text: Column) -> Column:
    """True when ``text`` holds one JSON value and nothing after it.

    Spark's JSON readers stop after the first complete value and ignore what follows, so the
    text is also parsed inside ``[...]``: trailing junk or a second value breaks that array or
    gives it more than one element.
    """
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(T.StringType()), STRICT_JSON)
    return F.coalesce(F.size(wrapped) == 1, F.lit(False))


def is_object(text: Column) -> Column:
    """True when ``text`` is exactly one JSON object."""
    checked = _checked(text)
    return (
        ~is_blank(text)
        & F.ltrim(text).startswith("{")
        & checked.isNotNull()
        & checked.getField(CORRUPT).isNull()
        & is_single_value(text)
    )


def is_json_value(text: Column) -> Column:
    """True when ``text`` is one valid JSON value of any kind."""
    wrapped = F.from_json(
        F.concat(F.lit('{"v":'), text, F.lit("}")),
        T.StructType([T.StructField("v", T.StringType()), T.StructField(CORRUPT, T.StringType())]),
        {**STRICT_JSON, "columnNameOfCorruptRecord": CORRUPT},
    )
    # Each check catches what another lets through: the object wrapper a bare fragment, the
    # variant parser text that only becomes valid inside a wrapper, the array wrapper trailing junk.
    return wrapped.getField(CORRUPT).isNull() & F.try_parse_json(text).isNotNull() & is_single_value(text)


def malformed_reason(text: Column) -> Column:
    """``blank``, ``not_object`` or ``invalid`` for a line that is not one JSON object, else NULL."""
    return (
        F.when(is_blank(text), F.lit("blank"))
        .when(is_object(text), F.lit(None).cast("string"))
        .when(is_json_value(text), F.lit("not_object"))
        .otherwise(F.lit("invalid"))
    )


def parse_documents(
    lines: DataFrame,
    schema: T.StructType | str | None = None,
    text_column: str = "raw",
    keep: list[str] | None = None,
    zone: str = "UTC",
) -> DataFrame:
    """Documents of every line that is one JSON object: the kept line columns plus the schema's columns."""
    schema = schema or DOCUMENT_DDL
    parsed = F.from_json(with_exact_amounts(col(text_column)), schema, parse_options(zone))
    fields = (T._parse_datatype_string(schema) if isinstance(schema, str) else schema).fieldNames()
    good = lines.where(is_object(col(text_column)))
    staged = good.select(*[col(k) for k in keep or []], parsed.alias("__doc"))
    return staged.select(*[col(k) for k in keep or []], *[F.col("__doc").getField(f).alias(f) for f in fields])


def malformed_lines(lines: DataFrame, text_column: str = "raw", keep: list[str] | None = None) -> DataFrame:
    """Lines that are not one JSON object, with the kept columns and a ``reason``."""
    reason = malformed_reason(col(text_column))
    return lines.select(*[col(k) for k in keep or []], reason.alias("reason")).where(F.col("reason").isNotNull())
