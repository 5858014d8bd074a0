"""One table of the users that are embedded all over a collection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unfurl.functions.paths import col

USERS = "array<struct<_id:string,Name:string,Kind:string>>"


def _by_name(members: list[str]):
    """Put a user's members in the order of ``USERS``, whatever order they come in; absent ones are NULL."""

    def user(value: Column) -> Column:
        return F.when(value.isNotNull(), F.struct(*((value[m] if m in members else F.lit(None)).alias(m) for m in ("_id", "Name", "Kind"))))

    return user


def gather_users(docs: DataFrame, places: list[str]) -> DataFrame:
    """One row per user id found at ``places``, with its most frequent name and kind.

    A place is a user, an array of users, or ``array.member`` for a user in each element. Of equally frequent
    texts the first by code point counts. Equal users are counted before the shuffle, so one user may fill
    any share of the places.
    """
    found = []
    for place in places:
        head, *members = place.split(".")
        value = col(head)
        for member in members:
            value = value.getField(member)
        if isinstance(docs.select(value.alias("v")).schema["v"].dataType, T.StructType):
            value = F.array(value)
        members = docs.select(value.alias("v")).schema["v"].dataType.elementType.names
        found.append(F.coalesce(F.transform(value, _by_name(members)).cast(USERS), F.array().cast(USERS)))
    users = docs.select(F.explode(F.concat(*found)).alias("u")).where("u._id IS NOT NULL").groupBy("u._id", "u.Name", "u.Kind").count()
    texts = F.explode(F.create_map(F.lit("Name"), F.col("Name"), F.lit("Kind"), F.col("Kind"))).alias("member", "value")
    counted = users.select("_id", "count", texts).groupBy("_id", "member", "value").agg(F.sum("count").alias("n"))

    def most_frequent(member: str):
        known = (F.col("member") == member) & F.col("value").isNotNull()
        return F.min(F.when(known, F.struct(-F.col("n"), F.col("value").alias("value")))).getField("value").alias(member)

    is_name = F.col("member") == "Name"
    return counted.groupBy("_id").agg(
        most_frequent("Name"), most_frequent("Kind"), F.sum(F.when(is_name, F.col("n"))).alias("uses"),
        F.count(F.when(is_name, F.col("value"))).alias("name_spellings"),
    )
