"""Pseudonyms for the users embedded in documents, stable for each secret and computed inside Spark.

A pseudonym is the keyed digest HMAC-SHA-256 of the user id. Equal ids get equal pseudonyms in every table and run with the
same secret, so joins and counts by user still work. Nobody can work them out or check a guess without the secret.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unfurl.functions.paths import col

_BLOCK = 64


def pseudonym(user_id: Column, secret: str) -> Column:
    """The keyed digest of a user id as 64 hexadecimal digits; NULL stays NULL.

    The query plan holds values derived from the secret, so plans and event logs of such jobs must be kept as safe as it is.
    """
    if not secret:
        raise ValueError("a pseudonym needs a secret")
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, user_id.cast("binary")), 256))), 256)


def hide_users(docs: DataFrame, places: list[str], secret: str) -> DataFrame:
    """Replace the ``_id`` of every user at ``places`` by its pseudonym and its ``Name`` by NULL.

    A place is a user, an array of users, or ``array.member`` for a user in each element. Nothing else changes.
    """

    def hidden(user: Column) -> Column:
        return user.withField("_id", pseudonym(user["_id"], secret)).withField("Name", F.lit(None).cast("string"))

    def in_member(name: str):
        return lambda element: element.withField(name, hidden(element[name]))

    for place in places:
        head, *members = place.split(".", 1)
        value = col(head)
        if members:
            value = F.transform(value, in_member(members[0]))
        elif isinstance(docs.schema[head].dataType, T.ArrayType):
            value = F.transform(value, hidden)
        else:
            value = hidden(value)
        docs = docs.withColumn(head, value)
    return docs
