"""Users behind the migrated tables: pseudonyms in their place, and people who have several ids."""

from __future__ import annotations

import hashlib
import hmac
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from unfurl.jobs import common, tables
from unfurl.operators.people import same_people
from unfurl.operators.pseudonyms import pseudonym
from unfurl.plans.migrate import fresh_warehouse, migrate


def users_in(value):
    """Every user below a document, wherever it is."""
    if isinstance(value, list):
        for item in value:
            yield from users_in(item)
    elif hasattr(value, "asDict"):
        if "Kind" in value:
            yield value
        for item in value:
            yield from users_in(item)


@pytest.mark.parametrize("secret", ["made-up secret", "long " * 20])
def test_pseudonyms_are_keyed_digests(spark, secret):
    ids = ["usr-1", "", "ü\n", None]
    found = spark.createDataFrame([(i,) for i in ids], "i string").select(pseudonym(F.col("i"), secret)).collect()
    assert [r[0] for r in found] == [None if i is None else hmac.new(secret.encode(), i.encode(), hashlib.sha256).hexdigest() for i in ids]


def test_tables_with_pseudonyms_differ_from_the_migrated_ones_in_users_alone(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    keys, hidden = tables.write_pseudonymized(spark, tables_dir, "made-up secret")
    docs, m, plain = common.documents(spark, tables_dir), common.model(spark, tables_dir), fresh_warehouse(spark)
    users = [user for doc in docs.collect() for user in users_in(doc)]
    keys = {r["_id"]: r for r in keys.collect()}
    assert {i: r["uses"] for i, r in keys.items()} == Counter(u["_id"] for u in users if u["_id"] is not None)
    pseudonyms = {i: r["pseudonym"] for i, r in keys.items()}
    assert len(set(pseudonyms.values())) == len(keys) and not set(pseudonyms.values()) & set(keys)
    migrate(docs, m, plain)
    names = {u["Name"] for u in users} - {None, ""}
    for table_id in m.tables:
        columns = plain.columns(table_id)
        flat = [c for c in columns if c.endswith("_by._id")]
        objects = [c for c in columns if c.endswith("_by")]
        others = [c for c in columns if not c.startswith(("_created_by", "_approved_by", "_watchers"))]
        expected = [(*(pseudonyms.get(r[c]) for c in flat), *(r[c] for c in others)) for r in plain.read(table_id).collect()]
        stored = hidden.read(table_id).collect()
        assert Counter(map(repr, expected)) == Counter(repr((*(r[c] for c in flat), *(r[c] for c in others))) for r in stored)
        told = [r[c] for r in stored for c in columns if c.startswith(("_created_by", "_approved_by", "_watchers")) and r[c] is not None]
        assert not any(f'"{known}"' in text or text == known for text in map(str, told) for known in names | set(keys))
        assert not objects or any(p in str(r[c]) for r in stored for c in objects for p in pseudonyms.values())


def test_people_are_found_by_misspelt_names(spark):
    # Made-up people: (user id, name, smallest user id of the same person).
    people = [
        ("u01", "Marta Feldhaus", "u01"), ("u02", "FELDHAUS, Marta", "u01"), ("u03", "Marta Feldhuas", "u01"), ("u04", "Marta Feldhaus ", "u01"),
        ("u05", "Marta Feldhauss", "u01"), ("u06", "Marta Feldhausse", "u01"), ("u07", "Martin Feldhaus", "u07"), ("u08", "Ann Lee", "u08"),
        ("u09", "Anna Lee", "u09"), ("u10", "lee ann", "u08"), ("u11", None, "u11"), ("u12", None, "u12"), ("u13", " - ", "u13"), ("u14", "", "u14"),
    ]
    people += [(f"w{i:04}", "Common Household Name", "w0000") for i in range(2000)]
    found = same_people(spark.createDataFrame([p[:2] for p in people], "_id string, Name string")).collect()
    assert {r["_id"]: r["person_id"] for r in found} == {i: person for i, _, person in people}
    sizes = Counter(person for *_, person in people)
    assert len(found) == len(people) and all(r["user_ids"] == sizes[r["person_id"]] for r in found)


def test_no_users_no_people(spark):
    assert same_people(spark.createDataFrame([], "_id string, Name string")).isEmpty()


def test_every_user_id_has_one_person(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    found = tables.match_duplicate_users(spark, tables_dir).collect()
    assert sorted(r["_id"] for r in found) == sorted(r["_id"] for r in tables.build_user_table(spark, tables_dir).collect())
