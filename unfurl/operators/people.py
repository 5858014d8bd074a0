"""Find the people behind several user ids by their names, misspelt ones included.

Names are compared without case, punctuation and the order of their words. Two names are alike if they become equal once
at most one letter is left out of each; that covers a letter too many, missing, wrong, or swapped with its neighbour.
Short names must be equal, as one letter makes another name of them.

No two names are ever compared with each other. Every name is filed under itself and all texts that leave one letter out,
and names that meet under one text belong together. A name that many ids share is filed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unfurl.session import materialize


def plain_name(name: Column) -> Column:
    """The words of a name in lower case and alphabetical order; NULL if it has none."""
    words = F.array_sort(F.filter(F.split(F.lower(name), r"[^\p{L}\p{M}\p{N}]+"), lambda word: word != ""))
    return F.nullif(F.array_join(words, " "), F.lit(""))


def _filed_under(name: Column, least_letters: int) -> Column:
    shorter = F.transform(F.sequence(F.lit(1), F.char_length(name)), lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.char_length(name))))
    return F.array_distinct(F.when(F.char_length(name) >= least_letters, F.concat(F.array(name), shorter)).otherwise(F.array(name)))


def same_people(users: DataFrame, least_letters: int = 10) -> DataFrame:
    """Add ``person_id``, the smallest id among all users with alike names, and ``user_ids``, how many there are.

    ``users`` has one row per ``_id`` with its ``Name``. Names may be linked through others, and users without a name stay
    alone. The rounds needed grow with the longest such chain.
    """
    users = materialize(users.withColumn("__name", plain_name(F.col("Name"))), "users")
    names = users.where("__name IS NOT NULL").groupBy("__name").agg(F.min("_id").alias("label"))
    filed = names.select("__name", F.explode(_filed_under(F.col("__name"), least_letters)).alias("text"))
    shared = filed.groupBy("text").agg(F.count("*").alias("n")).where("n > 1").select("text")
    filed = materialize(filed.join(shared, "text"), "filed-names")
    labels = materialize(names, "name-labels")
    while True:
        lowest = filed.join(labels, "__name").groupBy("text").agg(F.min("label").alias("label"))
        reached = filed.join(lowest, "text").groupBy("__name").agg(F.min("label").alias("lower"))
        better = F.least("label", "lower")
        changed = F.coalesce(F.col("lower") < F.col("label"), F.lit(False)).alias("changed")
        joined = materialize(labels.join(reached, "__name", "left").select("__name", better.alias("label"), changed), "name-labels")
        labels = joined.drop("changed")
        if joined.where("changed").isEmpty():
            break
    found = users.join(labels, "__name", "left").withColumn("person_id", F.coalesce("label", "_id"))
    sizes = found.groupBy("person_id").agg(F.count("*").alias("user_ids"))
    return found.join(sizes, "person_id").select(*users.drop("__name").columns, "person_id", "user_ids")
