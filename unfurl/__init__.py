"""unfurl: turn collections of nested documents into analytics-ready relational tables on Spark.

A migration model names the tables to produce from one document collection: a parent table with
one row per document, and child or system tables with one row per element of an embedded array.
Each table lists its fields; composite fields (Currency, User, DateTime) expand into flat dotted
columns, array elements inherit columns from their parent row, and every result is fitted to a
typed target table and appended by column name.

Everything is expressed as DataFrame plans (``select``, ``explode``, ``from_json``, window and
aggregate functions), so Catalyst prunes nested columns, pushes filters into Parquet scans and
keeps each table's plan inside whole-stage code generation.
"""

from unfurl.model import Field, Model, Table, TargetColumn

__all__ = ["Field", "Model", "Table", "TargetColumn"]
