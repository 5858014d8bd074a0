"""Sinks: catalog warehouse tables, external databases over JDBC and partitioned file folders."""
