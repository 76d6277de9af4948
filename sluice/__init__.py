"""sluice: keep Parquet datasets in step with relational source tables, on Spark.

A job catalog names the tables to copy, which columns to keep and rename, and
whether each table is replaced in full, appended one time window at a time, or
copied whole when it has changed.  sluice turns that catalog into ordinary
DataFrame reads and writes: bounds and column lists are pushed into the source
scan, each load is one Spark write, row counts are observed during the write,
and job progress lives in an append-only state table.

Around the loader sit the jobs a data team runs against what it has loaded:
run-history reports, replay-safe and partitioned writes, deduplication of
appended versions, snapshot comparison, profiling, validation and streaming
variants of the loads.

Packages:

* ``sluice.sources``   -- table sources (Parquet folders, JDBC) and the config tables
* ``sluice.sinks``     -- Parquet targets: overwrite, append, partitioned replays, compaction
* ``sluice.functions`` -- column expressions shared by the operators
* ``sluice.operators`` -- DataFrame-to-DataFrame transforms (windows, mappings, versions, ...)
* ``sluice.plans``     -- the job catalog, job state, run history and the loaders
* ``sluice.streaming`` -- Structured Streaming forms of the loads

``python -m sluice`` runs the loader, the dry run, validation and the
reports from the command line.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
