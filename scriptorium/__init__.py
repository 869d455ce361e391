"""scriptorium: Spark jobs for linked manuscript-catalogue data.

The package turns catalogue sheets with multi-valued cells and cross-sheet
links into ordered nested records, flattens them into ingest sheets, builds
numbered page manifests from image stores and audits everything for broken
links, misaligned lists, bad sequences and duplicates. Every operator is a
function from DataFrames to a DataFrame built from native Spark expressions.

Where to start: the jobs live in :mod:`scriptorium.plans` (one function of
``(spark, data_dir)`` each) and :mod:`scriptorium.streaming`; the reusable
steps in :mod:`scriptorium.operators` and :mod:`scriptorium.functions`;
readers and writers in :mod:`scriptorium.sources`. ``python -m scriptorium
list`` shows every job with its purpose.
"""

__version__ = "0.1.0"
