"""peoplestar: a Spark-native workforce warehouse.

Reads raw employee, project, assignment, review and login tables, cleans and
validates them, builds a star schema whose employee dimension keeps full
history as slowly changing versions, applies change feeds in batch or as a
stream, and answers the analytical questions of an HR team as DataFrames.

Layout:
    sources/    typed readers and versioned writers of tables
    functions/  column expressions (text clean-up, exact rounding, rules, dates)
    operators/  generic Spark operators (surrogate keys, upsert, as-of join,
                prefix scans, slowly changing dimensions)
    plans/      the warehouse build, analytics, data-quality and batch jobs
    streaming/  Structured Streaming ingest jobs
    jobs.py     one entry function per named job, taking (spark, source_dir)
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
