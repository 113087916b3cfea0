"""repoflux: Spark jobs for metadata about public code repositories.

The library lands raw repository records (bulk exports or paged search
responses), validates and flattens them, cleans them one collection day at a
time, stores the clean ``repositories`` table, and computes daily activity
metrics, language summaries, creator rankings and audits from it.

Layout:

* ``sources``   -- declared schemas and readers for landed and stored tables,
                   table writers (Parquet, JDBC).
* ``functions`` -- column expressions: timestamp parsing, rounding, text
                   normalisation, search-window parsing.
* ``operators`` -- DataFrame -> DataFrame transformations (cleaning,
                   page handling, metrics, audits, analytics, sketches).
* ``plans``     -- multi-step batch jobs that read and write tables.
* ``streaming`` -- Structured Streaming versions of the loads and audits.
* ``jobs``      -- one function per named query, taking ``(spark, root)``
                   where ``root`` is the folder holding the input tables.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
