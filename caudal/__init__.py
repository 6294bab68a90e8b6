"""caudal: ingest, clean and publish a paged health-provider site registry with Spark.

The package is organised by what a data team touches:

* ``caudal.functions``  column expressions (text scrubbing, date parsing, contact rules)
* ``caudal.operators``  DataFrame -> DataFrame steps (cleaning, quality counts, history)
* ``caudal.sources``    readers: landed feed attempts, stored tables
* ``caudal.sinks``      writers: staging tables, rejects, audit log, atomic commits
* ``caudal.plans``      end-to-end jobs built from the pieces above
* ``caudal.streaming``  the same cleaning and landing as Structured Streaming queries
* ``caudal.jobs``       one callable per job taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
