"""tidemark: keep web and app event analytics tables fresh without reprocessing history.

The package turns raw daily and intraday event exports into date-partitioned
tables that are refreshed by rolling-window overwrite, checkpointed append or
deep backfill, and builds session facts, marketing models, data-quality checks
and streaming views on top of them. Everything is expressed with the Spark
DataFrame and Structured Streaming APIs so that Catalyst plans the work.

Layout:

* ``tidemark.sources``   explicit schemas and readers for the exports and job log
* ``tidemark.functions`` column expressions (parameter lookup, dates, paths)
* ``tidemark.operators`` DataFrame -> DataFrame building blocks
* ``tidemark.sinks``     partitioned catalog tables: window replace, append, merge
* ``tidemark.plans``     the jobs and reports, each callable as ``job(spark, root)``
* ``tidemark.streaming`` near-real-time tables over the intraday export
"""

__version__ = "0.1.0"
