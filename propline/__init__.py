"""Property-operations data on Spark.

``propline`` cleans and loads unit, contact and lease CSV feeds into staging
tables, builds the contact, preventive-maintenance (PM) and tenant-request (TR)
extracts from the work-order tables and their event logs, and reports on the
health and run history of scheduled jobs.  Everything is a DataFrame
transformation that Spark plans and runs; the packages are:

``functions``  column expressions (text scrubbing, sentinel dates, packed job times, labels)
``operators``  DataFrame -> DataFrame building blocks (cleaning, roll-ups, quality checks)
``sources``    table readers, feed readers, workbook reader and sinks (CSV extracts, versioned tables)
``plans``      the jobs: one function per report or load, taking ``(spark, root, ...)``
``streaming``  Structured Streaming forms of the feed ingest and the job / labour monitors
"""

__version__ = "0.1.0"
