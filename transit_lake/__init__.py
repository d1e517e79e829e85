"""transit_lake: a Spark-native bronze -> silver -> gold pipeline for bus-trip control records.

The package is a library of composable DataFrame functions:

* ``functions``  - Column expressions that type the raw text (dates, clock times, counters).
* ``sources``    - landing files, the bronze history and published tables.
* ``operators``  - silver cleaning, gold summaries, code lists, quality checks and analytics.
* ``plans``      - whole jobs: the scheduled refresh and one entry point per published query.
* ``streaming``  - Structured Streaming versions of ingest, upsert and the daily summary.
"""
