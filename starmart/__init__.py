"""starmart: dimensional-modelling jobs for road-accident records on Apache Spark.

The package turns raw accident, vehicle and casualty extracts into a star
schema (five dimensions and one vehicle-grain fact) and runs the data-quality,
reporting, incremental and streaming jobs a warehouse team needs around it.
Everything is expressed with DataFrame and built-in column functions so that
Catalyst and whole-stage code generation do the work at cluster scale.

Layout:

* ``sources``   - reading parquet tables and CSV extracts by column name,
                  catalog writes, partitioned exports.
* ``functions`` - column rules: sentinel recoding, banding, classification,
                  strict date parsing, great-circle distance.
* ``operators`` - reusable DataFrame operators: latest version per key,
                  record de-duplication, repeatable positional keys,
                  joins split for large keys, connected components, sampling.
* ``plans``     - the jobs themselves: the warehouse tables, quality checks,
                  reports, incremental maintenance and a classifier.
* ``streaming`` - Structured Streaming versions of the upsert, validation,
                  watermark counting and casualty summary jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
