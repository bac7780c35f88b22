"""registry_lake: a PySpark engine for person-level registry data lakes.

The package lands zipped and delimited text deliveries, validates them into
Parquet stage tables, repairs rejected lines, builds monthly dashboard
summaries ("marts"), links registries by pseudonymous person id and groups
diagnosis codes into categories.  Every job is a DataFrame-to-DataFrame
function; Spark plans and distributes the work.

Layout:

* ``functions`` -- column expressions (periods, ids, codes, text fields, amounts)
* ``sources``   -- readers for stage tables, raw lines, text files and zip archives
* ``operators`` -- marts, linkage, code grouping, quality profiles, limits
* ``sinks``     -- Parquet and text writers with safe-rerun semantics
* ``plans``     -- end-to-end jobs (raw to stage, repair, marts, landing)
* ``streaming`` -- Structured Streaming versions of the incremental jobs
* ``queries``   -- one callable per named query, taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
