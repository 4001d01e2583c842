"""strata: layered (bronze, silver, gold) processing of entity-by-period indicator data on Spark.

The package turns landed CSV downloads of country-or-district by year series into versioned bronze
snapshots with a provenance manifest, cleans the newest snapshot of each dataset into a typed silver
table, and aligns the cleaned tables into a feature panel with lags, trailing means, percentage
changes, a region lookup, a scaled year and a trend flag.  Every step is a DataFrame -> DataFrame
function built from Spark's own expressions, so Catalyst plans and distributes the work.

Subpackages:

* ``functions`` - column expressions (field cleanup, number parsing, CSV splitting, stamps).
* ``sources``   - readers and writers: project tables, landed CSV lines, legacy envelopes, the bronze store.
* ``operators`` - snapshot selection, silver cleaning, panel features and audit tables.
* ``plans``     - composite jobs: ingestion, refresh, history replay, envelope migration, forecast.
* ``streaming`` - Structured Streaming versions of ingestion, snapshot tracking and the feature table.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
