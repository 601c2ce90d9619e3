"""tripflow: taxi-trip landing, cleaning, marts and analytics on Spark.

Layers:

* ``sources``   - reading raw landed tables, the zone dimension, the landing
                  store listing and trigger events; writing Bronze, Silver,
                  marts and CSV exports.
* ``functions`` - column expressions shared by every layer (rounding, trip
                  features, labels, safe ratios).
* ``operators`` - DataFrame-to-DataFrame building blocks: dedup, validation
                  rules, feature derivation, zone enrichment, top-k, data checks.
* ``plans``     - the pipelines composed from them: Silver build and backfill,
                  staging, the four Gold marts, the analytical queries, reports,
                  quality checks and the monthly refresh.
* ``streaming`` - Structured Streaming maintenance of Silver and hourly counts.
"""

__version__ = "0.1.0"
