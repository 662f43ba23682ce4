"""Sales, payment and warehouse analytics on Spark.

The package turns raw extracts of a distributor's order, payment and
warehouse database into business reports, cleaned exports and chart-ready
datasets.  Every report is a lazy DataFrame transformation over the source
tables, so Catalyst prunes columns, pushes filters into the scans and picks
join strategies by size.

Layout:

* ``functions``  column expressions (month keys, casts, trimming, money)
* ``sources``    table schemas and readers, JDBC extraction, workbooks
* ``operators``  reusable relational building blocks (label lookups,
                 reconciling joins, distributions, cleaning, ranking)
* ``plans``      the reports themselves, grouped by business area
* ``streaming``  incremental versions of ingest and the running reports
* ``jobs``       one entry point per report, taking ``(spark, base_dir)``
"""

__version__ = "0.1.0"
