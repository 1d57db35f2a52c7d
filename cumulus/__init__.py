"""cumulus: Spark-native analytics for daily feeds of cumulative counts by region.

The package turns a feed of running totals (confirmed cases, deaths and
recoveries per province and country, one report per day) into cleaned panels,
daily increments, snapshots, rates, rankings, hierarchy roll-ups, feed-quality
audits and chart-ready long tables.  Every operator is a ``DataFrame ->
DataFrame`` function built from Spark SQL expressions, so Catalyst plans, prunes
and distributes the work.

Layout:

* ``cumulus.functions``  column expressions (dates, rates, text rules)
* ``cumulus.sources``    declared schemas, readers, writers and merge tables
* ``cumulus.operators``  generic panel operators (increments, snapshots, ...)
* ``cumulus.plans``      the named datasets and feed audits
* ``cumulus.streaming``  incremental merge of arriving feed files
* ``cumulus.jobs``       one function per dataset taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
