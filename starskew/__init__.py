"""starskew: profile skewed join keys and enrich partitioned fact tables on Spark.

The library is a set of plain functions over Spark DataFrames. It never creates,
stops or reconfigures a session; the caller owns it.

Packages:

* ``starskew.functions`` -- column expressions: key hash codes, NULL stand-ins,
  combined keys, quartile skewness and the skew flag.
* ``starskew.sources`` -- reading tables, partitions and samples.
* ``starskew.operators`` -- joins, key transforms, profiles, distributions and
  data-quality reports.
* ``starskew.plans`` -- the join specification and the enrichment plans (plain
  star join, skew-aware rewrite, automatic routing, backfills).
* ``starskew.sinks`` -- saving stages, CSV exports and partitioned outputs.
* ``starskew.streaming`` -- the same work over a stream of arriving fact files.
* ``starskew.jobs`` -- ready-made jobs over a folder of retail tables.
"""

__version__ = "0.1.0"
