"""cartwise: customer analytics for retail purchase data on Apache Spark.

The library scores loyalty-card households on recency, frequency and monetary
value (RFM), assigns rule-based segments and reports on those segments by
demographics, campaign response, coupon redemption and revenue. Every operator
is a function from Spark DataFrames to a Spark DataFrame, so the work runs on
the cluster and Catalyst plans it.

Layout:

* ``sources``    declared schemas, table readers and writers;
* ``functions``  column expressions (rounding, ratios, segment rules, bands);
* ``operators``  DataFrame-to-DataFrame building blocks;
* ``plans``      the named jobs, each a function of ``(spark, base_dir)``;
* ``streaming``  Structured Streaming jobs that keep results current.
"""

__version__ = "0.1.0"
