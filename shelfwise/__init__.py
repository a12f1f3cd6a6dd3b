"""shelfwise: retail stock and sales analytics on Apache Spark.

The package turns the retail base tables (products, warehouses, locations,
suppliers, stock readings and sales) into dashboard marts, data-quality
reports, catalog loads and low-stock alerts. Every job is a DataFrame plan:
Catalyst chooses the physical strategy, and nothing is collected to the
Spark driver except small, bounded summaries.

Layout:
  sources    reading and writing tables (Parquet, JDBC, landed API responses)
  functions  Column expressions (dates, SKUs, prices, HTML)
  operators  reusable DataFrame -> DataFrame building blocks
  plans      the named jobs, one function of (spark, source_dir) each
  streaming  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
