"""ordermart: an order-analytics warehouse built on Spark DataFrames.

The package turns six raw marketplace extracts (orders, order lines, customers,
products, payments and a category translation) into a star schema, three
aggregate marts, headline KPIs and a suite of data-quality checks.  Every step is
a plain function from DataFrames to a DataFrame, so Catalyst sees one logical
plan per job and can prune columns, push filters into the Parquet scan and pick
join strategies from size statistics at run time.

Layout:
    sources/    readers and writers (raw Parquet, CSV, catalog publishing, JSON)
    functions/  column expressions shared by the operators (rounding, arg-max, calendar)
    operators/  staging, star schema, marts, KPIs, checks and further analytics
    plans/      multi-step jobs: the full warehouse build, exports, incremental merges
    streaming/  Structured Streaming versions of the marts and raw-stream hygiene
    jobs        one function per named query, taking (spark, source_dir)
"""

__version__ = "0.1.0"
