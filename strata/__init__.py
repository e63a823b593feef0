"""strata: layered (bronze, silver, gold) data pipelines as Spark DataFrame jobs.

The package is organised by what a module provides:

* ``strata.sources``   - readers for landed files and tables, and writers (sinks).
* ``strata.functions`` - column expressions: parsing, cleaning, banding, hashing.
* ``strata.operators`` - DataFrame-to-DataFrame operators: deduplication, ranking,
  exact quantiles, imputation, quality reports, table upkeep, incremental merge,
  feature importances.
* ``strata.plans``     - the named jobs of each domain (retail, warehouse, taxi,
  point of sale, education, order upkeep), each a function ``(spark, data_dir)``.
* ``strata.streaming`` - file-stream ingestion with checkpointed, exactly-once writes.
"""

__version__ = "0.1.0"
