"""bankmart: a retail-banking data mart built as Spark DataFrame jobs.

Layers:

* ``bankmart.functions`` - column expressions (timestamp coercion, name masking,
  comparison keys, balance and segment rules).
* ``bankmart.sources`` - readers for the operational tables and the layered
  warehouse (landing, raw, meta, marts) the load jobs write.
* ``bankmart.operators`` - DataFrame -> DataFrame operators: staging views, marts,
  data-quality checks, card/loan/investment analytics, approximate summaries and
  models.
* ``bankmart.plans`` - composite jobs (daily ingest, extract loads, mart build,
  quality suite, full refresh) and one named job per report.
* ``bankmart.streaming`` - Structured Streaming variants of the load and alert jobs.
"""

__version__ = "0.1.0"
