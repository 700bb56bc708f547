"""tillroll: retail order analytics on Spark DataFrames.

The package prices order lines, joins them to their orders, totals revenue by
city, state, campaign, payment type, customer and product, parses and validates
raw tab-delimited order files, keeps city revenue current from a stream of
daily files, exports partitioned CSV, ORC and Parquet datasets, and offers
text, invoice and nested-type operators.  Everything runs as Spark SQL
expressions so Catalyst can prune columns, push filters and pick join
strategies; no Python code runs per row except an explicit per-row action.

Layout:

- ``schemas``: the declared table schemas.
- ``sources``: readers for Parquet tables, raw delimited lines, text, ORC,
  Parquet globs and JDBC queries.
- ``sinks``: file writers, the warehouse table loader and per-row actions.
- ``functions``: column expressions (rounding, pricing, billing, tokens,
  nested values).
- ``operators``: reusable joins and aggregations built for skewed keys.
- ``plans``: the reports and jobs, each a ``DataFrame -> DataFrame``
  function plus a ``(spark, root)`` runner that reads the tables in ``root``.
- ``streaming``: the incremental city revenue job.
"""

__all__ = ["schemas", "session"]
