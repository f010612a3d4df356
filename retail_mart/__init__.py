"""retail_mart: load and model grocery retail feeds on Apache Spark.

Raw CSV and JSON feeds of stores, items, holidays, store transactions and
sales are typed and cleaned with built-in Spark expressions, staged, loaded
into a star schema (store, item and date dimensions; sales and transactions
facts) with an audited process log, and analysed with DataFrame reports.
"""

__version__ = "0.1.0"
