"""shopflow: a Spark-native sales warehouse and analytics library.

Raw customer, order and order-item rows go through landing extraction,
validation, cleaning, deduplication and orphan pruning into an operational
store, then into one flat sales mart that the analytics read.  Every step is
a function from DataFrames to a lazy DataFrame, so Catalyst plans each job
as a whole and nothing passes through the Spark driver.
"""

__all__ = ["schemas", "session"]
