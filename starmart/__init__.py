"""starmart: retail sales analytics on Spark.

Loads wide, all-text sales records, models them as a star schema (a sales fact
with customer, seller, product, store, supplier and date dimensions) and
computes six report marts with rankings, subtotals, period-over-period
changes and a rating-to-sales correlation.
"""
