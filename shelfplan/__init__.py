"""shelfplan: store replenishment on Spark.

From daily sales, end-of-day stock snapshots and a packaging catalogue the
package computes weekday sales statistics, a weekly demand forecast per product
and store, stock estimates where snapshots are stale, and whole boxes to ship,
plus reports and audits over the same tables.  Every operator is a
DataFrame -> DataFrame transformation built from Spark's own expressions.
"""

__all__ = ["schemas"]
