"""flowcube: an aid-flow cube and its dashboard queries, built on Spark DataFrames.

The batch job turns reported aid transactions into a long donor x recipient x year x
funding type x sector cube with overlapping subtotals (regions, World, donor groups),
saves it as Parquet partitioned by year, and answers dashboard selections over it:
yearly trends, per-country maps with quantile colour classes and legends, and the
values each filter offers.
"""

__all__ = ["rules", "schemas"]
