"""Regional property-market statistics on Spark.

Turns wide quarterly sales worksheets into a long fact table, attaches the
administrative hierarchy (region > province > district > municipality) and
boundary centroids, and computes completeness profiles, price rankings,
volatility, district gaps, price spreads, sales shares and map-ready tables.
Every transform is a lazy ``DataFrame -> DataFrame`` function.
"""

__all__ = ["schemas"]
