"""Reports on customers, segments, categories and products.

Each report aggregates the order lines first. Window functions then run at a grain such as customer-day or
category-month, so partition size is bounded by the date range even for skewed keys.
"""
