"""The curated (third) layer: the customer 360, product metrics and their underlying aggregates."""
