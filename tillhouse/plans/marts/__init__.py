"""Data marts for downstream consumers: a star schema, a masked customer release and compacted order lines."""
