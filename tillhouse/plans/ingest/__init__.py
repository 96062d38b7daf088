"""Ingestion layer: the lake copy of the operational customer table, its maintenance and its change history."""
