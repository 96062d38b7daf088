"""Approximate metrics from mergeable sketches, for when exact aggregation is too expensive."""
