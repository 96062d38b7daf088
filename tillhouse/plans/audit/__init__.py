"""Data quality checks that validate each layer and reconcile it with the upstream layer."""
