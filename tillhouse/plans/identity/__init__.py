"""Identity resolution: linking customer accounts that belong to the same person."""
