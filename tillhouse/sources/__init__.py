"""Where rows come from and where they go: Parquet, the catalog, databases and the shared scratch folder."""
