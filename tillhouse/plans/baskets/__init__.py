"""Market basket analysis: pair affinity, frequent itemsets and product centrality."""
