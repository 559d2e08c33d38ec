"""Market basket analysis: product pairs, frequent itemsets, co-purchase graphs and customer similarity."""
