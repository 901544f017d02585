"""Models that predict price from gold features and sentiment from review text."""
