"""Readers of stored tables, purchase CSV files and the purchase message feed."""
