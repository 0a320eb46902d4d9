"""Analyses of revenue, customers, products and orders, on a lake or a folder of source tables."""
