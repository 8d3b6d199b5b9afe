"""Warehouse models, implemented as DataFrame transformations. They do not write tables."""
