"""A retail data warehouse on Spark that builds a star schema and marts from point-of-sale baskets and raw JSON."""

__version__ = "0.1.0"
