"""Warehouse pipelines for publishing the feed, loading staging, building models and maintaining tables."""
