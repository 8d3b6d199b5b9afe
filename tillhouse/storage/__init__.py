"""Storage layer: tables with atomic commits, catalog registration, and scratch space."""
