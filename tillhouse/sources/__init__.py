"""Readers for the input tables, landed JSON and CSV files, and exchange-rate documents."""
