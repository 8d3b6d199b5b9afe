"""Data quality checks for incoming and stored data, and sanitized copies that are safe to share."""
