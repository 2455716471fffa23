"""Readers for external data sources: landed files, databases and the delivery archive."""
