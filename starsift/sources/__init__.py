"""Readers and writers for JSON dumps, rule documents, warehouse tables and databases."""
