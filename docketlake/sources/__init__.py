"""Readers and writers for warehouse tables, CSV, object storage, the catalog and persisted state."""
