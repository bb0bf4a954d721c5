"""Readers and writers for input tables, file directories, archives and the feature store."""
