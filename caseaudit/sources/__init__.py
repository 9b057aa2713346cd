"""Declared schemas, table readers and the writers of the published audit tables."""
