"""Readers and writers for the storage layers, the catalog and shared scratch space."""
