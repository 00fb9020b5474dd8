"""Readers and writers of catalog listings, identifier files and version state."""
