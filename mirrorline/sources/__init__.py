"""Readers and writers: source scans, the catalog and replica/staging tables."""
