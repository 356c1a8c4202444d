"""Readers and writers for raw API responses, uploaded sheets and stored tables."""
