"""Readers, writers and the bronze, silver and gold tables."""
