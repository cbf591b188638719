"""Readers, writers and catalog upkeep."""
