"""Readers and writers for the raw recommendation tables."""
