"""Readers and writers for every stored form, each with a declared schema."""
