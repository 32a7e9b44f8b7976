"""Readers and writers for declared inputs, file formats, published datasets and databases."""
