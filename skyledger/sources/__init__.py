"""Readers and writers for input tables, text files, manually maintained lists and stored tables."""
