"""Directories of small files from many senders, represented as a table with one row per file."""
