"""Readers and writers for general formats, line formats, bucket folders and generated datasets."""
