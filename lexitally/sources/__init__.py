"""Readers and writers for text folders, lists, count files, reports and stored tables."""
