"""Readers and writers: meter tables, delimited exports, stored metrics and models."""
