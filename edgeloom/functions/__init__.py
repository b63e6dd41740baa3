"""Relational DataFrame utilities that handle data skew."""
