"""Readers for input tables and CSV uploads, and storage for results."""
