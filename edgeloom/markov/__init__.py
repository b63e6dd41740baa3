"""Markov chains represented as sparse transition tables."""
