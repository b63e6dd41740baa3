"""Predictive models based on graph structure, each with a baseline for evaluation."""
