"""Distributed regression: boosted trees, a deep random forest, least squares and their metrics."""
