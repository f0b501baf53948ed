"""Operators the analysis composes: range joins, medians, ranks, latest-per-key and runs."""
