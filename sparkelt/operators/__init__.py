"""Relational building blocks: skew-safe joins, latest rows, running maxima,
data checks and profiles."""
