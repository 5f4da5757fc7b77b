"""Reusable DataFrame operators: surrogate keys, rankings, ordered per-key steps, constraints, sketches."""
