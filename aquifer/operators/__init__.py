"""Relational operators the jobs share: numbering, splits, keyed latest rows,
daily peaks, statistics and evaluation metrics."""
