"""Finalist classifiers: split, preprocessing, fits, evaluation and candidate ranking."""
