"""Preprocessing, training, scoring and persistence for loan default classifiers."""
