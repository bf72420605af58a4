"""Readers for the lender's source feeds and storage for job outputs."""
