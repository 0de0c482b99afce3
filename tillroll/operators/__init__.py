"""Cleaning, the star schema and the reports, as DataFrame functions."""
