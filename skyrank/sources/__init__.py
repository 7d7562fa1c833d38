"""Readers: stored tables, headerless route CSV files (batch and stream), schema registry."""
