"""Operators for preparing training data for language models, and the jobs that apply them."""
