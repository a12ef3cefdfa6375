"""Preparing text for training language models: corpus filters, near- and
exact-duplicate removal, personal data, archives and tokenising.

Nothing outside this subpackage imports it.
"""
