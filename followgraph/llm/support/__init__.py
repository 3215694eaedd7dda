"""Shared Spark utilities for the corpus operators."""
