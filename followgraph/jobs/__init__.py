"""Batch jobs that read an input, write to an output directory and print their metrics."""
