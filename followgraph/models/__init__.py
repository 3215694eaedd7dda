"""Models fitted on graph features."""
