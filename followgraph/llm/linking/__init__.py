"""Stages for linking near-duplicate texts into clusters."""
