"""Skew-resistant joins, windows and iteration for graphs where one account has a large share of the edges."""
