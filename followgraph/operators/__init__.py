"""Graph operators implemented as DataFrame transformations."""
