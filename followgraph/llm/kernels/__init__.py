"""What a task does to one block of rows, in NumPy and Arrow."""
