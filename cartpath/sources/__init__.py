"""Topic readers and writers."""
