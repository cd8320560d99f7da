"""Generic DataFrame operators that take column names as arguments, with no tank-specific logic."""
