"""Generic table operators: they know nothing about billing."""
