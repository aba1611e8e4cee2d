"""The hospital billing model built from the generic operators."""
