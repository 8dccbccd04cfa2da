"""Generic DataFrame operators, independent of the listing and census schemas."""
