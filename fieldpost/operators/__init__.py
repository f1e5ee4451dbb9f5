"""Generic DataFrame operators, parameterized by keys and columns and independent of the sample request domain."""
