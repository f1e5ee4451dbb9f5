"""Operators that prepare a corpus for training a language model. Nothing else in fieldpost depends on them."""
