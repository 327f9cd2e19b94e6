"""Column expressions and the encoder interface used by the operators."""
