"""Column expressions: time parsing and labels, payload decoding and encoding,
text normalisation."""
