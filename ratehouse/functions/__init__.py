"""Column expressions: dates, rate arithmetic, XML documents and JSON envelopes."""
