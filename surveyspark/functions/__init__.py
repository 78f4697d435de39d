"""Column expressions: missing-value handling, code lookups, age bands, clinical indicators."""
