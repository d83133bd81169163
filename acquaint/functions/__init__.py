"""Column expressions: tokenizers, line formats and score arithmetic."""
