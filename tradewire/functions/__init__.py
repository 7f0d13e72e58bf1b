"""Column-expression building blocks: text, FIX, STV and gzip helpers."""
