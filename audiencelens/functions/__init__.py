"""Column expressions shared by the analyses (exact decimal arithmetic,
strict text parsing, month arithmetic and labels)."""
