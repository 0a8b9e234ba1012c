"""Load bronze documents into typed, deduplicated tables, and match the two feeds' driver identities."""
