"""Column-level helpers: nested-text parsing, number and date coercion, labels."""
