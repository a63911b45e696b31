"""Column expressions: season parsing, bucket recoding, labels and keys."""
