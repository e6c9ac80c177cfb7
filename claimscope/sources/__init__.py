"""Table schemas, readers, the claim intake parser and writers."""
