"""Table readers, writers and lookup helpers."""
