"""Row-level helpers: column expressions and NumPy operations on blocks of vectors."""
