"""Models trained on warehouse data. Each trains only on purchases before a cutoff date to avoid data leakage."""
