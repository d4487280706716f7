"""Standard business reports."""
