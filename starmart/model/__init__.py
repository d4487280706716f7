"""Build the star schema from raw extracts: cleaning rules, four dimensions and the item-level fact table."""
