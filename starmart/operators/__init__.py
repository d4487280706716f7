"""Domain-independent relational operators that preserve parallelism when keys are skewed."""
