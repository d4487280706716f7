"""Data quality checks for source and warehouse tables. Checks only report results and never fail a job."""
