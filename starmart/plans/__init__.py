"""End-to-end jobs: crawl the extracts, build, export and load the star schema, and publish the reports."""
