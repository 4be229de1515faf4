"""DataFrame-to-DataFrame operators: parsing, extraction, change detection and reports."""
