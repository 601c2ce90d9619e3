"""DataFrame-to-DataFrame building blocks of the cleaning job and the reports."""
