"""The datasets and reports, each a DataFrame function plus a job over stored tables."""
