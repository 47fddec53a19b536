"""Named reports and jobs, each built from the operators and sources."""
