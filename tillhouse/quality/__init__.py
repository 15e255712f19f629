"""Data quality checks on staging and the warehouse: keys, counts, audits and profiles. They only report issues."""
