"""DataFrame operators: nested flattening, counting and sketches, table
comparison, record validation and schema reports."""
