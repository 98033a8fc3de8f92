"""Star schema transformations, storage and the query interface used by reports."""
