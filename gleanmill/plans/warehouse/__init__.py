"""Jobs that span several sources: the star schema, join keys and data erasure."""
