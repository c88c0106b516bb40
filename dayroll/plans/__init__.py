"""Publishing plans: stage, merge and summarise days into a table layout, idempotently."""
