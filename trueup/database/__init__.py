"""Use the application's relational database as the source and sink for recalculation jobs."""
