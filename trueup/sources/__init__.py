"""Data sources and sinks: schemas, input directories, scratch space and stores."""
