"""DataFrame transformations that perform no file I/O other than checkpointing."""
