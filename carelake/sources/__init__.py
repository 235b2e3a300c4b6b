"""Reading and writing tables: declared schemas, file formats, snapshots and shared scratch space."""
