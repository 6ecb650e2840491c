"""Named jobs: read a folder of tables (or given input paths) and produce results."""
