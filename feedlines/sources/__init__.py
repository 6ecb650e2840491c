"""Reading feeds and file trees, parsing records, copying datasets and writing results."""
