"""DataFrame-to-DataFrame operators; they take column names and know no dataset."""
