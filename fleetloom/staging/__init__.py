"""One module per feed, transforming landed data into flat, typed rows."""
