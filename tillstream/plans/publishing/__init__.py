"""Jobs that publish requests and typed orders as topic records."""
