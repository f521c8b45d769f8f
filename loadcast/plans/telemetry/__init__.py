"""Jobs that read, filter, clean and decode individual measurements."""
