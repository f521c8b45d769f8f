"""Jobs that prepare examples for training: parsing, ordering, splitting and scaling."""
