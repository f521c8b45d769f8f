"""Jobs that join the inputs into the training table and keep stored tables up to date."""
