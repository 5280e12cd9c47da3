"""Jobs that classify samples by alert level and publish them, or other rows, to the topic."""
