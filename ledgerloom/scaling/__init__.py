"""Building blocks that keep work evenly distributed when the data is skewed by key."""
