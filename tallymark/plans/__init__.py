"""Building blocks for query plans that scale, even under heavy key skew."""
