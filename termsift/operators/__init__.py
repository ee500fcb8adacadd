"""DataFrame operators: tokenizing, counting, weighting, searching and ranking."""
