"""Column-level building blocks: value grammars, exact orderings and word handling."""
