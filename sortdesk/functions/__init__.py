"""Column expressions: text cleaning rules, line predicates, label encodings and class scores."""
