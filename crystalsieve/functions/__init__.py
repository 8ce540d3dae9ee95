"""Column-expression building blocks: text decoding, CIF tokens, symmetry, geometry, formulas."""
