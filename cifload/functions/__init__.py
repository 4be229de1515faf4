"""Column expressions: the mmCIF lexer, id and path rules, value casts and global numbering."""
