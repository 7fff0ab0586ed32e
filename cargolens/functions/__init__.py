"""Column expressions: pure ``Column -> Column`` helpers that stay inside codegen."""
