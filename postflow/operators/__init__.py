"""DataFrame -> DataFrame transforms; each works on batch and streaming input
unless its docstring says it aggregates a whole table."""
