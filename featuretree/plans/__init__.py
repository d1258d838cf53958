"""Jobs over the career tables, composed from the operators."""
