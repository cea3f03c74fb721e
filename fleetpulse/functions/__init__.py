"""Column expressions shared by the operators: field typing, payload codecs, map geometry."""
