"""Column expressions shared by the operators: distances, validation and ordering."""
