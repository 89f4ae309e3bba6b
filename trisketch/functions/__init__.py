"""Column expressions shared by the operators: hashing, parsing, arithmetic and time bucketing."""
