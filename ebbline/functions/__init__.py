"""Column expressions shared by the operators: arithmetic, wall-clock time and trading rules."""
