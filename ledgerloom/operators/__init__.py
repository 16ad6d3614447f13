"""Table-level operators built from DataFrame primitives."""
