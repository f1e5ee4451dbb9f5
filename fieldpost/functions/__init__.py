"""Column expressions. All use Spark built-in functions only, so they benefit from code generation."""
