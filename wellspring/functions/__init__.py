"""Column builders and aggregate expressions shared by the operators."""
