"""Table plans and migration runs built from the operators."""
