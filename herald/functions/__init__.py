"""Column expressions, exact ranking and id assignment, and the request decoder."""
