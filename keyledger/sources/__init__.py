"""Where data comes from and goes to: batch tables, CSV text, versioned tables."""
