"""Column-level building blocks: named measures and scalar expressions."""
