"""Column expressions: pure, JVM-side, usable in any select or filter."""
