"""General-purpose, skew-resistant DataFrame operators that keep a hot key from overloading a single task."""
