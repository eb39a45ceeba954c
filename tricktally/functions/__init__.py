"""Column expressions for cards, plays, calls and ratings. All of them run inside the JVM."""
